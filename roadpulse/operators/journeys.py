"""What users do one step after another: visits, and carts that are left behind.

Both look from an event to the next one of the same user.  A user may have a third of all
events, so events are first put together within blocks of time, and blocks are then linked
by one row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, floor_div
from roadpulse.operators.prefix import prefix_aggregate
from roadpulse.operators.sessions import number_runs

VISIT_GAP_MS = 1_800_000
CART_WAIT_MS = HOUR_MS


def event_kind(c: str = "event_type") -> Column:
    """The event type without outer spaces and with A-Z as a-z."""
    return F.translate(F.trim(F.col(c)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def user_visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS, block_ms: int = HOUR_MS) -> DataFrame:
    """One row per visit: ``user_id, start_ms, end_ms, event_count, landing_product,
    product_count, purchases``.  A visit ends where the user's next event is more than
    ``gap_ms`` away.

    ``events`` has ``event_id, user_id, product_id, ts_ms, event_type``, one row per event.

    A time block is no longer than the gap, so a user's events in it are one visit, and
    only its first and last times are needed to link it to the others."""
    block = ["user_id", "_block"]
    placed = events.withColumn("_block", floor_div("ts_ms", min(block_ms, max(1, gap_ms)))).withColumn("_bought", event_kind() == "purchase")
    parts = placed.groupBy(*block).agg(F.min("ts_ms").alias("_start"), F.max("ts_ms").alias("_end"))
    visit = Window.partitionBy("user_id", "run")
    visits = number_runs(parts, ["user_id"], ["_start"], "_start", "_end", gap_ms).select(
        *block, F.min("_start").over(visit).alias("start_ms"), F.max("_end").over(visit).alias("end_ms"))
    seen = placed.join(visits, block).groupBy("user_id", "start_ms", "end_ms", "product_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_if("_bought").alias("purchases"), F.min(F.struct("ts_ms", "event_id")).alias("first"))
    landing = F.min(F.when(F.col("product_id").isNotNull(), F.struct("first", "product_id")))
    return (seen.groupBy("user_id", "start_ms", "end_ms")
            .agg(F.sum("event_count").alias("event_count"), landing["product_id"].alias("landing_product"),
                 F.count("product_id").alias("product_count"), F.sum("purchases").alias("purchases")))


def abandoned_carts(events: DataFrame, wait_ms: int = CART_WAIT_MS, block_ms: int = HOUR_MS) -> DataFrame:
    """``user_id, product_id, carted_ms`` of each cart event that neither a purchase nor
    another cart event of the product follows within ``wait_ms``.

    ``events`` has ``user_id, product_id, ts_ms, event_type``.  The newest of them, of any
    type, tells whose wait is over."""
    kind = event_kind()
    steps = events.where(kind.isin("cart", "purchase")).groupBy("user_id", "product_id", "ts_ms").agg(
        F.bool_or(kind == "purchase").alias("bought"))
    followed = prefix_aggregate(steps, "ts_ms", ["ts_ms"], floor_div("ts_ms", block_ms), "next_ms", how="min",
                                keys=["user_id", "product_id"], following=True)
    until = F.col("ts_ms") + F.lit(wait_ms)
    left = ~F.col("bought") & F.coalesce(F.col("next_ms") > until, F.lit(True))
    return followed.where(left & (until < events.agg(F.max("ts_ms")).scalar())).select(
        "user_id", "product_id", F.col("ts_ms").alias("carted_ms"))


def top_products(counts: DataFrame, k: int, by: str = "uv") -> DataFrame:
    """The ``k`` products with the largest ``by`` of each window, with their ``position``;
    equal ones in the order of their ids."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc(by), "product_id")
    return (counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("window_start", "window_end", "position", "product_id", by))
