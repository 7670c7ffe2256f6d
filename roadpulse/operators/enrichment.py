"""Vehicle dimension: current state, validity intervals, point-in-time lookup.

The dimension arrives as a change log ``(vehicle_id, updated_ms, change_id,
model, owner)``.  A change overwrites both attributes, nulls included, so
values travel as one struct and are never merged with ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DAY_MS, HOUR_MS, floor_div
from roadpulse.operators.prefix import prefix_aggregate

DIM_VALUES = ("model", "owner")


def latest_state(changes: DataFrame, key: str = "vehicle_id", seq: str = "change_id",
                 values: Sequence[str] = DIM_VALUES,
                 extra: Sequence[str] = ("updated_ms",)) -> DataFrame:
    """One row per key from its change with the largest ``seq`` (arrival
    order); ``max_by`` is a partial aggregate, so a key with many changes is
    folded on the map side."""
    cols = [*values, *extra, seq]
    best = F.max_by(F.struct(*cols), F.col(seq)).alias("_s")
    return changes.groupBy(key).agg(best).select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def validity_intervals(changes: DataFrame, key: str = "vehicle_id", time: str = "updated_ms",
                       seq: str = "change_id", block_ms: int = DAY_MS) -> DataFrame:
    """Add ``valid_from`` (the change's time) and ``valid_to`` (the time of
    the key's next change in ``(time, seq)`` order, null for the last).

    The next change's time is the smallest time among later changes, so it
    is a following-minimum on the blocked scan: a vehicle with a huge
    history is still split into time blocks."""
    nxt = prefix_aggregate(changes, time, [time, seq], floor_div(time, block_ms), "valid_to",
                           how="min", keys=[key], following=True)
    return nxt.withColumn("valid_from", F.col(time))


def enrich_latest(facts: DataFrame, state: DataFrame, key: str = "vehicle_id",
                  values: Sequence[str] = DIM_VALUES) -> DataFrame:
    """Left lookup of the current state; unmatched facts get nulls.

    The state has one row per key.  Adaptive execution broadcasts it when
    its runtime size is under the broadcast threshold and otherwise plans a
    sort-merge join, splitting partitions of hot keys on the fact side."""
    dim = state.select(key, *values)
    return facts.join(dim, key, "left")


def enrich_as_of(facts: DataFrame, changes: DataFrame, key: str = "vehicle_id",
                 fact_time: str = "ts_ms", dim_time: str = "updated_ms",
                 dim_seq: str = "change_id", values: Sequence[str] = DIM_VALUES,
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """Attach to every fact the values of the key's change with the largest
    ``(dim_time, dim_seq)`` among changes with ``dim_time <= fact_time``.

    Facts and changes are cut into time buckets and each ``(key, bucket)``
    is resolved in its own window partition, so a key with a third of all
    facts is spread over its buckets:

    * the state at each bucket's start is carried in from the last change
      of the key's earlier buckets (a window over one row per key and
      bucket, bounded by the time span);
    * within the bucket, facts and that bucket's changes are merged in time
      order, changes first on equal times, and each fact takes the last
      change seen (``last`` ignoring facts, whose value struct is null).

    The number of facts out equals the number in.
    """
    vals = list(values)
    dim_struct = F.struct(*[F.col(v) for v in vals])
    fb = floor_div(fact_time, bucket_ms)
    db = floor_div(dim_time, bucket_ms)

    dims = changes.select(key, F.col(dim_time).alias("_t"), F.col(dim_seq).alias("_seq"),
                          db.alias("_b"), dim_struct.alias("_v"))
    # Last change of each key and bucket.
    last_in_bucket = (dims.groupBy(key, "_b")
                      .agg(F.max_by(F.struct("_v"), F.struct("_t", "_seq")).alias("_lv"))
                      .select(key, "_b", F.col("_lv._v").alias("_v")))
    fact_buckets = facts.select(key, fb.alias("_b")).distinct()
    # Carry-in: for each fact bucket, the last change of an earlier bucket.
    # A fact bucket sorts before the changes of the same bucket, so only
    # earlier buckets are carried in.
    marks = (last_in_bucket.select(key, "_b", "_v", F.lit(1).alias("_side"))
             .unionByName(fact_buckets.select(key, "_b", F.lit(None).cast(dims.schema["_v"].dataType)
                                              .alias("_v"), F.lit(0).alias("_side"))))
    wk = (Window.partitionBy(key).orderBy("_b", "_side")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = (marks.withColumn("_cv", F.last("_v", ignorenulls=True).over(wk))
             .where(F.col("_side") == 0)
             .select(key, "_b", F.col("_cv").alias("_v")))
    # Facts travel whole inside the union, so nothing is joined back.
    row_type = F.struct(*[F.col(c) for c in facts.columns])
    none_row = F.lit(None).cast(facts.select(row_type.alias("r")).schema["r"].dataType)
    none_val = F.lit(None).cast(dims.schema["_v"].dataType)
    # Carried state sits before every fact and change of the bucket.
    carry_rows = carry.select(key, "_b", F.lit(None).cast("long").alias("_t"),
                              F.lit(-1).alias("_side"), F.lit(None).cast("long").alias("_seq"),
                              "_v", none_row.alias("_row"))
    change_rows = (dims.join(fact_buckets, [key, "_b"], "left_semi")
                   .select(key, "_b", "_t", F.lit(0).alias("_side"), "_seq", "_v",
                           none_row.alias("_row")))
    fact_rows = facts.select(key, fb.alias("_b"), F.col(fact_time).alias("_t"),
                             F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_seq"),
                             none_val.alias("_v"), row_type.alias("_row"))
    merged = carry_rows.unionByName(change_rows).unionByName(fact_rows)
    wb = (Window.partitionBy(key, "_b")
          .orderBy(F.col("_t").asc_nulls_first(), "_side", "_seq")
          .rowsBetween(Window.unboundedPreceding, 0))
    resolved = (merged.withColumn("_cur", F.last("_v", ignorenulls=True).over(wb))
                .where(F.col("_side") == 1))
    return resolved.select(*[F.col(f"_row.{c}").alias(c) for c in facts.columns if c not in vals],
                           *[F.col(f"_cur.{v}").alias(v) for v in vals])
