"""Vehicle telemetry operators: over-speed tagging, window statistics,
repeated over-speed detection and delivery metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS, epoch_millis_floor, floor_div, window_start
from roadpulse.operators.fleet import above

# Speed above which a telemetry reading is an over-speed event, km/h.
OVERSPEED_KMH = 80.0
OVERSPEED_EVENT = "over_speed"
# A vehicle without a reading for longer than this was parked, ms.
PARKED_MS = 300_000


def tag_overspeed(readings: DataFrame, threshold: float = OVERSPEED_KMH) -> DataFrame:
    """Keep readings strictly above ``threshold`` and set ``event`` to
    ``over_speed``; every other reading is dropped."""
    return (readings.where(above("speed", threshold))
            .withColumn("event", F.lit(OVERSPEED_EVENT)))


def speed_stats(readings: DataFrame, key: str = "vehicle_id", ts: str = "ts_ms",
                size_ms: int = MINUTE_MS) -> DataFrame:
    """``key, window_start, window_end, avg_speed, reading_count`` per key and
    tumbling window."""
    start = window_start(ts, size_ms)
    return (readings.groupBy(F.col(key).alias(key), start.alias("window_start"))
            .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("reading_count"))
            .select(key, "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    "avg_speed", "reading_count"))


def repeated_within(events: DataFrame, key: str, ts: str, tiebreak: str,
                    n: int = 2, within_ms: int = 60_000) -> DataFrame:
    """Rows that are at least the ``n``-th of their key within ``within_ms``:
    the ``(n-1)``-th earlier row in ``(ts, tiebreak)`` order is less than
    ``within_ms`` older.

    Only that earlier row matters, and when it counts it lies in the row's
    own block of ``within_ms`` or the block before.  Each row is therefore
    placed in its block and copied into the next one as context, and ``lag``
    runs per ``(key, block)``: partitions are bounded by the key's rate over
    two blocks, however many rows the key has."""
    if n < 2:
        return events
    blk = floor_div(ts, within_ms)
    placed = events.select("*", F.explode(F.array(
        F.struct(blk.alias("_b"), F.lit(True).alias("_own")),
        F.struct((blk + 1).alias("_b"), F.lit(False).alias("_own")))).alias("_p"))
    placed = placed.select(*events.columns, "_p._b", "_p._own")
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    prior = F.lag(ts, n - 1).over(w)
    return (placed.withColumn("_prior", prior)
            .where(F.col("_own") & F.col("_prior").isNotNull()
                   & (F.col(ts) - F.col("_prior") < F.lit(within_ms)))
            .drop("_b", "_own", "_prior"))


def latency_ms(arrival: str, ts: str) -> Column:
    return epoch_millis_floor(arrival) - F.col(ts)


def delivery_measures(latency: Column, distinct_of: str, uv_name: str,
                      accuracy: int = 10_000) -> list[Column]:
    """The aggregates ``event_count``, an estimate of distinct ``distinct_of``
    values, and approximate p50/p99 of ``latency``."""
    def percentile(share: float) -> Column:
        return F.percentile_approx(latency, share, accuracy).cast("long")

    return [F.count(F.lit(1)).alias("event_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(
                F.concat(F.lit("u"), F.col(distinct_of)), 14)).alias(uv_name),
            percentile(0.5).alias("latency_p50_ms"), percentile(0.99).alias("latency_p99_ms")]


def delivery_metrics(events: DataFrame, arrival: str, ts: str, distinct_of: str,
                     uv_name: str) -> DataFrame:
    """The :func:`delivery_measures` of every minute of arrival.

    All are mergeable aggregates, so a minute holding a large share of
    events is folded on the map side before the shuffle."""
    minute = window_start(epoch_millis_floor(arrival), MINUTE_MS).alias("minute_start")
    return events.groupBy(minute).agg(*delivery_measures(latency_ms(arrival, ts), distinct_of, uv_name))


def is_finite(c: str) -> Column:
    """False for NaN, the infinities and null."""
    return F.coalesce(F.abs(F.col(c)) < F.lit(float("inf")), F.lit(False))


def odometer(readings: DataFrame, order: Sequence[str], pause_ms: int = PARKED_MS,
             block_ms: int = HOUR_MS) -> DataFrame:
    """Add ``odometer_km``: the distance that a vehicle has covered since its first
    reading.  From one reading to the next it drives at the first one's speed, unless
    more than ``pause_ms`` lie between them.

    ``order`` is a total order of a vehicle's readings that starts with ``ts_ms``.
    Steps are added up within ``(vehicle, block)``, and one row per block carries the
    distance on, so a vehicle with a third of all readings is spread over its blocks."""
    def driven(from_ms: Column, speed: Column, to_ms: Column | str) -> Column:
        since = F.col(to_ms) - from_ms
        return F.when(since <= pause_ms, speed * since / F.lit(float(HOUR_MS))).otherwise(F.lit(0.0))

    in_block = Window.partitionBy("vehicle_id", "_block").orderBy(*order)
    rows = (readings.withColumn("_block", floor_div("ts_ms", block_ms))
            .withColumn("_step", driven(F.lag("ts_ms").over(in_block), F.lag("speed").over(in_block), "ts_ms"))
            .withColumn("_so_far", F.sum("_step").over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = rows.groupBy("vehicle_id", "_block").agg(
        F.sum("_step").alias("_km"), F.min("ts_ms").alias("_first"),
        F.max_by(F.struct("ts_ms", "speed"), F.struct(*order)).alias("_last"))
    w = Window.partitionBy("vehicle_id").orderBy("_block")
    linked = blocks.withColumn("_link", driven(F.lag("_last.ts_ms").over(w), F.lag("_last.speed").over(w), "_first"))
    before = (F.sum("_link").over(w.rowsBetween(Window.unboundedPreceding, 0))
              + F.coalesce(F.sum("_km").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    carried = linked.select("vehicle_id", "_block", before.alias("_before"))
    return (rows.join(carried, ["vehicle_id", "_block"])
            .withColumn("odometer_km", F.col("_before") + F.col("_so_far"))
            .drop("_block", "_step", "_so_far", "_before"))
