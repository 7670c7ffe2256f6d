"""Runs of readings that follow each other closely: trips and over-speed incidents.

A run ends where the next reading is more than a gap away.  Runs are first found
within ``(vehicle, time block)``, so a vehicle with a third of all readings is
spread over its blocks, and each becomes one row.  Then the rows of a vehicle
are joined where they touch across blocks; there are at most one per block and
one per gap, however many readings the vehicle has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, floor_div

TRIP_GAP_MS = 300_000
INCIDENT_WITHIN_MS = 60_000


def number_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], begin: str, end: str,
                gap_ms: int, carried: str | None = None) -> DataFrame:
    """Add ``run``, which counts the runs of each key, and ``since_ms``, the time
    from the end of the run's previous row (null in its first row).  With
    ``carried``, also that column's value in the previous row as ``before``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    since = F.col(begin) - F.lag(end).over(w)
    out = rows.withColumn("since_ms", F.when(since <= gap_ms, since))
    if carried:
        out = out.withColumn("before", F.lag(carried).over(w))
    new = F.col("since_ms").isNull().cast("int")
    return out.withColumn("run", F.sum(new).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def trips(readings: DataFrame, gap_ms: int = TRIP_GAP_MS, block_ms: int = HOUR_MS) -> DataFrame:
    """One row per trip: ``vehicle_id, start_ms, end_ms, distance_km, top_speed,
    start_soc, end_soc``.

    ``readings`` has ``telemetry_id, vehicle_id, ts_ms, speed, soc``, one row per
    reading, ordered by time and id.  Readings whose speed is not a finite number
    are left out.  Each speed holds until the trip's next reading."""
    km = F.coalesce(F.col("before") * F.col("since_ms") / 3_600_000, F.lit(0.0))
    order = F.struct("ts_ms", "telemetry_id")
    finite = readings.where(F.abs("speed") < float("inf")).withColumn("block", floor_div("ts_ms", block_ms))
    within = number_runs(finite, ["vehicle_id", "block"], ["ts_ms", "telemetry_id"], "ts_ms", "ts_ms", gap_ms, "speed")
    parts = within.groupBy("vehicle_id", "block", "run").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.sum(km).alias("km"),
        F.max("speed").alias("top_speed"), F.min_by("soc", order).alias("start_soc"),
        F.max_by("soc", order).alias("end_soc"), F.max_by("speed", order).alias("last_speed")).drop("run")
    joined = number_runs(parts, ["vehicle_id"], ["start_ms"], "start_ms", "end_ms", gap_ms, "last_speed")
    return joined.groupBy("vehicle_id", "run").agg(
        F.min_by("start_soc", "start_ms").alias("start_soc"), F.max_by("end_soc", "start_ms").alias("end_soc"),
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum(F.col("km") + km).alias("distance_km"), F.max("top_speed").alias("top_speed"),
    ).select("vehicle_id", "start_ms", "end_ms", "distance_km", "top_speed", "start_soc", "end_soc")


def overspeed_incidents(tags: DataFrame, within_ms: int = INCIDENT_WITHIN_MS, block_ms: int = HOUR_MS) -> DataFrame:
    """One row per spell of repeated over-speeding: ``vehicle_id, started_ms,
    ended_ms, reading_count, peak_speed``.

    ``tags`` are over-speed readings (``vehicle_id, ts_ms, speed``).  A spell has
    at least two different times, each less than ``within_ms`` after the one
    before; copies and readings of the same time count once."""
    gap_ms = within_ms - 1
    times = (tags.groupBy("vehicle_id", "ts_ms").agg(F.max("speed").alias("speed"))
             .withColumn("block", floor_div("ts_ms", block_ms)))
    within = number_runs(times, ["vehicle_id", "block"], ["ts_ms"], "ts_ms", "ts_ms", gap_ms)
    parts = within.groupBy("vehicle_id", "block", "run").agg(
        F.min("ts_ms").alias("started_ms"), F.max("ts_ms").alias("ended_ms"),
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("speed")).drop("run")
    joined = number_runs(parts, ["vehicle_id"], ["started_ms"], "started_ms", "ended_ms", gap_ms)
    spells = joined.groupBy("vehicle_id", "run").agg(
        F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"),
        F.sum("readings").alias("reading_count"), F.max("speed").alias("peak_speed"))
    return spells.where("reading_count > 1").drop("run")
