"""Streams worked through in event order: running totals, and lookups of what was
current at a reading's time.

Readings arrive out of order.  Here they wait in keyed state until the watermark has
passed them, so nothing older can follow, and then they leave in order.  State holds the
waiting readings of a key, which span the tolerated disorder, and the little that a key
carries on: a total, or the vehicle's versions that a waiting reading may still need.

A message is known by its topic position.  A copy of a waiting reading is dropped with it,
and a copy of one that has left lies behind the watermark, so each reading counts once."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS
from roadpulse.operators import fleet, telemetry
from roadpulse.sinks import results
from roadpulse.streaming.jobs import POSITION, decoded_frames

# The grouped-state functions below run in Python workers, which may not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["ts_ms", *POSITION]
Carried = tuple[float, ...]


# ---------------------------------------------------------------- running totals

def _ordered_fn(key_name: str, value: str, out: str, fold: Callable[[Carried, pd.DataFrame], tuple[Carried, np.ndarray]]) -> Callable:
    columns = [*ORDER, value]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = state.getCurrentWatermarkMs()
        carried, *held = state.get if state.exists else ([], *([] for _ in columns))
        new = [pdf.loc[pdf["ts_ms"] >= passed, columns] for pdf in batches]
        waiting = [pd.DataFrame(dict(zip(columns, held)))] if held[0] else []
        rows = pd.concat([*waiting, *new]) if waiting or new else pd.DataFrame(columns=columns)
        rows = rows.drop_duplicates(POSITION).sort_values(ORDER)
        ready, rows = rows[rows["ts_ms"] < passed], rows[rows["ts_ms"] >= passed]
        if len(ready):
            carried, values = fold(tuple(carried), ready)
            yield ready[ORDER].assign(**{key_name: key[0], out: values})
        if len(rows) or carried:
            state.update(([float(c) for c in carried], *(rows[c].tolist() for c in columns)))
        if len(rows):
            state.setTimeoutTimestamp(max(int(rows["ts_ms"].iloc[0]), passed + 1))
    return step


def _in_order(readings: DataFrame, key: str, value: str, value_type: str, out: str, out_type: str,
              fold: Callable, delay_ms: int, only: Callable[[], Column] | None = None) -> DataFrame:
    # Spark drops what lies at the watermark too, so a reading counts as a millisecond
    # younger.
    timed = (readings.withColumn("open_until", F.timestamp_millis(F.col("ts_ms") + 1))
             .withWatermark("open_until", f"{delay_ms + 1} milliseconds"))
    if only is not None:  # what is left out moves the watermark too
        timed = timed.where(F.when(F.col("open_until").isNotNull(), only()))
    state = f"carried array<double>, ts array<long>, partitions array<int>, offsets array<long>, held array<{value_type}>"
    return (timed.select(key, *ORDER, value, "open_until").groupBy(key)
            .applyInPandasWithState(_ordered_fn(key, value, out, fold),
                                    f"ts_ms long, kafka_partition int, kafka_offset long, {key} string, {out} {out_type}",
                                    state, "append", GroupStateTimeout.EventTimeTimeout))


def running_violations_stream(cars: DataFrame, limit: float = fleet.SPEED_LIMIT_KMH, delay_ms: int = 5_000) -> DataFrame:
    """For every reading, its car's number of readings above ``limit`` so far, in order of
    ``(ts_ms, kafka_partition, kafka_offset)``.

    A reading comes out once, when the watermark has passed it.  One that arrives behind the
    watermark is left out, and so is one without a time."""
    def count(carried: Carried, rows: pd.DataFrame) -> tuple[Carried, np.ndarray]:
        so_far = (carried[0] if carried else 0) + rows["violates"].to_numpy().cumsum()
        return (so_far[-1],), so_far.astype(np.int64)

    violates = F.coalesce(fleet.above("speed", limit), F.lit(False)).cast("long")
    return _in_order(cars.withColumn("violates", violates), "car_id", "violates", "long",
                     "violations_so_far", "long", count, delay_ms)


def odometer_stream(readings: DataFrame, pause_ms: int = telemetry.PARKED_MS, delay_ms: int = 5_000) -> DataFrame:
    """For every reading, the distance its vehicle has covered, as
    :func:`roadpulse.operators.telemetry.odometer` counts it.

    A reading comes out once, when the watermark has passed it and its distance can no
    longer change.  State is a vehicle's last reading and distance."""
    def drive(carried: Carried, rows: pd.DataFrame) -> tuple[Carried, np.ndarray]:
        ts, speed = rows["ts_ms"].to_numpy(np.int64), rows["speed"].to_numpy(float)
        last_ts, last_speed, start = carried or (ts[0], 0.0, 0.0)
        since = np.diff(ts, prepend=np.int64(last_ts))
        km = np.append(last_speed, speed[:-1]) * since / HOUR_MS
        so_far = start + np.where(since <= pause_ms, km, 0.0).cumsum()
        return (ts[-1], speed[-1], so_far[-1]), so_far

    return _in_order(readings, "vehicle_id", "speed", "double", "odometer_km", "double", drive, delay_ms,
                     only=lambda: telemetry.is_finite("speed"))


def odometer_results_stream(frames: DataFrame) -> DataFrame:
    """The odometer job from the raw topic to its rows; an undecodable frame fails the query."""
    return odometer_stream(decoded_frames(frames))


# ---------------------------------------------------------------- lookups

READING = ["time", "place", "number", "speed"]
VERSION = ["time", "number", "model", "owner"]
LOOKUP_STATE = ("times array<long>, places array<int>, numbers array<long>, speeds array<double>, "
                "since array<long>, changes array<long>, models array<string>, owners array<string>")
ENRICHED = ("vehicle_id string, kafka_partition int, kafka_offset long, ts_ms long, speed double, "
            "model string, owner string")
STATS = ("vehicle_id string, window_start long, window_end long, avg_speed double, reading_count long, "
         "unknown_vehicle long")


def _lookup_fn(size_ms: int, finish: Callable[[str, pd.DataFrame], pd.DataFrame]) -> Callable:
    def look_up(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = state.getCurrentWatermarkMs()
        stored = state.get if state.exists else [[]] * 8
        held = [pd.DataFrame(dict(zip(READING, stored[:4])))]
        versions = [pd.DataFrame(dict(zip(VERSION, stored[4:])))]
        for pdf in batches:
            held.append(pdf.loc[~pdf["changed"], READING])
            versions.append(pdf.loc[pdf["changed"], VERSION])
        rows = pd.concat([h for h in held if len(h)] or held[:1]).drop_duplicates(["place", "number"])
        known = pd.concat([v for v in versions if len(v)] or versions[:1]).drop_duplicates(["time", "number"]).sort_values(["time", "number"])
        times = known["time"].to_numpy(np.int64)

        ends = rows["time"] // size_ms * size_ms + size_ms
        # What its window's end had passed on arrival was late; Spark has dropped most of it.
        waited = np.arange(len(rows)) < len(stored[0])
        closed = rows[(ends <= passed) & waited]
        rows = rows[ends > passed]
        if len(closed):
            at = np.searchsorted(times, closed["time"].to_numpy(np.int64), side="right")
            model, owner = ([None, *known[c]] for c in ("model", "owner"))
            yield finish(key[0], closed.assign(model=[model[i] for i in at], owner=[owner[i] for i in at], known=at > 0))
        # Readings of windows that are still open look no further back than this version.
        oldest = passed // size_ms * size_ms
        known = known.iloc[max(0, np.searchsorted(times, oldest, side="right") - 1):]
        if len(rows) or len(known):
            blank = known[["model", "owner"]].astype(object).where(known[["model", "owner"]].notna(), None)
            state.update((*(rows[c].tolist() for c in READING), known["time"].tolist(), known["number"].tolist(),
                          blank["model"].tolist(), blank["owner"].tolist()))
            if len(rows):
                state.setTimeoutTimestamp(max(int(ends[ends > passed].min()) - 1, passed + 1))
        elif state.exists:
            state.remove()
    return look_up


def _looked_up(readings: DataFrame, changes: DataFrame, threshold: float, size_ms: int, delay_ms: int,
               finish: Callable[[str, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Readings above ``threshold`` with the vehicle's version of their time, passed through
    ``finish`` as their windows close."""
    timed = readings.select(
        "vehicle_id", F.col("ts_ms").alias("time"), F.col("kafka_partition").alias("place"),
        F.col("kafka_offset").alias("number"), "speed", F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("string").alias("owner"), F.lit(False).alias("changed"),
        F.timestamp_millis(F.col("ts_ms") + size_ms).alias("open_until"))
    # Changes are rare and may be old, so they neither move time nor come too late.
    versions = changes.select(
        "vehicle_id", F.col("updated_ms").alias("time"), F.lit(-1).alias("place"), F.col("change_id").alias("number"),
        F.lit(0.0).alias("speed"), "model", "owner", F.lit(True).alias("changed"),
        F.lit(None).cast("timestamp").alias("open_until"))
    both = timed.unionByName(versions).withWatermark("open_until", f"{delay_ms + size_ms} milliseconds")
    both = both.where(F.when(F.col("open_until").isNull(), F.col("changed")).otherwise(fleet.above("speed", threshold)))
    return both.groupBy("vehicle_id").applyInPandasWithState(
        _lookup_fn(size_ms, finish), schema, LOOKUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def overspeed_events_stream(readings: DataFrame, changes: DataFrame, threshold: float = telemetry.OVERSPEED_KMH,
                            size_ms: int = MINUTE_MS, delay_ms: int = 5_000) -> DataFrame:
    """Each over-speed reading once, with the model and owner current at its time.

    ``readings`` and ``changes`` are two streams.  A reading waits until its window of
    ``size_ms`` has closed, and a change that has arrived by then counts, however old it is or
    in whatever order changes come.  The last change at or before the reading wins, nulls
    included; of equal times, the one with the largest ``change_id``.  A vehicle's current
    version stays in state for good, as the dimension table would hold it."""
    def events(vehicle: str, rows: pd.DataFrame) -> pd.DataFrame:
        named = rows.rename(columns={"place": "kafka_partition", "number": "kafka_offset", "time": "ts_ms"})
        return named.drop(columns="known").assign(vehicle_id=vehicle)

    return _looked_up(readings, changes, threshold, size_ms, delay_ms, events, ENRICHED)


def overspeed_stats_lookup_stream(readings: DataFrame, changes: DataFrame, threshold: float = telemetry.OVERSPEED_KMH,
                                  size_ms: int = MINUTE_MS, delay_ms: int = 5_000) -> DataFrame:
    """Mean and count of over-speed readings per vehicle and window, after the lookup of
    :func:`overspeed_events_stream`.  ``unknown_vehicle`` counts the readings without a version."""
    def stats(vehicle: str, rows: pd.DataFrame) -> pd.DataFrame:
        start = rows["time"] // size_ms * size_ms
        out = rows.groupby(start).agg(avg_speed=("speed", "mean"), reading_count=("speed", "size"), known=("known", "sum"))
        starts = out.index.to_numpy()
        return out.assign(vehicle_id=vehicle, window_start=starts, window_end=starts + size_ms,
                          unknown_vehicle=out["reading_count"] - out["known"]).drop(columns="known")

    return _looked_up(readings, changes, threshold, size_ms, delay_ms, stats, STATS)


def overspeed_job_stream(frames: DataFrame, changes: DataFrame, columns: Sequence[str] = ("vehicle_id", "window_start", "window_end", "avg_speed", "reading_count")) -> DataFrame:
    """The over-speed job from the telemetry topic and the vehicle changes to its published
    rows: JSON objects of ``columns``, keyed by vehicle id.

    An undecodable frame fails the query.  How many readings have no known vehicle is
    observed per micro-batch as ``overspeed_lookup``."""
    stats = overspeed_stats_lookup_stream(decoded_frames(frames), changes).observe(
        "overspeed_lookup", F.sum("reading_count").alias("readings"), F.sum("unknown_vehicle").alias("unknown_vehicle"))
    return results.row_json(stats.select(*columns), "vehicle_id")
