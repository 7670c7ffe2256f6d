"""Car fleet operators: speeding, overheating, window means, positions.

Every operator takes and returns DataFrames with snake_case car columns
(``car_id, ts_ms, speed, engine_temperature, latitude, longitude,
heading``) and never assumes a table; the reports in
:mod:`roadpulse.plans.fleet_reports` and the topic jobs share them.

Thresholds are strict, and NaN is never above a threshold (Spark orders
NaN above every number, so each comparison adds ``NOT isnan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, col, floor_div, window_start
from roadpulse.operators.prefix import prefix_aggregate

# Speed above which a reading is a violation, km/h.
SPEED_LIMIT_KMH = 120.0
# Engine temperature above which a reading raises an alert, degrees Celsius.
OVERHEAT_C = 110.0
# Kilometres per degree of latitude used by the position projection.
KM_PER_DEGREE = 111.32


def above(c: str | Column, limit: float) -> Column:
    """Strictly above ``limit``; NaN and null are not."""
    c = col(c)
    return F.coalesce((c > F.lit(limit)) & ~F.isnan(c), F.lit(False))


def speed_violations(cars: DataFrame, limit: float = SPEED_LIMIT_KMH) -> DataFrame:
    return cars.where(above("speed", limit))


def overheated(cars: DataFrame, limit: float = OVERHEAT_C) -> DataFrame:
    return cars.where(above("engine_temperature", limit))


def two_decimals(c: str | Column) -> Column:
    """Text of a double rounded half up to two decimals, from its shortest
    decimal form (110.125 -> '110.13', 115 -> '115.00')."""
    return col(c).cast("string").cast("decimal(38,2)").cast("string")


def temperature_alerts(hot: DataFrame, car: str = "car_id",
                       temperature: str = "engine_temperature") -> DataFrame:
    """Add ``message``: one alert text per overheated reading, no debouncing."""
    msg = F.concat(F.lit("High temperature alert for car "), F.col(car), F.lit(": "),
                   two_decimals(temperature), F.lit("°C"))
    return hot.withColumn("message", msg)


def tumbling_mean(cars: DataFrame, key: str, ts_ms: str | Column, size_ms: int,
                  value: str = "speed", out: str = "avg_speed") -> DataFrame:
    """``key, window_start, window_end, out``: mean of ``value`` per key and
    epoch-aligned tumbling window (NaN if any value is NaN)."""
    start = window_start(ts_ms, size_ms)
    return (cars.groupBy(F.col(key).alias("car_id"), start.alias("window_start"))
            .agg(F.avg(value).alias(out))
            .select("car_id", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"), out))


def tumbling_sum(cars: DataFrame, key: str, ts_ms: str | Column, size_ms: int,
                 value: str = "speed", out: str = "speed_sum") -> DataFrame:
    start = window_start(ts_ms, size_ms)
    return (cars.groupBy(F.col(key).alias("car_id"), start.alias("window_start"))
            .agg(F.sum(value).alias(out))
            .select("car_id", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"), out))


def arrival_window_start_ms(arrival: str | Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the tumbling arrival-time window of a timestamp:
    ``floor(micros / (size_ms * 1000)) * size_ms``."""
    micros = F.unix_micros(col(arrival).cast("timestamp"))
    return floor_div(micros, size_ms * 1000) * F.lit(size_ms)


def project_position(cars: DataFrame, horizon_s: float = 1.0) -> DataFrame:
    """Add ``next_latitude, next_longitude``: the position ``horizon_s``
    seconds ahead at the current speed and heading (degrees clockwise from
    north).  The longitude step uses the new latitude; nothing is wrapped."""
    d = F.col("speed") * F.lit(horizon_s) / F.lit(3600.0)
    heading = F.radians("heading")
    next_lat = F.col("latitude") + d * F.cos(heading) / F.lit(KM_PER_DEGREE)
    with_lat = cars.withColumn("next_latitude", next_lat)
    next_lon = (F.col("longitude")
                + d * F.sin(heading) / (F.lit(KM_PER_DEGREE) * F.cos(F.radians("next_latitude"))))
    return with_lat.withColumn("next_longitude", next_lon)


def running_count(df: DataFrame, flag: Column, keys: Sequence[str], order_by: Sequence[str],
                  time_col: str, out: str, block_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: per key, the number of rows up to and including this one
    (in ``order_by``, which starts with ``time_col``) where ``flag`` holds.

    Uses the blocked prefix scan, so one key with a third of all rows is
    still spread over its time blocks."""
    return prefix_aggregate(df, F.when(flag, 1).otherwise(0).cast("long"), order_by,
                            floor_div(time_col, block_ms), out, how="sum",
                            keys=keys, inclusive=True)


STATE_COLUMNS = ["ts_ms", "latitude", "longitude", "speed", "fuel_level", "engine_temperature",
                 "status", "heading"]


def newest_reading(cars: DataFrame, order: list[str]) -> DataFrame:
    """One row per ``car_id``: the state columns of its last reading in
    ``order``, nulls included.  A partial aggregate, so a car with many readings
    is folded before the shuffle."""
    newest = F.max_by(F.struct(*STATE_COLUMNS), F.struct(*order))
    return cars.groupBy("car_id").agg(newest.alias("_s")).select("car_id", "_s.*")
