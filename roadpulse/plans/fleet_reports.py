"""Fleet reports over the landed ``car_readings`` table.

A repeated ``reading_id`` is one reading.  Where a report keeps only a small
subset of readings (violations, overheating), the filter runs before the
de-duplication so only that subset is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import fleet
from roadpulse.sources.tables import CAR_READINGS, one_per_key, read_landed, read_table

FIVE_MIN_MS = 300_000
TEN_S_MS = 10_000


def _readings(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, base_dir, CAR_READINGS, ["reading_id", *columns])


def car_violation_sums_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car and five-minute window, the sum of the speeds above 120 km/h."""
    cars = _readings(spark, base_dir, ["car_id", "ts_ms", "speed"])
    violations = one_per_key(fleet.speed_violations(cars), ["reading_id"])
    return fleet.tumbling_sum(violations, "car_id", "ts_ms", FIVE_MIN_MS)


def car_temperature_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text alert per reading with engine temperature above 110 °C."""
    cars = _readings(spark, base_dir, ["car_id", "ts_ms", "engine_temperature"])
    hot = one_per_key(fleet.overheated(cars), ["reading_id"])
    return fleet.temperature_alerts(hot).select("reading_id", "car_id", "ts_ms", "message")


def car_speed_means_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean speed per car and five-minute event-time window."""
    cars = read_landed(spark, base_dir, CAR_READINGS, ["car_id", "ts_ms", "speed"])
    return fleet.tumbling_mean(cars, "car_id", "ts_ms", FIVE_MIN_MS)


def car_speed_means_arrival_10s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean speed per car and 10-second window of arrival time (a replay of
    the processing-time job)."""
    cars = read_landed(spark, base_dir, CAR_READINGS, ["car_id", "arrival_ts", "speed"])
    start = fleet.arrival_window_start_ms("arrival_ts", TEN_S_MS)
    return fleet.tumbling_mean(cars, "car_id", start, TEN_S_MS)


def car_position_projection(spark: SparkSession, base_dir: str,
                            horizon_s: float = 1.0) -> DataFrame:
    """Each reading's position ``horizon_s`` seconds ahead."""
    cars = read_landed(spark, base_dir, CAR_READINGS,
                       ["car_id", "ts_ms", "latitude", "longitude", "speed", "heading"])
    return (fleet.project_position(cars, horizon_s)
            .select("reading_id", "car_id", "ts_ms", "next_latitude", "next_longitude"))


def car_running_violation_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the car's number of violations so far, in
    ``(ts_ms, reading_id)`` order."""
    cars = read_landed(spark, base_dir, CAR_READINGS, ["car_id", "ts_ms", "speed"])
    counted = fleet.running_count(cars, fleet.above("speed", fleet.SPEED_LIMIT_KMH),
                                  ["car_id"], ["ts_ms", "reading_id"], "ts_ms",
                                  "violations_so_far")
    return counted.select("reading_id", "car_id", "ts_ms",
                          F.col("violations_so_far").cast("long").alias("violations_so_far"))


# Sum of speeds above 120 km/h per car and five-minute window (DuckDB SQL).
VIOLATION_SUMS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, ts_ms, speed FROM car_readings)
SELECT car_id, ts_ms - (ts_ms % 300000) AS window_start, ts_ms - (ts_ms % 300000) + 300000 AS window_end,
       sum(speed) AS speed_sum
FROM r WHERE speed > 120 AND CAST(speed AS VARCHAR) NOT ILIKE '%nan%'
GROUP BY ALL
"""

# Mean speed per car and five-minute window (DuckDB SQL).
SPEED_MEANS_5MIN_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, ts_ms, speed FROM car_readings)
SELECT car_id, ts_ms - (ts_ms % 300000) AS window_start, ts_ms - (ts_ms % 300000) + 300000 AS window_end,
       avg(speed) AS avg_speed
FROM r GROUP BY ALL
"""

# Mean speed per car and 10-second window of arrival time (DuckDB SQL).
SPEED_MEANS_ARRIVAL_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, epoch_us(arrival_ts) // 10000000 * 10000 AS ws, speed
           FROM car_readings)
SELECT car_id, ws AS window_start, ws + 10000 AS window_end, avg(speed) AS avg_speed
FROM r GROUP BY ALL
"""

# Running number of violations per car in (ts_ms, reading_id) order (DuckDB SQL).
RUNNING_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, ts_ms, speed FROM car_readings)
SELECT reading_id, car_id, ts_ms,
       sum(CASE WHEN speed > 120 AND CAST(speed AS VARCHAR) NOT ILIKE '%nan%' THEN 1 ELSE 0 END)
         OVER (PARTITION BY car_id ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING) AS violations_so_far
FROM r
"""

# Position one second ahead of each reading (DuckDB SQL).
POSITION_PROJECTION_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, ts_ms, latitude, longitude, speed, heading FROM car_readings),
p AS (SELECT *, latitude + speed / 3600.0 * cos(radians(heading)) / 111.32 AS next_latitude FROM r)
SELECT reading_id, car_id, ts_ms, next_latitude,
       longitude + speed / 3600.0 * sin(radians(heading)) / (111.32 * cos(radians(next_latitude))) AS next_longitude
FROM p
"""

# One alert per reading above 110 °C, temperature rounded half up from its
# shortest decimal text (DuckDB SQL).
TEMPERATURE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, car_id, ts_ms, engine_temperature FROM car_readings)
SELECT reading_id, car_id, ts_ms,
       'High temperature alert for car ' || car_id || ': '
       || CAST(CAST(CAST(engine_temperature AS VARCHAR) AS DECIMAL(18, 2)) AS VARCHAR) || '°C' AS message
FROM r WHERE engine_temperature > 110 AND CAST(engine_temperature AS VARCHAR) NOT ILIKE '%nan%'
"""
