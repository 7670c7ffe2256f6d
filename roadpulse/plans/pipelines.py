"""End-to-end topic jobs, replayed over raw topic dumps in batch.

Each job reads a topic from its earliest offset, parses it, applies the
stream's event-time rule in arrival order ``(kafka_ts, kafka_partition,
kafka_offset)`` and aggregates.  The streaming forms of the same jobs, with
sinks and checkpoints, are in :mod:`roadpulse.streaming.jobs`; these batch
forms state exactly which records a continuously running job keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS, window_start
from roadpulse.operators import enrichment, fleet, lateness, sessions, telemetry, visitors
from roadpulse.plans import topic_jobs
from roadpulse.sinks import results
from roadpulse.sources.tables import VEHICLE_INFO, read_landed

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
FIVE_MIN_MS = 300_000
TEN_S_MS = 10_000
# Tolerated disorder of the fleet and telemetry topics, ms.
FLEET_LATENESS_MS = 5_000
# Tolerated disorder of the behaviour topic (dense sliding hour), ms.
DENSE_LATENESS_MS = 30_000
# A click minute first fires 5 s after it ends and takes revisions up to
# 10 s after it ends (the total lateness of the click topic), ms.
BUCKET_FIRE_MS = 5_000
BUCKET_ALLOWED_MS = 10_000


def _on_time(df: DataFrame, event_time: str, size_ms: int, allowed_ms: int) -> DataFrame:
    """Records whose tumbling window was still open on arrival."""
    hw = lateness.arrival_high_water(df, ARRIVAL, event_time)
    end = window_start(event_time, size_ms) + F.lit(size_ms)
    return hw.where(~lateness.window_closed("high_water", end, allowed_ms))


# ---------------------------------------------------------------- cars

def car_speed_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean speed per car and 10-second window of arrival (broker) time."""
    cars = topic_jobs.car_messages(spark, base_dir)
    start = fleet.arrival_window_start_ms("kafka_ts", TEN_S_MS)
    return fleet.tumbling_mean(cars, "car_id", start, TEN_S_MS)


def fleet_violation_sums_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of speeds above 120 km/h per car and five-minute event-time window,
    over the messages still on time for their window."""
    kept = _on_time(topic_jobs.car_messages(spark, base_dir), "ts_ms", FIVE_MIN_MS,
                    FLEET_LATENESS_MS)
    return fleet.tumbling_sum(fleet.speed_violations(kept), "car_id", "ts_ms", FIVE_MIN_MS)


def fleet_temperature_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per car message with engine temperature above 110 °C."""
    hot = fleet.overheated(topic_jobs.car_messages(spark, base_dir))
    return (fleet.temperature_alerts(hot)
            .select("kafka_partition", "kafka_offset", "car_id", "message"))


def fleet_speed_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean speed per car and five-minute event-time window, on-time messages only."""
    kept = _on_time(topic_jobs.car_messages(spark, base_dir), "ts_ms", FIVE_MIN_MS,
                    FLEET_LATENESS_MS)
    return fleet.tumbling_mean(kept, "car_id", "ts_ms", FIVE_MIN_MS)


def car_current_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every car's newest message: the largest event time and, among equal
    ones, the last arrival.  Messages without a car id give no row."""
    cars = topic_jobs.car_messages(spark, base_dir).where(F.col("car_id").isNotNull())
    return fleet.newest_reading(cars, ["ts_ms", *ARRIVAL])


# ---------------------------------------------------------------- telemetry

def overspeed_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle and minute, mean and count of the over-speed readings that
    were on time.  Every frame moves time, over-speed or not.  Each reading
    gets the model and owner current at its time.  The statistics do not return
    them; how many readings have none is observed as ``overspeed_lookup``."""
    frames = topic_jobs.telemetry_frames(spark, base_dir)
    kept = _on_time(frames, "ts_ms", MINUTE_MS, FLEET_LATENESS_MS)
    changes = read_landed(spark, base_dir, VEHICLE_INFO,
                          ["vehicle_id", "updated_ms", "model", "owner"])
    known = enrichment.enrich_as_of(telemetry.tag_overspeed(kept), changes).observe(
        "overspeed_lookup", F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("model").isNull() & F.col("owner").isNull()).alias("unknown_vehicle"))
    return telemetry.speed_stats(known)


def overspeed_stats_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The over-speed statistics as published: each row as a JSON object of
    its columns, keyed by vehicle id."""
    return results.row_json(overspeed_stats_job(spark, base_dir), "vehicle_id")


def overspeed_events_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over-speed frames tagged ``over_speed`` with the model and owner
    current at each frame's time."""
    frames = topic_jobs.telemetry_frames(spark, base_dir).drop("kafka_ts")
    tagged = telemetry.tag_overspeed(frames)
    changes = read_landed(spark, base_dir, VEHICLE_INFO,
                          ["vehicle_id", "updated_ms", "model", "owner"])
    out = enrichment.enrich_as_of(tagged, changes)
    return out.select("kafka_partition", "kafka_offset", "vehicle_id", "ts_ms", "speed", "soc",
                      "event", "model", "owner")


def overspeed_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of repeated over-speeding from the telemetry topic, with the model
    and owner current when each began.  Late frames count like all others."""
    frames = topic_jobs.telemetry_frames(spark, base_dir).select("vehicle_id", "ts_ms", "speed")
    spells = sessions.overspeed_incidents(telemetry.tag_overspeed(frames))
    changes = read_landed(spark, base_dir, VEHICLE_INFO,
                          ["vehicle_id", "updated_ms", "model", "owner"])
    return enrichment.enrich_as_of(spells, changes, fact_time="started_ms")


def vehicle_odometer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's running distance, one row per frame that was on time.
    Every frame moves time; frames without a finite speed give no row."""
    frames = topic_jobs.telemetry_frames(spark, base_dir).select(*ARRIVAL, "vehicle_id", "ts_ms", "speed")
    late = F.coalesce(lateness.late_by("high_water", "ts_ms", FLEET_LATENESS_MS), F.lit(False))
    kept = lateness.arrival_high_water(frames, ARRIVAL, "ts_ms").where(~late & telemetry.is_finite("speed"))
    return telemetry.odometer(kept, ["ts_ms", *topic_jobs.POSITION]).select(
        *topic_jobs.POSITION, "vehicle_id", "ts_ms", "odometer_km")


# ---------------------------------------------------------------- visitors

def product_uv_dense_job(spark: SparkSession, base_dir: str,
                         allowed_ms: int = DENSE_LATENESS_MS) -> DataFrame:
    """Distinct users per product for every sliding hour, from parsed
    behaviour messages; an event counts only in the windows still open on
    its arrival.  Exact counts by the interval sweep."""
    accepted, _ = topic_jobs.behavior_split(spark, base_dir)
    kept = visitors.valid_visits(accepted, ts=None)
    hw = lateness.arrival_high_water(kept, ARRIVAL, "ts_ms")
    ranges = visitors.open_window_ranges(hw, allowed_ms=allowed_ms)
    return visitors.sliding_uv_from_ranges(ranges, HOUR_MS, MINUTE_MS, "uv")


def product_uv_dense_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense job's results as its unkeyed topic carries them: one
    ``ProductUVResult{productId='p', uv=1, windowStart=0, windowEnd=3600000}``
    line per product and sliding hour."""
    return results.uv_text(product_uv_dense_job(spark, base_dir))


def _clicks_with_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = visitors.valid_visits(topic_jobs.click_messages(spark, base_dir), ts=None)
    return lateness.arrival_high_water(clicks, ARRIVAL, "event_time_ms")


def _bucket_closed(allowed_ms: int) -> F.Column:
    end = window_start("event_time_ms", MINUTE_MS) + F.lit(MINUTE_MS)
    return lateness.window_closed("high_water", end, allowed_ms)


def product_uv_bucketed_job(spark: SparkSession, base_dir: str,
                            allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """Trailing-hour estimates per active product minute over the clicks the
    bucketed job keeps (a click whose minute ended ``allowed_ms`` or more
    before the high water is dropped)."""
    kept = _clicks_with_high_water(spark, base_dir).where(~_bucket_closed(allowed_ms))
    panes = visitors.minute_sketches(kept, ts="event_time_ms")
    return visitors.trailing_uv(panes)


def product_uv_revision_feed(spark: SparkSession, base_dir: str,
                             fire_ms: int = BUCKET_FIRE_MS,
                             allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """The bucketed job's results topic as a consumer reads it: one row per
    published trailing-hour row, the first publication of each product
    minute and every late revision after it (``revision`` 0, 1, ...).  A
    minute fires ``fire_ms`` after it ends; each click arriving between
    ``fire_ms`` and ``allowed_ms`` after the end re-publishes it.  The last
    revision of each minute is the bucketed job's final row.  ``key`` and
    ``value`` are the message as published: the product id, and the JSON
    object ``productId, uvCount, windowEnd, windowStart``."""
    hw = _clicks_with_high_water(spark, base_dir).withColumnRenamed("event_time_ms", "ts_ms")
    feed = visitors.trailing_uv_revisions(hw, ARRIVAL, fire_ms=fire_ms, allowed_ms=allowed_ms)
    return results.uv_json(feed)


def click_late_drops(spark: SparkSession, base_dir: str,
                     allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """The clicks the bucketed job drops, with how far behind the stream they were."""
    hw = _clicks_with_high_water(spark, base_dir)
    return (hw.where(_bucket_closed(allowed_ms))
            .select("kafka_partition", "kafka_offset", "product_id", "event_time_ms",
                    (F.col("high_water") - F.col("event_time_ms")).alias("behind_ms")))


_CARS = """
WITH j AS (SELECT kafka_partition, kafka_offset, kafka_ts, msg_key, value::JSON AS v
           FROM (SELECT DISTINCT * FROM car_messages)),
c AS (SELECT kafka_partition, kafka_offset, kafka_ts, v->>'carId' AS car_id,
             coalesce(CAST(v->>'timestamp' AS DOUBLE), 0)::BIGINT AS ts_ms,
             CAST(v->>'speed' AS DOUBLE) AS speed,
             CAST(v->>'engineTemperature' AS DOUBLE) AS engine_temperature FROM j)"""

_CAR_HW = _CARS + """,
m AS (SELECT *, max(ts_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM c),
k AS (SELECT * FROM m WHERE hw IS NULL OR ts_ms - ts_ms % 300000 + 300000 + 5000 > hw)"""

# Mean speed per car and 10-second window of broker time (DuckDB SQL).
CAR_SPEED_MEANS_JOB_SQL = _CARS + """
SELECT car_id, epoch_us(kafka_ts) // 10000000 * 10000 AS window_start,
       epoch_us(kafka_ts) // 10000000 * 10000 + 10000 AS window_end, avg(speed) AS avg_speed
FROM c GROUP BY ALL
"""

# Violation sums of on-time car messages (DuckDB SQL).
FLEET_VIOLATION_SUMS_JOB_SQL = _CAR_HW + """
SELECT car_id, ts_ms - ts_ms % 300000 AS window_start, ts_ms - ts_ms % 300000 + 300000 AS window_end,
       sum(speed) AS speed_sum
FROM k WHERE speed > 120 GROUP BY ALL
"""

# Five-minute mean speeds of on-time car messages (DuckDB SQL).
FLEET_SPEED_MEANS_JOB_SQL = _CAR_HW + """
SELECT car_id, ts_ms - ts_ms % 300000 AS window_start, ts_ms - ts_ms % 300000 + 300000 AS window_end,
       avg(speed) AS avg_speed
FROM k GROUP BY ALL
"""

# Temperature alerts from car messages (DuckDB SQL).
FLEET_TEMPERATURE_ALERTS_JOB_SQL = _CARS + """
SELECT kafka_partition, kafka_offset, car_id,
       'High temperature alert for car ' || car_id || ': '
       || CAST(CAST(CAST(engine_temperature AS VARCHAR) AS DECIMAL(18, 2)) AS VARCHAR) || '°C' AS message
FROM c WHERE engine_temperature > 110
"""

_CLICKS = """
WITH j AS (SELECT kafka_partition, kafka_offset, kafka_ts, decode(value)::JSON AS v
           FROM (SELECT DISTINCT * FROM click_messages)),
c AS (SELECT kafka_partition, kafka_offset, kafka_ts, v->>'userId' AS user_id, v->>'productId' AS product_id,
             coalesce(CAST(v->>'eventTime' AS DOUBLE), 0)::BIGINT AS t FROM j
      WHERE v->>'userId' IS NOT NULL AND v->>'productId' IS NOT NULL),
m AS (SELECT *, max(t) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM c)"""

# Clicks dropped by the bucketed job (DuckDB SQL).
CLICK_LATE_DROPS_SQL = _CLICKS + """
SELECT kafka_partition, kafka_offset, product_id, t AS event_time_ms, hw - t AS behind_ms
FROM m WHERE t - t % 60000 + 60000 + 10000 <= hw
"""

# Exact trailing-hour users over the clicks the bucketed job keeps (DuckDB
# SQL; the job estimates the same counts).
BUCKETED_UV_EXACT_SQL = _CLICKS + """,
k AS (SELECT DISTINCT product_id, user_id, t // 60000 AS b FROM m
      WHERE hw IS NULL OR t - t % 60000 + 60000 + 10000 > hw),
e AS (SELECT DISTINCT product_id, b FROM k)
SELECT e.product_id, (e.b + 1) * 60000 - 3600000 AS window_start, (e.b + 1) * 60000 AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM e JOIN k ON k.product_id = e.product_id AND k.b BETWEEN e.b - 59 AND e.b
GROUP BY ALL
"""

# The newest message of every car (DuckDB SQL).
CAR_CURRENT_STATE_SQL = """
WITH j AS (SELECT kafka_partition, kafka_offset, kafka_ts, value::JSON AS v FROM (SELECT DISTINCT * FROM car_messages)),
c AS (SELECT kafka_partition, kafka_offset, kafka_ts, v->>'carId' AS car_id,
             coalesce(CAST(v->>'timestamp' AS DOUBLE), 0)::BIGINT AS ts_ms,
             coalesce(CAST(v->>'latitude' AS DOUBLE), 0) AS latitude, coalesce(CAST(v->>'longitude' AS DOUBLE), 0) AS longitude,
             coalesce(CAST(v->>'speed' AS DOUBLE), 0) AS speed, coalesce(CAST(v->>'fuelLevel' AS DOUBLE), 0) AS fuel_level,
             coalesce(CAST(v->>'engineTemperature' AS DOUBLE), 0) AS engine_temperature, v->>'status' AS status,
             coalesce(CAST(v->>'heading' AS DOUBLE), 0) AS heading FROM j)
SELECT car_id, ts_ms, latitude, longitude, speed, fuel_level, engine_temperature, status, heading
FROM c WHERE car_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY ts_ms DESC, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""
