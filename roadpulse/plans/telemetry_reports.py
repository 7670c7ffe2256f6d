"""Telemetry and vehicle-dimension reports over landed tables.

Sources are ``vehicle_telemetry`` (a repeated ``telemetry_id`` is one
reading) and the ``vehicle_info`` change log (a repeated ``change_id`` is
one change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DAY_MS, HOUR_MS, MINUTE_MS, floor_div, window_start
from roadpulse.operators import enrichment, lateness, sessions, telemetry
from roadpulse.operators.prefix import prefix_aggregate
from roadpulse.sources.tables import (VEHICLE_INFO, VEHICLE_TELEMETRY, one_per_key,
                                      read_landed, read_table)

ARRIVAL = ["arrival_ts", "kafka_partition", "kafka_offset"]
# Tolerated disorder of the telemetry stream, ms.
TELEMETRY_LATENESS_MS = 5_000


def _telemetry(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return read_landed(spark, base_dir, VEHICLE_TELEMETRY, columns)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, VEHICLE_INFO,
                       ["vehicle_id", "updated_ms", "model", "owner"])


def vehicle_speed_stats_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean speed and reading count per vehicle and minute."""
    return telemetry.speed_stats(_telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "speed"]))


def vehicle_overspeed_tags(spark: SparkSession, base_dir: str,
                           threshold: float = telemetry.OVERSPEED_KMH) -> DataFrame:
    """Readings above the threshold, tagged ``over_speed``; others dropped."""
    raw = read_table(spark, base_dir, VEHICLE_TELEMETRY,
                     ["telemetry_id", "vehicle_id", "ts_ms", "speed", "soc", "event"])
    tagged = telemetry.tag_overspeed(raw, threshold)
    return one_per_key(tagged, ["telemetry_id"])


def vehicle_overspeed_stats_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of over-speed readings only, per vehicle and minute."""
    tags = vehicle_overspeed_tags(spark, base_dir)
    return telemetry.speed_stats(tags)


def vehicle_trips(spark: SparkSession, base_dir: str, gap_ms: int = sessions.TRIP_GAP_MS) -> DataFrame:
    """Trips per vehicle, split where no reading came for more than ``gap_ms``,
    with times, distance, top speed and state of charge."""
    return sessions.trips(_telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "speed", "soc"]), gap_ms)


def repeated_overspeed_alerts(spark: SparkSession, base_dir: str, n: int = 2,
                              within_ms: int = 60_000,
                              threshold: float = telemetry.OVERSPEED_KMH) -> DataFrame:
    """Over-speed readings that are at least the ``n``-th of their vehicle
    within ``within_ms``."""
    tags = vehicle_overspeed_tags(spark, base_dir, threshold)
    flagged = telemetry.repeated_within(tags, "vehicle_id", "ts_ms", "telemetry_id", n, within_ms)
    return flagged.select("telemetry_id", "vehicle_id", "ts_ms", "speed")


def vehicle_late_readings(spark: SparkSession, base_dir: str,
                          tolerance_ms: int = TELEMETRY_LATENESS_MS) -> DataFrame:
    """Readings behind a watermark of ``tolerance_ms`` when they arrived,
    with how far behind they were."""
    r = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms", *ARRIVAL])
    hw = lateness.arrival_high_water(r, ARRIVAL, "ts_ms")
    return (hw.where(lateness.late_by("high_water", "ts_ms", tolerance_ms))
            .select("telemetry_id", "vehicle_id", "ts_ms",
                    (F.col("high_water") - F.col("ts_ms")).alias("behind_ms")))


def vehicle_speed_stats_on_time(spark: SparkSession, base_dir: str,
                                allowed_ms: int = TELEMETRY_LATENESS_MS) -> DataFrame:
    """Per-minute speed statistics of the readings a streaming job with
    ``allowed_ms`` of tolerated disorder keeps: a reading whose window had
    closed when it arrived is dropped."""
    r = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "speed", *ARRIVAL])
    hw = lateness.arrival_high_water(r, ARRIVAL, "ts_ms")
    end = window_start("ts_ms", MINUTE_MS) + F.lit(MINUTE_MS)
    kept = hw.where(~lateness.window_closed("high_water", end, allowed_ms))
    return telemetry.speed_stats(kept)


def telemetry_stream_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of arrival: volume, distinct vehicles and latency percentiles."""
    r = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "arrival_ts"])
    return telemetry.delivery_metrics(r, "arrival_ts", "ts_ms", "vehicle_id", "vehicle_uv")


def latest_vehicle_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current model and owner per vehicle: the change with the largest change_id."""
    raw = read_table(spark, base_dir, VEHICLE_INFO,
                     ["change_id", "vehicle_id", "updated_ms", "model", "owner"])
    return enrichment.latest_state(raw)


def vehicle_info_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every change, per vehicle in (updated_ms, change_id) order."""
    hist = enrichment.validity_intervals(_changes(spark, base_dir))
    return hist.select("change_id", "vehicle_id", "model", "owner", "valid_from", "valid_to")


def enrich_telemetry_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its vehicle's current model and owner."""
    r = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "speed"])
    out = enrichment.enrich_latest(r, latest_vehicle_info(spark, base_dir))
    return out.select("telemetry_id", "vehicle_id", "ts_ms", "speed", "model", "owner")


def enrich_telemetry_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the model and owner current at its event time."""
    r = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms"])
    out = enrichment.enrich_as_of(r, _changes(spark, base_dir))
    return out.select("telemetry_id", "vehicle_id", "ts_ms", "model", "owner")


def fleet_owner_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner and UTC day: vehicles, distance, distance driven too fast and hard braking.

    A reading counts for the owner of its time, with the way to the vehicle's next reading."""
    readings = _telemetry(spark, base_dir, ["vehicle_id", "ts_ms", "speed", "event"]).where(telemetry.is_finite("speed"))
    ahead = prefix_aggregate(readings, "ts_ms", ["ts_ms", "telemetry_id"], floor_div("ts_ms", HOUR_MS), "next_ms",
                             how="min", keys=["vehicle_id"], following=True)
    since = F.col("next_ms") - F.col("ts_ms")
    km = F.when(since <= telemetry.PARKED_MS, F.col("speed") * since / F.lit(float(HOUR_MS))).otherwise(F.lit(0.0))
    owned = enrichment.enrich_as_of(ahead.withColumn("km", km), _changes(spark, base_dir))
    return (owned.groupBy("owner", window_start("ts_ms", DAY_MS).alias("day_start"))
            .agg(F.count_distinct("vehicle_id").alias("vehicles"), F.sum("km").alias("distance_km"),
                 F.sum(F.when(telemetry.above("speed", telemetry.OVERSPEED_KMH), F.col("km")).otherwise(0.0)).alias("overspeed_km"),
                 F.count_if(F.col("event") == "hard_brake").alias("hard_brakes")))


def _overspeed_stats_by(spark: SparkSession, base_dir: str, dim: str,
                        threshold: float) -> DataFrame:
    tags = vehicle_overspeed_tags(spark, base_dir, threshold).select(
        "telemetry_id", "vehicle_id", "ts_ms", "speed")
    enriched = enrichment.enrich_as_of(tags, _changes(spark, base_dir))
    start = window_start("ts_ms", HOUR_MS)
    return (enriched.groupBy(dim, start.alias("window_start"))
            .agg(F.avg("speed").alias("avg_speed"),
                 F.count(F.lit(1)).alias("reading_count"),
                 F.count_distinct("vehicle_id").alias("vehicle_count"))
            .select(dim, "window_start", (F.col("window_start") + F.lit(HOUR_MS)).alias("window_end"),
                    "avg_speed", "reading_count", "vehicle_count"))


def model_overspeed_stats(spark: SparkSession, base_dir: str,
                          threshold: float = telemetry.OVERSPEED_KMH) -> DataFrame:
    """Per model (as of each reading) and hour: mean over-speed, readings and vehicles.

    Only over-speed readings are looked up, since the lookup is per reading."""
    return _overspeed_stats_by(spark, base_dir, "model", threshold)


def owner_overspeed_stats(spark: SparkSession, base_dir: str,
                          threshold: float = telemetry.OVERSPEED_KMH) -> DataFrame:
    """Per owner (as of each reading) and hour: mean over-speed, readings and
    vehicles; readings with no known owner form the group with owner null."""
    return _overspeed_stats_by(spark, base_dir, "owner", threshold)


_NOT_NAN = "CAST(speed AS VARCHAR) NOT ILIKE '%nan%'"

# Mean speed and count per vehicle and minute (DuckDB SQL).
SPEED_STATS_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed FROM vehicle_telemetry)
SELECT vehicle_id, ts_ms - ts_ms % 60000 AS window_start, ts_ms - ts_ms % 60000 + 60000 AS window_end,
       avg(speed) AS avg_speed, count(*) AS reading_count
FROM r GROUP BY ALL
"""

# Readings above 80 km/h tagged over_speed (DuckDB SQL).
OVERSPEED_TAGS_SQL = f"""
SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed, soc, 'over_speed' AS event
FROM vehicle_telemetry WHERE speed > 80 AND {_NOT_NAN}
"""

# Mean and count of over-speed readings per vehicle and minute (DuckDB SQL).
OVERSPEED_STATS_MINUTE_SQL = f"""
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed FROM vehicle_telemetry
           WHERE speed > 80 AND {_NOT_NAN})
SELECT vehicle_id, ts_ms - ts_ms % 60000 AS window_start, ts_ms - ts_ms % 60000 + 60000 AS window_end,
       avg(speed) AS avg_speed, count(*) AS reading_count
FROM r GROUP BY ALL
"""

# Second over-speed of a vehicle within a minute (DuckDB SQL).
REPEATED_OVERSPEED_SQL = f"""
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed FROM vehicle_telemetry
           WHERE speed > 80 AND {_NOT_NAN})
SELECT telemetry_id, vehicle_id, ts_ms, speed FROM r
QUALIFY ts_ms - lag(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, telemetry_id) < 60000
"""

# Readings behind a 5-second watermark on arrival (DuckDB SQL).
LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, arrival_ts, kafka_partition, kafka_offset
           FROM vehicle_telemetry),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM r)
SELECT telemetry_id, vehicle_id, ts_ms, hw - ts_ms AS behind_ms FROM m WHERE ts_ms < hw - 5000
"""

# Per-minute statistics of the readings kept by a 5-second watermark (DuckDB SQL).
SPEED_STATS_ON_TIME_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed, arrival_ts, kafka_partition, kafka_offset
           FROM vehicle_telemetry),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM r)
SELECT vehicle_id, ts_ms - ts_ms % 60000 AS window_start, ts_ms - ts_ms % 60000 + 60000 AS window_end,
       avg(speed) AS avg_speed, count(*) AS reading_count
FROM m WHERE hw IS NULL OR ts_ms - ts_ms % 60000 + 60000 + 5000 > hw
GROUP BY ALL
"""

# Current state per vehicle, last change by change_id (DuckDB SQL).
LATEST_VEHICLE_INFO_SQL = """
SELECT vehicle_id, model, owner, updated_ms, change_id
FROM (SELECT DISTINCT change_id, vehicle_id, updated_ms, model, owner FROM vehicle_info)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY change_id DESC) = 1
"""

# Validity interval of each change (DuckDB SQL).
VEHICLE_INFO_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_id, vehicle_id, updated_ms, model, owner FROM vehicle_info)
SELECT change_id, vehicle_id, model, owner, updated_ms AS valid_from,
       lead(updated_ms) OVER (PARTITION BY vehicle_id ORDER BY updated_ms, change_id) AS valid_to
FROM c
"""

# Readings with the current vehicle state (DuckDB SQL).
ENRICH_LATEST_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed FROM vehicle_telemetry),
s AS (SELECT vehicle_id, model, owner
      FROM (SELECT DISTINCT change_id, vehicle_id, model, owner FROM vehicle_info)
      QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY change_id DESC) = 1)
SELECT r.telemetry_id, r.vehicle_id, r.ts_ms, r.speed, s.model, s.owner
FROM r LEFT JOIN s USING (vehicle_id)
"""

# Readings with the vehicle state current at their event time (DuckDB SQL).
ENRICH_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms FROM vehicle_telemetry),
c AS (SELECT DISTINCT change_id, vehicle_id, updated_ms, model, owner FROM vehicle_info),
p AS (SELECT r.telemetry_id, max(struct_pack(u := c.updated_ms, i := c.change_id)) AS best
      FROM r JOIN c ON c.vehicle_id = r.vehicle_id AND c.updated_ms <= r.ts_ms
      GROUP BY r.telemetry_id)
SELECT r.telemetry_id, r.vehicle_id, r.ts_ms, c.model, c.owner
FROM r LEFT JOIN p USING (telemetry_id) LEFT JOIN c ON c.change_id = p.best.i
"""

def _overspeed_by_sql(dim: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed FROM vehicle_telemetry
           WHERE speed > 80 AND {_NOT_NAN}),
c AS (SELECT DISTINCT change_id, vehicle_id, updated_ms, model, owner FROM vehicle_info),
p AS (SELECT r.telemetry_id, max(struct_pack(u := c.updated_ms, i := c.change_id)) AS best
      FROM r JOIN c ON c.vehicle_id = r.vehicle_id AND c.updated_ms <= r.ts_ms
      GROUP BY r.telemetry_id),
e AS (SELECT r.*, c.{dim} FROM r LEFT JOIN p USING (telemetry_id) LEFT JOIN c ON c.change_id = p.best.i)
SELECT {dim}, ts_ms - ts_ms % 3600000 AS window_start, ts_ms - ts_ms % 3600000 + 3600000 AS window_end,
       avg(speed) AS avg_speed, count(*) AS reading_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM e GROUP BY ALL
"""


# Over-speed statistics per model, and per owner, current at each reading's
# time (DuckDB SQL).
MODEL_OVERSPEED_SQL = _overspeed_by_sql("model")
OWNER_OVERSPEED_SQL = _overspeed_by_sql("owner")

# Delivery metrics per minute of arrival, exact counts and no percentiles
# (DuckDB SQL; used by the tests to check the estimates).
TELEMETRY_METRICS_EXACT_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, arrival_ts FROM vehicle_telemetry)
SELECT epoch_us(arrival_ts) // 60000000 * 60000 AS minute_start, count(*) AS event_count,
       count(DISTINCT vehicle_id) AS vehicle_uv
FROM r GROUP BY ALL
"""

# Trips per vehicle, split at gaps of more than five minutes (DuckDB SQL).
VEHICLE_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed, soc FROM vehicle_telemetry WHERE isfinite(speed)),
n AS (SELECT *, lag(ts_ms) OVER w AS before, lead(ts_ms) OVER w AS after FROM r
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts_ms, telemetry_id)),
t AS (SELECT *, sum(CASE WHEN ts_ms - before <= 300000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY vehicle_id ORDER BY ts_ms, telemetry_id) AS trip FROM n)
SELECT vehicle_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       sum(CASE WHEN after - ts_ms <= 300000 THEN speed * (after - ts_ms) / 3600000 ELSE 0 END) AS distance_km,
       max(speed) AS top_speed, first(soc ORDER BY ts_ms, telemetry_id) AS start_soc,
       last(soc ORDER BY ts_ms, telemetry_id) AS end_soc
FROM t GROUP BY vehicle_id, trip
"""

# Distance, fast distance and hard braking per owner and UTC day (DuckDB SQL).
OWNER_SCORECARD_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, ts_ms, speed, event FROM vehicle_telemetry WHERE isfinite(speed)),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, telemetry_id) - ts_ms AS ms FROM r),
c AS (SELECT DISTINCT change_id, vehicle_id, updated_ms, owner FROM vehicle_info),
p AS (SELECT r.telemetry_id, max(struct_pack(u := c.updated_ms, i := c.change_id)) AS best
      FROM r JOIN c ON c.vehicle_id = r.vehicle_id AND c.updated_ms <= r.ts_ms GROUP BY r.telemetry_id),
k AS (SELECT n.*, c.owner, CASE WHEN ms <= 300000 THEN speed * ms / 3600000 ELSE 0 END AS km
      FROM n LEFT JOIN p USING (telemetry_id) LEFT JOIN c ON c.change_id = p.best.i)
SELECT owner, ts_ms // 86400000 * 86400000 AS day_start, count(DISTINCT vehicle_id) AS vehicles, sum(km) AS distance_km,
       sum(CASE WHEN speed > 80 THEN km ELSE 0 END) AS overspeed_km, count(*) FILTER (event = 'hard_brake') AS hard_brakes
FROM k GROUP BY ALL
"""
