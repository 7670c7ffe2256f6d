"""Replays of the behaviour stream's event-time rules on the landed table.

A streaming job over ``user_behavior`` judges each event against the largest
event time it has already seen (its watermark).  These reports apply the
same rule to the landed table, record by record in arrival order
``(ingest_ts, kafka_partition, kafka_offset)``, so they state exactly what a
job with that tolerance keeps, revises or drops.

Only valid events (user, product and time present) count and move time.
Replayed copies carry the same arrival position and time as the original, so
they never change a high-water mark; outputs that list events are reduced
to one row per ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import sketches
from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS, window_start
from roadpulse.operators import lateness, telemetry, visitors
from roadpulse.sources.tables import USER_BEHAVIOR, one_per_key, read_landed, read_table

ARRIVAL = ["ingest_ts", "kafka_partition", "kafka_offset"]
# Tolerated disorder of the dense sliding-hour job, ms.
DENSE_LATENESS_MS = 30_000
# A minute bucket first fires 5 s after it ends and accepts rows for 5 s more.
BUCKET_FIRE_MS = 5_000
BUCKET_ALLOWED_MS = 10_000


def _valid_with_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, USER_BEHAVIOR,
                        ["event_id", "user_id", "product_id", "ts_ms", *ARRIVAL])
    valid = visitors.valid_visits(events)
    return lateness.arrival_high_water(valid, ARRIVAL, "ts_ms")


def behavior_late_events(spark: SparkSession, base_dir: str,
                         tolerance_ms: int = DENSE_LATENESS_MS) -> DataFrame:
    """Valid events behind a watermark of ``tolerance_ms`` when they arrived."""
    hw = _valid_with_high_water(spark, base_dir)
    late = hw.where(lateness.late_by("high_water", "ts_ms", tolerance_ms)).select(
        "event_id", "product_id", "ts_ms", (F.col("high_water") - F.col("ts_ms")).alias("behind_ms"))
    return one_per_key(late, ["event_id"])


def product_uv_on_time(spark: SparkSession, base_dir: str,
                       allowed_ms: int = DENSE_LATENESS_MS) -> DataFrame:
    """Distinct users per product and sliding hour, counting an event only in
    the windows still open when it arrived (``window_end + allowed > high
    water``).  The open windows of an event are a contiguous run of window
    starts, so the exact interval sweep applies; the count is exact."""
    hw = _valid_with_high_water(spark, base_dir)
    ranges = visitors.open_window_ranges(hw, allowed_ms=allowed_ms)
    return visitors.sliding_uv_from_ranges(ranges, HOUR_MS, MINUTE_MS, "uv")


def _bucket_end() -> F.Column:
    return window_start("ts_ms", MINUTE_MS) + F.lit(MINUTE_MS)


def product_trailing_uv_on_time(spark: SparkSession, base_dir: str,
                                allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """Trailing-hour estimates per active product minute over the events a
    bucketed job keeps: an event whose minute ended ``allowed_ms`` or more
    before the high water is dropped."""
    hw = _valid_with_high_water(spark, base_dir)
    kept = hw.where(~lateness.window_closed("high_water", _bucket_end(), allowed_ms))
    return visitors.trailing_uv(visitors.minute_sketches(kept))


def product_uv_late_corrections(spark: SparkSession, base_dir: str,
                                allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """The trailing-hour rows that dropped events would have changed: exact
    users with (``complete_uv``) and without them (``live_uv``, null where the
    live job published nothing)."""
    hw = _valid_with_high_water(spark, base_dir)
    kept = ~lateness.window_closed("high_water", _bucket_end(), allowed_ms)
    return (visitors.trailing_uv_exact(hw, out="complete_uv", marked=kept, marked_out="live_uv")
            .where("live_uv IS NULL OR live_uv < complete_uv")
            .select("product_id", "window_start", "window_end", "live_uv", "complete_uv"))


def minute_bucket_revisions(spark: SparkSession, base_dir: str,
                            fire_ms: int = BUCKET_FIRE_MS,
                            allowed_ms: int = BUCKET_ALLOWED_MS) -> DataFrame:
    """Per product minute: the final estimate and how many times the bucket
    is emitted.  A bucket fires once ``fire_ms`` after its end if an event
    arrived before that; each event arriving between ``fire_ms`` and
    ``allowed_ms`` after the end re-emits it; later events are dropped."""
    hw = _valid_with_high_water(spark, base_dir)
    end = _bucket_end()
    kept = hw.where(~lateness.window_closed("high_water", end, allowed_ms))
    revision = lateness.window_closed("high_water", end, fire_ms)
    return (kept.groupBy("product_id", window_start("ts_ms", MINUTE_MS).alias("window_start"))
            .agg(sketches.estimate(sketches.sketch_of("user_id")).alias("uv"),
                 F.count_distinct(F.when(revision, F.col("event_id"))).alias("_revisions"),
                 F.max(F.when(~revision, 1).otherwise(0)).alias("_first"))
            .select("product_id", "window_start",
                    (F.col("window_start") + F.lit(MINUTE_MS)).alias("window_end"), "uv",
                    (F.col("_revisions") + F.col("_first")).cast("long").alias("emissions")))


def behavior_stream_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of ingest: event volume, distinct users and latency percentiles."""
    events = read_landed(spark, base_dir, USER_BEHAVIOR, ["user_id", "ts_ms", "ingest_ts"])
    return telemetry.delivery_metrics(events, "ingest_ts", "ts_ms", "user_id", "user_uv")


_HW = """
v AS (SELECT * FROM user_behavior
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM v)"""

# Valid behaviour events behind a 30-second watermark on arrival (DuckDB SQL).
LATE_EVENTS_SQL = f"""
WITH {_HW}
SELECT DISTINCT event_id, product_id, ts_ms, hw - ts_ms AS behind_ms FROM m WHERE ts_ms < hw - 30000
"""

# Exact sliding-hour users counting each event only in windows open on its
# arrival (DuckDB SQL).
UV_ON_TIME_SQL = f"""
WITH {_HW},
w AS (SELECT product_id, user_id, (ts_ms // 60000 - i) * 60000 AS window_start, hw FROM m, range(60) r(i))
SELECT product_id, window_start, window_start + 3600000 AS window_end, count(DISTINCT user_id) AS uv
FROM w WHERE hw IS NULL OR window_start + 3600000 + 30000 > hw
GROUP BY ALL
"""

# Exact trailing-hour users over the events a bucketed job keeps (DuckDB SQL;
# the report estimates the same counts).
TRAILING_ON_TIME_EXACT_SQL = f"""
WITH {_HW},
k AS (SELECT DISTINCT product_id, user_id, ts_ms // 60000 AS b FROM m
      WHERE hw IS NULL OR (ts_ms // 60000 + 1) * 60000 + 10000 > hw),
e AS (SELECT DISTINCT product_id, b FROM k)
SELECT e.product_id, (e.b + 1) * 60000 - 3600000 AS window_start, (e.b + 1) * 60000 AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM e JOIN k ON k.product_id = e.product_id AND k.b BETWEEN e.b - 59 AND e.b
GROUP BY ALL
"""

# Exact users and emissions per product minute (DuckDB SQL; the report
# estimates the users).
BUCKET_REVISIONS_EXACT_SQL = f"""
WITH {_HW},
t AS (SELECT *, (ts_ms // 60000 + 1) * 60000 AS e FROM m)
SELECT product_id, e - 60000 AS window_start, e AS window_end, count(DISTINCT user_id) AS uv,
       count(DISTINCT CASE WHEN hw IS NOT NULL AND e + 5000 <= hw THEN event_id END)
       + max(CASE WHEN hw IS NULL OR e + 5000 > hw THEN 1 ELSE 0 END) AS emissions
FROM t WHERE hw IS NULL OR e + 10000 > hw
GROUP BY ALL
"""

# Exact volume and users per minute of ingest (DuckDB SQL).
BEHAVIOR_METRICS_EXACT_SQL = """
WITH r AS (SELECT DISTINCT event_id, user_id, ts_ms, ingest_ts FROM user_behavior)
SELECT epoch_us(ingest_ts) // 60000000 * 60000 AS minute_start, count(*) AS event_count,
       count(DISTINCT user_id) AS user_uv
FROM r GROUP BY ALL
"""

# Exact trailing-hour users with and without the events that a bucketed job
# drops, where they differ (DuckDB SQL).
LATE_CORRECTIONS_SQL = f"""
WITH {_HW},
w AS (SELECT DISTINCT product_id, user_id, ts_ms // 60000 AS k,
             coalesce((ts_ms // 60000 + 1) * 60000 + 10000 <= hw, false) AS late FROM m),
e AS (SELECT product_id, k, bool_and(late) AS unseen FROM w GROUP BY ALL),
c AS (SELECT e.product_id, e.k, unseen, count(DISTINCT user_id) AS complete_uv,
             count(DISTINCT user_id) FILTER (NOT late) AS kept_uv
      FROM e JOIN w ON w.product_id = e.product_id AND w.k BETWEEN e.k - 59 AND e.k GROUP BY ALL)
SELECT product_id, (k + 1) * 60000 - 3600000 AS window_start, (k + 1) * 60000 AS window_end,
       CASE WHEN NOT unseen THEN kept_uv END AS live_uv, complete_uv
FROM c WHERE unseen OR kept_uv < complete_uv
"""
