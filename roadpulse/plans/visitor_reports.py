"""Unique-visitor reports over the landed ``user_behavior`` table.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
Replayed copies of an event share its ``event_id`` and carry the same user,
product and time, so they cannot change a distinct count; these reports
therefore skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import DAY_MS, HOUR_MS
from roadpulse.operators import visitors
from roadpulse.session import new_checkpoint_path
from roadpulse.sources.tables import USER_BEHAVIOR, read_table


def behavior_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, USER_BEHAVIOR, ["user_id", "product_id", "ts_ms"])
    return visitors.valid_visits(events)


def behavior_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.minute_sketches(behavior_visits(spark, base_dir))


def product_minute_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mergeable distinct-user sketch per product and minute, with its estimate."""
    return visitors.with_estimate(behavior_panes(spark, base_dir))


def store_minute_sketches(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the product-minute sketch table to ``path``: one row per
    product and minute (``product_id, window_start, window_end, sketch``),
    the stored unit that hours and days are built from."""
    behavior_panes(spark, base_dir).write.parquet(path)


def rollup_stored_sketches(spark: SparkSession, path: str, size_ms: int) -> DataFrame:
    """``product_id, window_start, window_end, uv`` per product and window
    of ``size_ms``, as unions of the stored minute sketches at ``path``."""
    panes = spark.read.parquet(path)
    return visitors.with_estimate(visitors.rollup_sketches(panes, size_ms), "uv").drop("sketch")


def _stored_rollup(spark: SparkSession, base_dir: str, size_ms: int) -> DataFrame:
    # The minute sketches are stored once below the shared checkpoint folder
    # and the windows are built from the stored table.
    path = new_checkpoint_path(spark, "minute-sketches")
    store_minute_sketches(spark, base_dir, path)
    return rollup_stored_sketches(spark, path, size_ms)


def product_hourly_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per product and clock hour, as unions of stored minute sketches."""
    return _stored_rollup(spark, base_dir, HOUR_MS)


def product_daily_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per product and UTC day, as unions of stored minute sketches."""
    return _stored_rollup(spark, base_dir, DAY_MS).select(
        "product_id", F.col("window_start").alias("day_start"), "uv")


def product_trailing_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active product minute ending at E, estimated distinct users in [E - 1 h, E)."""
    return visitors.trailing_uv(behavior_panes(spark, base_dir))


def product_trailing_uv_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact counterpart of :func:`product_trailing_uv`."""
    return visitors.trailing_uv_exact(behavior_visits(spark, base_dir))


def product_uv_sliding_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users for every one-hour window sliding by a minute."""
    return visitors.sliding_uv(behavior_panes(spark, base_dir))


def product_uv_sliding_hour_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users for every one-hour window sliding by a minute."""
    return visitors.sliding_uv_exact(behavior_visits(spark, base_dir))


def product_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct viewers, carters and buyers per product and UTC day, and the
    viewers who bought the product at or after their first view that day."""
    events = read_table(spark, base_dir, USER_BEHAVIOR, ["user_id", "product_id", "ts_ms", "event_type"])
    return visitors.daily_conversion(visitors.valid_visits(events))


# Viewers, carters, buyers and converted viewers per product and UTC day
# (DuckDB SQL).
CONVERSION_DAILY_SQL = """
WITH e AS (
  SELECT product_id, user_id, ts_ms, ts_ms // 86400000 * 86400000 AS day_start,
         translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM user_behavior
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL
), p AS (
  SELECT DISTINCT v.product_id, v.day_start, v.user_id
  FROM e v JOIN e b USING (product_id, day_start, user_id)
  WHERE v.kind = 'view' AND b.kind = 'purchase' AND b.ts_ms >= v.ts_ms
), c AS (SELECT product_id, day_start, count(*) AS converted FROM p GROUP BY ALL)
SELECT product_id, day_start, count(DISTINCT user_id) FILTER (kind = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (kind = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (kind = 'purchase') AS buyers, coalesce(any_value(converted), 0) AS converted
FROM e LEFT JOIN c USING (product_id, day_start)
WHERE kind IN ('view', 'cart', 'purchase')
GROUP BY product_id, day_start
"""

# Exact distinct users per product for every one-hour window sliding by a
# minute, over valid behaviour events (DuckDB SQL).
SLIDING_HOUR_EXACT_SQL = """
WITH v AS (
  SELECT DISTINCT product_id, user_id, ts_ms // 60000 AS k
  FROM user_behavior
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT product_id, (k - i) * 60000 AS window_start, (k - i) * 60000 + 3600000 AS window_end,
       count(DISTINCT user_id) AS uv
FROM v, range(60) r(i)
GROUP BY ALL
"""

# Exact distinct users over the trailing hour of every active product minute
# (DuckDB SQL).
TRAILING_HOUR_EXACT_SQL = """
WITH v AS (
  SELECT DISTINCT product_id, user_id, ts_ms // 60000 AS k
  FROM user_behavior
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL
), ends AS (SELECT DISTINCT product_id, (k + 1) * 60000 AS e FROM v)
SELECT ends.product_id, e - 3600000 AS window_start, e AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM ends JOIN v ON v.product_id = ends.product_id
  AND v.k * 60000 >= e - 3600000 AND v.k * 60000 < e
GROUP BY ALL
"""
