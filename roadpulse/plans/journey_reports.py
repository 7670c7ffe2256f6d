"""Reports on what customers do: visits, abandoned carts and the products of the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import MINUTE_MS, window_start
from roadpulse.operators import journeys, lateness, visitors
from roadpulse.plans import topic_jobs
from roadpulse.sources.tables import CLICK_MESSAGES, SALE_CLICK_MESSAGES, USER_BEHAVIOR, read_landed

# A click counts until this long after the end of its minute, ms.
CLICK_ALLOWED_MS = 10_000


def _known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with a time and a user; the empty user id stands for many people."""
    events = read_landed(spark, base_dir, USER_BEHAVIOR, ["user_id", "product_id", "ts_ms", "event_type"])
    return events.where((F.col("user_id") != "") & F.col("ts_ms").isNotNull())


def user_visits(spark: SparkSession, base_dir: str, gap_ms: int = journeys.VISIT_GAP_MS) -> DataFrame:
    """Each user's visits with times, landing product, products seen and purchases."""
    return journeys.user_visits(_known_users(spark, base_dir), gap_ms)


def abandoned_carts_job(spark: SparkSession, base_dir: str, wait_ms: int = journeys.CART_WAIT_MS) -> DataFrame:
    """Products put in the cart and not bought within ``wait_ms``, to remind the user.
    Late events count, so a late purchase takes its row away."""
    return journeys.abandoned_carts(_known_users(spark, base_dir).where(F.col("product_id").isNotNull()), wait_ms)


def hot_products_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every minute, the ``k`` products of both click topics with the most distinct
    visitors over the hour before.  A click that comes later than ``CLICK_ALLOWED_MS``
    after its minute is left out."""
    topics = [topic_jobs.click_messages(spark, base_dir, name).withColumn("topic", F.lit(i))
              for i, name in enumerate([CLICK_MESSAGES, SALE_CLICK_MESSAGES])]
    clicks = visitors.valid_visits(topics[0].unionByName(topics[1]), ts=None)
    seen = lateness.arrival_high_water(clicks, ["kafka_ts", "topic", *topic_jobs.POSITION], "event_time_ms")
    end = window_start("event_time_ms", MINUTE_MS) + F.lit(MINUTE_MS)
    kept = seen.where(~lateness.window_closed("high_water", end, CLICK_ALLOWED_MS))
    return journeys.top_products(visitors.sliding_uv_exact(kept, ts="event_time_ms"), k)


# Visits of each user, half an hour apart (DuckDB SQL).
USER_VISITS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, user_id, product_id, ts_ms,
         translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM user_behavior WHERE user_id <> '' AND ts_ms IS NOT NULL
), s AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS new FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id)
), v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS visit FROM s)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
       first(product_id ORDER BY ts_ms, event_id) FILTER (product_id IS NOT NULL) AS landing_product,
       count(DISTINCT product_id) AS product_count, count(*) FILTER (kind = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""

# Cart events without a purchase or another cart event in the hour after (DuckDB SQL).
ABANDONED_CARTS_SQL = """
WITH e AS (
  SELECT user_id, product_id, ts_ms,
         translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM user_behavior WHERE user_id <> '' AND product_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT DISTINCT user_id, product_id, ts_ms AS carted_ms FROM e c
WHERE kind = 'cart' AND ts_ms + 3600000 < (SELECT max(ts_ms) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e n WHERE n.user_id = c.user_id AND n.product_id = c.product_id AND n.ts_ms <= c.ts_ms + 3600000
                  AND (n.kind = 'purchase' AND n.ts_ms >= c.ts_ms OR n.kind = 'cart' AND n.ts_ms > c.ts_ms))
"""
