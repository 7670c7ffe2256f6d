"""Properties that hold between jobs: sketch accuracy at a large number of
users, trailing hours as a subset of sliding hours, copies leaving the
counts unchanged, and enrichment keeping one row per reading."""

from pyspark.sql import functions as F

from roadpulse.operators import visitors
from roadpulse.plans import telemetry_reports as T
from roadpulse.plans import visitor_reports as V

USERS = 150_000


def test_sketch_estimates_within_bound_at_many_users(spark):
    # Generated here: one product visited by USERS users spread over an hour,
    # each user twice, plus a second product with a handful of users.
    ids = spark.range(2 * USERS)
    visits = ids.select(
        F.when(F.col("id") % 1000 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("product_id"),
        F.concat(F.lit("u"), (F.col("id") % USERS).cast("string")).alias("user_id"),
        ((F.col("id") * 7919) % 3_600_000).alias("ts_ms"))
    exact = {r.product_id: r.n for r in visits.groupBy("product_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    panes = visitors.minute_sketches(visits)
    hourly = {r.product_id: r.uv_estimate for r in
              visitors.with_estimate(visitors.rollup_sketches(panes, 3_600_000)).collect()}
    assert set(hourly) == set(exact)
    for p, n in exact.items():
        assert abs(hourly[p] - n) <= max(1, 0.025 * n), (p, hourly[p], n)
    last = (visitors.trailing_uv(panes).where("product_id = 'hot' AND window_end = 3600000")
            .collect()[0].uv_count)
    assert abs(last - exact["hot"]) <= 0.025 * exact["hot"]


def test_trailing_hours_are_sliding_hours(spark, sf001):
    trailing = {(r.product_id, r.window_start): r.uv_count
                for r in V.product_trailing_uv_exact(spark, sf001).collect()}
    sliding = {(r.product_id, r.window_start): r.uv
               for r in V.product_uv_sliding_hour_exact(spark, sf001).collect()}
    assert trailing
    assert all(sliding.get(k) == v for k, v in trailing.items())


def test_copies_leave_estimates_unchanged(spark, sf001):
    visits = V.behavior_visits(spark, sf001)
    once = visitors.with_estimate(visitors.rollup_sketches(visitors.minute_sketches(visits),
                                                           3_600_000))
    twice = visitors.with_estimate(visitors.rollup_sketches(
        visitors.minute_sketches(visits.unionByName(visits)), 3_600_000))
    a = {(r.product_id, r.window_start): r.uv_estimate for r in once.collect()}
    b = {(r.product_id, r.window_start): r.uv_estimate for r in twice.collect()}
    assert a == b and a


def test_enrichment_keeps_one_row_per_reading(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        readings = spark.read.parquet(f"{base}/vehicle_telemetry.parquet") \
            .select("telemetry_id").distinct().count()
        for job in (T.enrich_telemetry_latest, T.enrich_telemetry_as_of):
            out = job(spark, base)
            assert out.count() == readings
            assert out.select("telemetry_id").distinct().count() == readings
