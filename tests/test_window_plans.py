"""Plans of the unique-visitor windows: what a task keeps in memory follows from
the sorts and hash tables of its stage, so each step may have only those it needs."""

import pytest

from roadpulse.operators import journeys, visitors
from roadpulse.operators.coverage import coverage_segments
from roadpulse.plans import behavior_timeliness, visitor_reports


@pytest.fixture()
def count_steps(capsys):
    def count(df, step):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count(step)
    return count


@pytest.fixture()
def tables(spark, scratch):
    # Made-up events; the second comes too late for its minute.
    rows = [(1, "u", "p", 600_000, 1), (2, "v", "p", 30_000, 2), (3, "u", "p", 660_000, 3)]
    events = spark.createDataFrame(rows, "event_id long, user_id string, product_id string, ts_ms long, kafka_offset long")
    events.selectExpr("*", "timestamp_seconds(kafka_offset) AS ingest_ts", "0 AS kafka_partition").write.parquet(f"{scratch}/user_behavior.parquet")
    return scratch


def test_exact_trailing_hour_sends_its_minutes_once(spark, tables, count_steps):
    df = visitor_reports.product_trailing_uv_exact(spark, tables)
    # Visits by minute, by user, by position and by product.
    assert count_steps(df, " Exchange ") == 4


def test_late_corrections_read_the_visits_once_a_sweep(spark, tables, count_steps):
    df = behavior_timeliness.product_uv_late_corrections(spark, tables)
    assert count_steps(df, "Union") == 0
    assert sorted((r.window_end, r.live_uv, r.complete_uv) for r in df.collect()) == [(60_000, None, 1), (660_000, 1, 2), (720_000, 1, 2)]


def test_late_corrections_count_both_in_one_sweep(spark, tables, count_steps):
    # The visits in order of arrival, and twice the newest of each second.
    assert count_steps(behavior_timeliness.product_uv_late_corrections(spark, tables), "FileScan") == 3


def test_visits_are_linked_without_sorting_the_events(spark, count_steps):
    events = spark.createDataFrame([(1, "u", "p", 0, "view")], "event_id long, user_id string, product_id string, ts_ms long, event_type string")
    # A user's blocks are numbered by two windows; one gives the times of their visits.
    assert count_steps(journeys.user_visits(events), " Window ") == 3


def test_a_sweep_has_one_hash_table_for_users_and_one_for_positions(spark, count_steps):
    ranges = spark.createDataFrame([("p", "u", 0, 5), ("p", "u", 3, 9), ("p", "v", 5, 5)], "g string, m string, lo long, hi long")
    df = coverage_segments(ranges, "g", "m")
    # Each is filled before and after its exchange.
    assert count_steps(df, "HashAggregate(") == 4
    assert {(r.seg_start + i): r.members for r in df.collect() for i in range(r.seg_end - r.seg_start)} == {i: 1 + (i == 5) for i in range(10)}


def test_exact_sliding_hours_sort_users_and_positions_once(spark, tables, count_steps):
    assert count_steps(visitor_reports.product_uv_sliding_hour_exact(spark, tables), "Window ") == 2


def test_sliding_estimates_sort_the_panes_once(spark, count_steps):
    visits = spark.createDataFrame([("p", "u", 0), ("p", "v", 90_000)], "product_id string, user_id string, ts_ms long")
    assert count_steps(visitors.sliding_uv(visitors.minute_sketches(visits)), " Sort ") == 1


def test_trailing_estimates_sort_the_panes_once(spark, count_steps):
    visits = spark.createDataFrame([("p", "u", 0), ("p", "v", 90_000)], "product_id string, user_id string, ts_ms long")
    assert count_steps(visitors.trailing_uv(visitors.minute_sketches(visits)), " Sort ") == 1
