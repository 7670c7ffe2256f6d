import pytest
from pyspark.sql import functions as F

from roadpulse.operators import visitors
from roadpulse.plans import visitor_reports as V
from tests.helpers import duck, frames_equal


def _events(spark, rows):
    return spark.createDataFrame(rows, "product_id string, user_id string, ts_ms long")


# Dense and sparse hour cases: p1 has visits at 0, 59999, 60000, 3599999 and
# 3600000 ms; p2 one visit at 30000 ms.
CASE = [("p1", "u1", 0), ("p1", "u2", 59_999), ("p1", "u1", 60_000),
        ("p1", "u3", 3_599_999), ("p1", "u4", 3_600_000), ("p2", "u1", 30_000)]


def test_trailing_uv_small_case(spark):
    ev = _events(spark, CASE)
    got = {(r.product_id, r.window_end): r.uv_count
           for r in visitors.trailing_uv(visitors.minute_sketches(ev)).collect()}
    assert got == {("p1", 60_000): 2, ("p1", 120_000): 2, ("p1", 3_600_000): 3,
                   ("p1", 3_660_000): 3, ("p2", 60_000): 1}
    exact = {(r.product_id, r.window_end): r.uv_count
             for r in visitors.trailing_uv_exact(ev).collect()}
    assert exact == got


def test_sliding_uv_small_case(spark):
    ev = _events(spark, CASE)
    for df in (visitors.sliding_uv(visitors.minute_sketches(ev)), visitors.sliding_uv_exact(ev)):
        rows = df.collect()
        assert len(rows) == 180
        p1 = {r.window_end: r.uv for r in rows if r.product_id == "p1"}
        p2 = [r.uv for r in rows if r.product_id == "p2"]
        assert len(p1) == 120 and p2 == [1] * 60
        assert p1[3_600_000] == 3 and p1[3_660_000] == 3 and p1[7_200_000] == 1
        assert sorted(set(v for e, v in p1.items() if e not in (3_600_000, 3_660_000, 7_200_000))) == [2]


def test_empty_user_counts_and_duplicates_do_not(spark):
    ev = _events(spark, [("p", "", 5), ("p", "", 6), ("p", "7", 7), ("p", "7", 7), ("p", None, 8)])
    row = visitors.trailing_uv(visitors.minute_sketches(visitors.valid_visits(ev))).collect()
    assert [r.uv_count for r in row] == [2]


def test_sliding_hour_exact_matches_sql(spark, sf001):
    got = V.product_uv_sliding_hour_exact(spark, sf001).toPandas()
    want = duck(sf001, V.SLIDING_HOUR_EXACT_SQL)
    assert frames_equal(got, want, ["product_id", "window_start"]) == []


def test_sliding_hour_estimate_within_bound(spark, sf001):
    got = V.product_uv_sliding_hour(spark, sf001).toPandas()
    want = duck(sf001, V.SLIDING_HOUR_EXACT_SQL)
    assert frames_equal(got, want, ["product_id", "window_start"], rel_tol=0.025, abs_tol=1) == []


def test_trailing_exact_and_estimate_match_sql(spark, sf001):
    want = duck(sf001, V.TRAILING_HOUR_EXACT_SQL)
    exact = V.product_trailing_uv_exact(spark, sf001).toPandas()
    assert frames_equal(exact, want, ["product_id", "window_end"]) == []
    est = V.product_trailing_uv(spark, sf001).toPandas()
    assert frames_equal(est, want, ["product_id", "window_end"], rel_tol=0.025, abs_tol=1) == []


@pytest.mark.parametrize("name,size", [("product_hourly_uv", 3_600_000), ("product_daily_uv", 86_400_000)])
def test_rollups_within_bound(spark, sf001, name, size):
    got = getattr(V, name)(spark, sf001).toPandas()
    start = "window_start" if name == "product_hourly_uv" else "day_start"
    want = duck(sf001, f"""
        SELECT product_id, ts_ms - (ts_ms % {size}) AS {start}, count(DISTINCT user_id) AS uv
        FROM user_behavior WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL
        GROUP BY ALL""")
    got = got[["product_id", start, "uv"]]
    assert frames_equal(got, want, ["product_id", start], rel_tol=0.025, abs_tol=1) == []


def test_minute_sketches_merge(spark, sf001):
    panes = V.product_minute_sketches(spark, sf001)
    assert set(panes.columns) == {"product_id", "window_start", "window_end", "sketch", "uv_estimate"}
    merged = panes.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("e")).first().e
    want = duck(sf001, """SELECT count(DISTINCT user_id) AS n FROM user_behavior
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts_ms IS NOT NULL""").n[0]
    assert abs(merged - want) <= max(1, 0.025 * want)


def test_hours_from_stored_sketches_equal_hours_in_the_plan(spark, sf001, scratch):
    from roadpulse.plans import visitor_reports as VR
    VR.store_minute_sketches(spark, sf001, f"{scratch}/panes")
    stored = {(r.product_id, r.window_start): r.uv
              for r in VR.rollup_stored_sketches(spark, f"{scratch}/panes", 3_600_000).collect()}
    job = {(r.product_id, r.window_start): r.uv for r in VR.product_hourly_uv(spark, sf001).collect()}
    panes = visitors.minute_sketches(VR.behavior_visits(spark, sf001))
    in_plan = {(r.product_id, r.window_start): r.uv_estimate for r in
               visitors.with_estimate(visitors.rollup_sketches(panes, 3_600_000)).collect()}
    assert stored == job == in_plan and stored


@pytest.mark.parametrize("n", [1, 7, 60])
def test_windows_across_block_edges_equal_a_union_of_all_their_panes(spark, n):
    import random
    rnd = random.Random(n)
    # Far fewer users than registers, so that estimates are exact.
    rows = [(rnd.choice("pq"), f"u{rnd.randrange(30)}", rnd.choice([rnd.randrange(-200, 400), 3 * n, 3 * n - 1]) * 60_000) for _ in range(150)]
    minutes = {(p, ts // 60_000): set() for p, _, ts in rows}
    for p, u, ts in rows:
        minutes[p, ts // 60_000].add(u)
    count = lambda p, e: len(set().union(*(users for (q, m), users in minutes.items() if q == p and e - n < m <= e)))
    panes = visitors.minute_sketches(_events(spark, rows))
    got = {(r.product_id, r.window_end // 60_000 - 1): r.uv_count for r in visitors.trailing_uv(panes, n * 60_000).collect()}
    assert got == {(p, m): count(p, m) for p, m in minutes}
    slid = visitors.sliding_uv(panes, n * 60_000).collect()
    ends = {(p, m + k) for p, m in minutes for k in range(n)}
    assert len(slid) == len(ends)
    assert {(r.product_id, r.window_end // 60_000 - 1): r.uv for r in slid} == {(p, e): count(p, e) for p, e in ends}
