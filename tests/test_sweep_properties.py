"""Property-based checks of the interval sweep: for any ranges (single
positions, adjacent, nested, repeated, one hot group), the segments give
exactly the number of distinct members covering every position."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators.coverage import coverage_at, coverage_segments

RANGE = st.tuples(st.sampled_from(["hot", "hot", "hot", "g"]),
                  st.sampled_from(["a", "b", "c", "d"]),
                  st.integers(-5, 40), st.integers(0, 12))


def _brute(rows):
    cover = {}
    for g, m, lo, width in rows:
        for pos in range(lo, lo + width + 1):
            cover.setdefault((g, pos), set()).add(m)
    return {k: len(v) for k, v in cover.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RANGE, min_size=1, max_size=30))
def test_segments_count_distinct_members(spark, rows):
    df = spark.createDataFrame([(g, m, lo, lo + w) for g, m, lo, w in rows],
                               "g string, m string, lo long, hi long")
    got = {}
    for s in coverage_segments(df, "g", "m").collect():
        for pos in range(s.seg_start, s.seg_end):
            assert (s.g, pos) not in got
            got[(s.g, pos)] = s.members
    assert got == _brute(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RANGE, min_size=1, max_size=20), st.lists(st.integers(-10, 60), min_size=1, max_size=8))
def test_probes_see_the_same_counts(spark, rows, probes):
    df = spark.createDataFrame([(g, m, lo, lo + w) for g, m, lo, w in rows],
                               "g string, m string, lo long, hi long")
    pr = spark.createDataFrame([(g, p) for p in probes for g in ("hot", "g")], "g string, pos long")
    got = {(r.g, r.pos): r.members for r in coverage_at(df, pr, "g", "m").collect()}
    want = _brute(rows)
    assert got == {(g, p): want.get((g, p), 0) for p in probes for g in ("hot", "g")}


def test_marked_ranges_are_counted_beside_all(spark):
    rnd = random.Random(11)
    los = [(rnd.choice("ab"), rnd.choice("uvw"), rnd.randrange(60), rnd.random() < 0.6) for _ in range(120)]
    df = spark.createDataFrame([(g, m, lo, lo + 7, k) for g, m, lo, k in los], "g string, m string, lo long, hi long, k boolean")
    got = {(r.g, r.pos): (r.members, r.marked_members) for r in coverage_at(df, None, "g", "m", marked="k").collect()}

    def members(g, pos, kept):
        return len({m for h, m, lo, k in los if h == g and lo <= pos <= lo + 7 and (k or not kept)})

    begun = {(g, lo) for g, _, lo, k in los if k}
    assert got == {(g, lo): (members(g, lo, False), members(g, lo, True) if (g, lo) in begun else None) for g, _, lo, _ in los}
