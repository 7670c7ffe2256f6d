"""Operators checked against brute-force Python on small rows built here,
including a hot key that spans many blocks and odd rows (nulls, NaN, ties)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.timecols import floor_div
from roadpulse.operators import enrichment, fleet, telemetry, visitors
from roadpulse.operators.coverage import coverage_segments
from roadpulse.operators.lateness import arrival_high_water
from roadpulse.operators.prefix import prefix_aggregate


def _rows(n, keys, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows go to one key.
        k = "hot" if rnd.random() < 0.34 else rnd.choice(keys)
        out.append((k, rnd.randrange(0, 50_000), i, rnd.choice([None, rnd.randrange(-5, 100)])))
    return out


@pytest.mark.parametrize("how,inclusive,following", [
    ("max", False, False), ("sum", True, False), ("min", False, True), ("max", True, True)])
def test_prefix_aggregate_matches_brute_force(spark, how, inclusive, following):
    rows = _rows(600, ["a", "b", "c"], 7)
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    got = prefix_aggregate(df, "v", ["t", "i"], floor_div("t", 1000), "r", how=how, keys=["k"],
                           inclusive=inclusive, following=following)
    got = {r.i: r.r for r in got.collect()}
    agg = {"max": max, "min": min, "sum": sum}[how]
    for k in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(seq):
            if following:
                window = seq[pos if inclusive else pos + 1:]
            else:
                window = seq[:pos + 1 if inclusive else pos]
            vals = [x[3] for x in window if x[3] is not None]
            want = agg(vals) if vals else (0 if how == "sum" else None)
            assert got[r[2]] == want, (k, r)


def test_global_high_water_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(800):
        arrival_us = rnd.randrange(0, 20_000_000_000)  # about 5.5 hours of arrival time
        rows.append((i, arrival_us, rnd.randrange(0, 4), i, rnd.randrange(0, 10**7)))
    df = spark.createDataFrame(rows, "id long, us long, p int, o long, ts long") \
        .withColumn("arr", F.timestamp_micros("us"))
    got = {r.id: r.high_water for r in
           arrival_high_water(df, ["arr", "p", "o"], "ts").collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    best = None
    for r in order:
        assert got[r[0]] == best
        best = r[4] if best is None else max(best, r[4])


def test_sweep_segments_match_brute_force(spark):
    rnd = random.Random(11)
    ranges = []
    for _ in range(300):
        lo = rnd.randrange(0, 200)
        ranges.append((rnd.choice(["p", "q", "hot", "hot"]), f"u{rnd.randrange(0, 30)}", lo,
                       lo + rnd.randrange(0, 40)))
    df = spark.createDataFrame(ranges, "product_id string, user_id string, lo long, hi long")
    segs = coverage_segments(df, "product_id", "user_id").collect()
    got = {}
    for s in segs:
        for pos in range(s.seg_start, s.seg_end):
            got[(s.product_id, pos)] = s.members
    want = {}
    for p in {r[0] for r in ranges}:
        for pos in range(0, 260):
            users = {r[1] for r in ranges if r[0] == p and r[2] <= pos <= r[3]}
            if users:
                want[(p, pos)] = len(users)
    assert got == want


def test_fleet_small_case(spark):
    # Readings of two cars, with a strict 120 km/h and 110 °C threshold.
    cars = spark.createDataFrame(
        [(1, "CAR-0", 0, 120.0, 110.0), (2, "CAR-0", 9999, 130.0, 110.125),
         (3, "CAR-0", 10000, 140.0, 90.0), (4, "CAR-0", 300000, 150.0, 115.0),
         (5, "CAR-1", 5000, 60.0, 100.0), (6, "CAR-1", 6000, float("nan"), float("nan"))],
        "reading_id long, car_id string, ts_ms long, speed double, engine_temperature double")
    means = {(r.car_id, r.window_start): r.avg_speed
             for r in fleet.tumbling_mean(cars.where("reading_id < 6"), "car_id", "ts_ms", 10_000).collect()}
    assert means == {("CAR-0", 0): 125.0, ("CAR-0", 10000): 140.0, ("CAR-0", 300000): 150.0,
                     ("CAR-1", 0): 60.0}
    sums = {(r.car_id, r.window_start): r.speed_sum for r in
            fleet.tumbling_sum(fleet.speed_violations(cars), "car_id", "ts_ms", 300_000).collect()}
    assert sums == {("CAR-0", 0): 270.0, ("CAR-0", 300000): 150.0}
    alerts = sorted(r.message for r in fleet.temperature_alerts(fleet.overheated(cars)).collect())
    assert alerts == ["High temperature alert for car CAR-0: 110.13°C",
                      "High temperature alert for car CAR-0: 115.00°C"]
    nan_mean = fleet.tumbling_mean(cars.where("car_id = 'CAR-1'"), "car_id", "ts_ms", 10_000).first()
    assert math.isnan(nan_mean.avg_speed)


def test_two_decimals_round_half_up(spark):
    df = spark.createDataFrame([(110.125,), (110.005,), (115.0,), (0.125,), (-1.005,)], "t double")
    assert [r.s for r in df.select(fleet.two_decimals("t").alias("s")).collect()] == [
        "110.13", "110.01", "115.00", "0.13", "-1.01"]


def test_position_projection(spark):
    cars = spark.createDataFrame([(0.0, 0.0, 111.32, 0.0), (60.0, 10.0, 111.32, 90.0)],
                                 "latitude double, longitude double, speed double, heading double")
    rows = fleet.project_position(cars).collect()
    assert rows[0].next_latitude == pytest.approx(1 / 3600) and rows[0].next_longitude == pytest.approx(0)
    assert rows[1].next_latitude == pytest.approx(60.0)
    assert rows[1].next_longitude == pytest.approx(10 + 2 / 3600)


# Dimension changes for v1: (M1, O1) at 1000, then (M2, null) at 30000.
CHANGES = [("v1", 1000, 1, "M1", "O1"), ("v1", 30000, 2, "M2", None)]
READINGS = [(1, "v1", 0, 80.0), (2, "v1", 1000, 90.0), (3, "v1", 2000, 100.0),
            (4, "v1", 59999, 50.0), (5, "v1", 60000, 110.0), (6, "v2", 5000, 85.0)]


@pytest.mark.parametrize("bucket_ms", [1000, 3_600_000])
def test_as_of_and_latest_enrichment(spark, bucket_ms):
    ch = spark.createDataFrame(CHANGES, "vehicle_id string, updated_ms long, change_id long, model string, owner string")
    rd = spark.createDataFrame(READINGS, "telemetry_id long, vehicle_id string, ts_ms long, speed double")
    asof = {r.telemetry_id: (r.model, r.owner)
            for r in enrichment.enrich_as_of(rd, ch, bucket_ms=bucket_ms).collect()}
    assert asof == {1: (None, None), 2: ("M1", "O1"), 3: ("M1", "O1"), 4: ("M2", None),
                    5: ("M2", None), 6: (None, None)}
    latest = {r.telemetry_id: (r.model, r.owner) for r in
              enrichment.enrich_latest(rd, enrichment.latest_state(ch)).collect()}
    assert latest == {1: ("M2", None), 2: ("M2", None), 3: ("M2", None), 4: ("M2", None),
                      5: ("M2", None), 6: (None, None)}
    tags = telemetry.tag_overspeed(rd)
    stats = {(r.vehicle_id, r.window_start): (r.avg_speed, r.reading_count)
             for r in telemetry.speed_stats(tags).collect()}
    assert stats == {("v1", 0): (95.0, 2), ("v1", 60000): (110.0, 1), ("v2", 0): (85.0, 1)}
    rep = sorted(r.telemetry_id for r in
                 telemetry.repeated_within(tags, "vehicle_id", "ts_ms", "telemetry_id").collect())
    assert rep == [3, 5]


def test_as_of_brute_force_with_hot_key(spark):
    rnd = random.Random(5)
    changes = [(rnd.choice(["hot", "hot", "a", "b"]), rnd.randrange(0, 40_000), i,
                rnd.choice(["m1", "m2", None]), rnd.choice(["o1", None])) for i in range(60)]
    readings = [(i, rnd.choice(["hot", "hot", "a", "b", "c"]), rnd.randrange(0, 40_000), 1.0)
                for i in range(400)]
    ch = spark.createDataFrame(changes, "vehicle_id string, updated_ms long, change_id long, model string, owner string")
    rd = spark.createDataFrame(readings, "telemetry_id long, vehicle_id string, ts_ms long, speed double")
    got = {r.telemetry_id: (r.model, r.owner)
           for r in enrichment.enrich_as_of(rd, ch, bucket_ms=2_000).collect()}
    for tid, vid, ts, _ in readings:
        cands = [c for c in changes if c[0] == vid and c[1] <= ts]
        best = max(cands, key=lambda c: (c[1], c[2])) if cands else None
        assert got[tid] == ((best[3], best[4]) if best else (None, None))


def test_repeated_within_brute_force(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["hot", "hot", "x"]), rnd.randrange(0, 600_000), 90.0) for i in range(500)]
    df = spark.createDataFrame(rows, "telemetry_id long, vehicle_id string, ts_ms long, speed double")
    for n in (2, 3):
        got = sorted(r.telemetry_id for r in
                     telemetry.repeated_within(df, "vehicle_id", "ts_ms", "telemetry_id", n, 60_000).collect())
        want = []
        for v in {r[1] for r in rows}:
            seq = sorted([r for r in rows if r[1] == v], key=lambda r: (r[2], r[0]))
            for i, r in enumerate(seq):
                if i >= n - 1 and r[2] - seq[i - (n - 1)][2] < 60_000:
                    want.append(r[0])
        assert got == sorted(want)


def test_validity_intervals(spark):
    ch = spark.createDataFrame(
        [("v", 5, 1, "a", None), ("v", 5, 2, "b", "o"), ("v", 9, 3, None, None), ("w", 1, 4, "c", "p")],
        "vehicle_id string, updated_ms long, change_id long, model string, owner string")
    got = {r.change_id: (r.valid_from, r.valid_to)
           for r in enrichment.validity_intervals(ch, block_ms=2).collect()}
    assert got == {1: (5, 5), 2: (5, 9), 3: (9, None), 4: (1, None)}


def test_open_window_ranges(spark):
    ev = spark.createDataFrame([("p", "u", 120_000, None), ("p", "u", 120_000, 3_700_000),
                                ("p", "u", 0, 10**9)],
                               "product_id string, user_id string, ts_ms long, high_water long")
    got = sorted((r.lo, r.hi) for r in visitors.open_window_ranges(ev).collect())
    # A window starting at minute s closes at (s + 60) min + 30 s; with the high
    # water at 3,700,000 ms only windows from minute 2 on are still open.
    assert got == [(-57, 2), (2, 2)]
