"""Runs of close readings against a plain walk along each vehicle's times."""

import random

import pytest

from roadpulse.operators import sessions


@pytest.mark.parametrize("block_ms", [1_000, 70_000, 3_600_000])
def test_incidents_match_a_plain_walk(spark, block_ms):
    rnd = random.Random(3)
    rows = []
    for vehicle in ("a", "b", "c"):
        at = 0
        for _ in range(120):
            at += rnd.choice([0, 500, 20_000, 59_999, 60_000, 200_000])
            rows.append((vehicle, at, 81.0 + rnd.randrange(50)))
    rows.append(("alone", 5, 90.0))
    want = set()
    for vehicle in {r[0] for r in rows}:
        spell = []
        for t in [*sorted({r[1] for r in rows if r[0] == vehicle}), None]:
            if spell and (t is None or t - spell[-1] >= 60_000):
                if len(spell) > 1:
                    peak = max(r[2] for r in rows if r[0] == vehicle and r[1] in spell)
                    want.add((vehicle, spell[0], spell[-1], len(spell), peak))
                spell = []
            spell.append(t)
    tags = spark.createDataFrame(rows + rows[:40], "vehicle_id string, ts_ms long, speed double")
    got = sessions.overspeed_incidents(tags, block_ms=block_ms).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_trips_do_not_depend_on_the_blocks(spark):
    rnd = random.Random(4)
    at, rows = 0, []
    for i in range(300):
        at += rnd.choice([0, 4_000, 250_000, 300_000, 300_001])
        rows.append((i, "v", at, rnd.choice([0.0, 50.5, 130.0, float("nan")]), i % 100))
    readings = spark.createDataFrame(rows, "telemetry_id long, vehicle_id string, ts_ms long, speed double, soc int")
    results = [sorted((r.start_ms, r.end_ms, round(r.distance_km, 6), r.top_speed, r.start_soc, r.end_soc)
                      for r in sessions.trips(readings, block_ms=b).collect()) for b in (10_000, 10**12)]
    assert results[0] == results[1] and len(results[0]) > 1
