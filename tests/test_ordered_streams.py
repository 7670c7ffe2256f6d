"""Streams in event order equal their batch forms on out-of-order input, through a restart."""

import datetime as dt
import glob
import json
import os
import random
import shutil

import pytest
from roadpulse.operators import enrichment, fleet, telemetry
from roadpulse.plans import pipelines
from roadpulse.sources.topics import read_dump_stream
from roadpulse.streaming import jobs, ordered

READING = "kafka_partition int, kafka_offset long, vehicle_id string, ts_ms long, speed double"
CHANGE = "change_id long, vehicle_id string, updated_ms long, model string, owner string"
FRAME = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, value binary"
ORDER = ["ts_ms", "kafka_partition", "kafka_offset"]
LAST_MS = 10**10  # moves the watermark past everything else


def add_files(spark, folder, batches, schema):
    """One file, and so one micro-batch, for each of ``batches``."""
    os.makedirs(folder, exist_ok=True)
    for rows in batches:
        i = len(os.listdir(folder))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}-{i}")
        shutil.copy(glob.glob(f"{folder}-{i}/*.parquet")[0], f"{folder}/part-{i:05d}.parquet")


def stream(spark, folder, schema):
    return read_dump_stream(spark, folder, spark.createDataFrame([], schema).schema, 1)


def run_in_two(spark, scratch, sources, build):
    """Run ``build`` over the first half of each source's micro-batches, and again from
    its checkpoint over the rest."""
    for half in range(2):
        for name, (batches, schema) in sources.items():
            cut = len(batches) // 2
            add_files(spark, f"{scratch}/{name}", batches[cut:] if half else batches[:cut], schema)
        query = jobs.start(build(*(stream(spark, f"{scratch}/{n}", s) for n, (_, s) in sources.items())),
                           f"{scratch}/out", f"{scratch}/ck")
        query.processAllAvailable()
        query.stop()
    return spark.read.parquet(f"{scratch}/out")


@pytest.fixture(scope="module")
def readings():
    """Made-up readings of three vehicles, up to 4 s out of order, some delivered twice,
    with speeds that are not numbers and a long pause."""
    rng = random.Random(5)
    rows = [(i % 2, i, rng.choice("abc"), 1_000 * i + rng.randrange(4_000) + (600_000 if i > 90 else 0),
             rng.choice([60.0, 90.0, 130.0, 150.0, float("nan"), float("inf")])) for i in range(150)]
    batches = [rows[i:i + 25] for i in range(0, 150, 25)]
    batches[3] = batches[3] + batches[2][-3:] + batches[3][:3]
    return rows, [*batches, [(0, 999, "zz", LAST_MS, 1.0)]]


def test_running_violations_stream_equals_batch(spark, scratch, readings):
    rows, batches = readings
    got = run_in_two(spark, scratch, {"cars": (batches, READING)},
                     lambda s: ordered.running_violations_stream(s.withColumnRenamed("vehicle_id", "car_id")))
    want = fleet.running_count(spark.createDataFrame(rows, READING), fleet.above("speed", 120.0), ["vehicle_id"], ORDER, "ts_ms", "n")
    assert (sorted((r.kafka_offset, r.car_id, r.violations_so_far) for r in got.collect())
            == sorted((r.kafka_offset, r.vehicle_id, r.n) for r in want.collect()))


def by_hand(rows):
    """Distances by vehicle, one reading after another."""
    last, km, out = {}, {}, {}
    for partition, offset, vehicle, ts, speed in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        if abs(speed) < float("inf"):
            before, v = last.get(vehicle, (ts, 0.0))
            km[vehicle] = km.get(vehicle, 0.0) + (v * (ts - before) / 3_600_000 if ts - before <= 300_000 else 0.0)
            last[vehicle], out[offset] = (ts, speed), km[vehicle]
    return out


def test_odometer_adds_up_over_blocks_and_pauses(spark, readings):
    rows, _ = readings
    frame = spark.createDataFrame(rows, READING).where(telemetry.is_finite("speed"))
    for block_ms in (7_000, 3_600_000):
        got = telemetry.odometer(frame, ORDER, block_ms=block_ms)
        assert {r.kafka_offset: r.odometer_km for r in got.collect()} == pytest.approx(by_hand(rows))


def test_odometer_stream_equals_batch(spark, scratch, readings):
    rows, batches = readings
    got = run_in_two(spark, scratch, {"frames": (batches, READING)}, ordered.odometer_stream).collect()
    assert len(got) == len({r.kafka_offset for r in got})
    assert {r.kafka_offset: r.odometer_km for r in got} == pytest.approx(by_hand(rows))


def test_odometer_job_drops_late_frames(spark, sf0001):
    """The job against its rules, frame by frame in arrival order."""
    frames = pipelines.topic_jobs.telemetry_frames(spark, sf0001).toPandas().sort_values(["kafka_ts", "kafka_partition", "kafka_offset"])
    newest, kept = None, []
    for r in frames.itertuples():
        if newest is None or r.ts_ms >= newest - 5_000:
            kept.append((r.kafka_partition, (r.kafka_partition, r.kafka_offset), r.vehicle_id, r.ts_ms, r.speed))
        newest = r.ts_ms if newest is None else max(newest, r.ts_ms)
    got = pipelines.vehicle_odometer_job(spark, sf0001).collect()
    assert 0 < len(kept) <= len(frames)
    assert {(r.kafka_partition, r.kafka_offset): r.odometer_km for r in got} == pytest.approx(by_hand(kept))


# Made-up changes, out of order; the fourth comes long after its time.  "b" loses its owner.
CHANGES = [[(1, "a", 0, "m1", "o1"), (2, "b", 20_000, "m2", None)], [(4, "a", 70_000, "m4", "o4"), (3, "a", 70_000, "m3", "o3")],
           [(5, "b", 30_000, None, None)], [(6, "a", 800_000, "m6", "o6")]]


def test_overspeed_lookup_stream_equals_batch(spark, scratch, readings):
    rows, batches = readings
    # All of a reading's changes are there before its window closes.
    first = [[*CHANGES[0], *CHANGES[1], *CHANGES[2]], CHANGES[3]]
    got = run_in_two(spark, scratch, {"readings": (batches, READING), "changes": (first, CHANGE)}, ordered.overspeed_events_stream)
    want = enrichment.enrich_as_of(telemetry.tag_overspeed(spark.createDataFrame(rows, READING)).drop("event"),
                                   spark.createDataFrame([c for b in CHANGES for c in b], CHANGE))
    columns = ["kafka_offset", "vehicle_id", "ts_ms", "speed", "model", "owner"]
    key = lambda r: r[0]
    assert sorted(map(tuple, got.select(columns).collect()), key=key) == sorted(map(tuple, want.select(columns).collect()), key=key)
