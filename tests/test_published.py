"""Written topics read back to the same rows once, and keyed tables rewrite what a batch touches."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from roadpulse.operators import fleet
from roadpulse.plans import topic_jobs
from roadpulse.sinks import tables, topics
from roadpulse.sources import messages
from roadpulse.sources.tables import CAR_READINGS, VEHICLE_TELEMETRY, read_landed
from roadpulse.streaming import jobs

POSITION = ["kafka_partition", "kafka_offset"]


def check_topic(topic, write, key, ts):
    """Positions are unique, a key stays in one partition in order of time, and a repeated
    run adds nothing."""
    rows = topic.count()
    assert topic.select(*POSITION).distinct().count() == rows
    placed = write().select(*POSITION, key, ts).toPandas().sort_values(POSITION)
    assert len(placed) == rows
    assert placed.groupby(key)["kafka_partition"].nunique().max() == 1
    assert placed.groupby(key)[ts].apply(lambda t: t.is_monotonic_increasing).all()


def test_car_topic_reads_back(spark, sf0001, scratch):
    write = lambda: messages.parse_cars(topic_jobs.write_car_topic(spark, sf0001, f"{scratch}/cars").drop("msg_key"))
    cars = write()
    check_topic(cars, write, "car_id", "ts_ms")
    columns = ["car_id", "ts_ms", "latitude", "speed", "status", "engine_rpm", "alerts"]
    landed = read_landed(spark, sf0001, CAR_READINGS, columns).select(columns)
    assert sorted(map(repr, cars.select(columns).collect())) == sorted(map(repr, landed.collect()))


def test_telemetry_topic_reads_back(spark, sf0001, scratch):
    write = lambda: jobs.decoded_frames(topic_jobs.write_telemetry_topic(spark, sf0001, f"{scratch}/telemetry"))
    frames = write()
    check_topic(frames, write, "vehicle_id", "ts_ms")
    columns = ["vehicle_id", "ts_ms", "speed", "soc", "event"]
    landed = read_landed(spark, sf0001, VEHICLE_TELEMETRY, columns).select(columns)
    assert sorted(map(repr, frames.select(columns).collect())) == sorted(map(repr, landed.collect()))


def test_topic_batches_follow_each_other(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "ts_ms long, id long, key string, value string")
    handle = topics.publish_batches(spark, lambda batch: batch, f"{scratch}/t", ["ts_ms", "id"], partitions=1)
    first, second = rows((5, 1, "a", "x"), (3, 2, "b", "y"), (3, 1, None, None)), rows((1, 1, "a", "z"))
    os.makedirs(f"{scratch}/t/batch=1/version=0")  # a write that did not finish
    for batch, i in ((first, 0), (second, 1), (first, 0), (second, 1)):
        handle(batch, i)
    got = topics.read_topic(spark, f"{scratch}/t").orderBy("kafka_offset").collect()
    assert [r.value for r in got] == [None, "y", "x", "z"]


def test_upsert_rewrites_only_the_buckets_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "FULL_EVERY", 4)
    rows = lambda r: spark.createDataFrame(r, "k string, seq long, v string")
    path, want = f"{scratch}/t", {f"k{i}": "0" for i in range(200)}
    assert tables.upsert_by_key(spark, rows([]), path, "k", "seq", 16) is None
    assert tables.read_current(spark, path) is None
    tables.upsert_by_key(spark, rows([(k, 0, v) for k, v in want.items()]), path, "k", "seq", 16)
    folders = lambda n: len([f for f in os.listdir(f"{path}/version={n}") if f.startswith("bucket=")])
    for n in range(1, 7):
        assert tables.upsert_by_key(spark, rows([(f"k{n}", n, None), (f"k{n}", n - 1, "old")]), path, "k", "seq", 16) == n
        want[f"k{n}"] = None
        assert folders(n) == (16 if n == 4 else 1)
        assert {r.k: r.v for r in tables.read_current(spark, path).collect()} == want
    assert tables.read_current(spark, path).count() == 200


def test_current_car_table_equals_batch(spark, scratch):
    # Made-up messages; the second batch comes twice, holds an older reading and one without a car.
    at = dt.datetime(2026, 1, 1)
    message = lambda offset, car, ts, speed: (0, offset, at + dt.timedelta(seconds=offset), json.dumps({"carId": car, "timestamp": ts, "speed": speed}))
    batches = [[message(0, "a", 1_000, 10.0), message(1, "b", 5_000, 20.0)],
               [message(2, "a", 1_000, 30.0), message(3, "b", 4_000, 40.0), message(4, None, 9_000, 50.0)]]
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    handle = jobs.current_car_batches(spark, f"{scratch}/cars")
    for i in (0, 1, 1):
        handle(spark.createDataFrame(batches[i], schema), i)
    got = tables.read_current(spark, f"{scratch}/cars").select("car_id", *fleet.STATE_COLUMNS)
    parsed = messages.parse_cars(spark.createDataFrame(batches[0] + batches[1], schema)).where(F.col("car_id").isNotNull())
    want = fleet.newest_reading(parsed, ["ts_ms", "kafka_ts", *POSITION])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.car_id: r.speed for r in got.collect()} == {"a": 30.0, "b": 20.0}
