"""Streaming jobs: stream equals batch on ordered replays, late data, restart
from a checkpoint, and idempotent micro-batch merges."""

import datetime as dt
import glob
import json
import os
import random
import shutil
import time
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F
from roadpulse.operators import enrichment, telemetry, visitors
from roadpulse.operators.lateness import arrival_high_water, window_closed
from roadpulse.plans import behavior_timeliness as B
from roadpulse.plans import topic_jobs
from roadpulse.sinks.tables import merge_new_rows, read_current
from roadpulse.sources.topics import read_dump_stream
from roadpulse.streaming import feed
from roadpulse.streaming import jobs as S

TEL = "telemetry_id long, vehicle_id string, ts_ms long, speed double"
EV = "product_id string, user_id string, ts_ms long"
# Far-future row that closes every open window at the end of a replay.
SENTINEL_MS = 10**10


def _files(spark, folder, batches, schema):
    """One Parquet file per micro-batch, named in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = f"{folder}-tmp{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        shutil.copy(glob.glob(f"{tmp}/*.parquet")[0], f"{folder}/part-{i:05d}.parquet")


def _stream(spark, folder, schema):
    return read_dump_stream(spark, folder, spark.createDataFrame([], schema).schema, 1)


def _run_memory(result, name, checkpoint):
    q = S.start(result, None, checkpoint, fmt="memory", query_name=name)
    q.processAllAvailable()
    q.stop()


READINGS = [[(1, "v1", 0, 80.0), (2, "v1", 1000, 90.0), (3, "v1", 2000, 100.0), (4, "v2", 5000, 85.0)],
            [(5, "v1", 59999, 50.0), (6, "v1", 60000, 110.0)],
            [(7, "zz", SENTINEL_MS, 1.0)]]


def test_speed_stats_stream_equals_batch(spark, scratch):
    _files(spark, f"{scratch}/src", READINGS, TEL)
    _run_memory(S.speed_stats_stream(_stream(spark, f"{scratch}/src", TEL)), "stats_s", f"{scratch}/ck")
    got = {(r.vehicle_id, r.window_start): (r.avg_speed, r.reading_count)
           for r in spark.table("stats_s").collect()}
    rows = [r for b in READINGS[:2] for r in b]
    batch = telemetry.speed_stats(spark.createDataFrame(rows, TEL))
    want = {(r.vehicle_id, r.window_start): (r.avg_speed, r.reading_count) for r in batch.collect()}
    assert got == want


def test_overspeed_stream_counts_only_fast_readings(spark, scratch):
    _files(spark, f"{scratch}/src", READINGS, TEL)
    _run_memory(S.overspeed_stats_stream(_stream(spark, f"{scratch}/src", TEL)), "over_s", f"{scratch}/ck")
    got = {(r.vehicle_id, r.window_start): (r.avg_speed, r.reading_count)
           for r in spark.table("over_s").collect()}
    assert got == {("v1", 0): (95.0, 2), ("v1", 60000): (110.0, 1), ("v2", 0): (85.0, 1)}


def test_repeated_overspeed_stream(spark, scratch):
    _files(spark, f"{scratch}/src", READINGS, TEL)
    _run_memory(S.repeated_overspeed_stream(_stream(spark, f"{scratch}/src", TEL)), "rep_s", f"{scratch}/ck")
    assert sorted(r.telemetry_id for r in spark.table("rep_s").collect()) == [3, 6]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_repeated_overspeed_stream_orders_readings_across_batches(spark, scratch, n):
    # Made-up over-speed readings, one micro-batch per list, some behind earlier ones.
    secs = [[(1, "v", 100)], [(2, "v", 98), (3, "w", 101)], [(4, "v", 159)], [(5, "v", 155), (6, "v", 159)],
            [(7, "w", 300)], [(8, "w", 299), (9, "v", 301)]]
    batches = [[(i, v, t * 1000, 90.0) for i, v, t in b] for b in secs]
    _files(spark, f"{scratch}/src", [*batches, [(99, "zz", SENTINEL_MS, 90.0)]], TEL)
    _run_memory(S.repeated_overspeed_stream(_stream(spark, f"{scratch}/src", TEL), n), f"rep_{n}", f"{scratch}/ck")
    rows = spark.createDataFrame([r for b in batches for r in b], TEL)
    want = telemetry.repeated_within(rows, "vehicle_id", "ts_ms", "telemetry_id", n)
    assert (sorted(r.telemetry_id for r in spark.table(f"rep_{n}").collect())
            == sorted(r.telemetry_id for r in want.collect()))


# p1: visits at 0, 59999, 60000, 3599999 and 3600000 ms; p2: one at 30000 ms.
VISITS = [("p1", "u1", 0), ("p1", "u2", 59_999), ("p1", "u1", 60_000),
          ("p1", "u3", 3_599_999), ("p1", "u4", 3_600_000), ("p2", "u1", 30_000)]


def test_trailing_uv_stream_equals_batch(spark, scratch):
    _files(spark, f"{scratch}/ev", [VISITS, [("zz", "x", SENTINEL_MS)]], EV)
    _run_memory(S.trailing_uv_stream(_stream(spark, f"{scratch}/ev", EV)), "tr_s", f"{scratch}/ck")
    got = {(r.product_id, r.window_end): r.uv_count for r in spark.table("tr_s").collect()}
    batch = visitors.trailing_uv(visitors.minute_sketches(spark.createDataFrame(VISITS, EV)))
    assert got == {(r.product_id, r.window_end): r.uv_count for r in batch.collect()}


def test_sliding_uv_stream_equals_batch(spark, scratch):
    _files(spark, f"{scratch}/ev", [VISITS, [("zz", "x", SENTINEL_MS)]], EV)
    _run_memory(S.sliding_uv_stream(_stream(spark, f"{scratch}/ev", EV)), "sl_s", f"{scratch}/ck")
    got = {(r.product_id, r.window_start): r.uv for r in spark.table("sl_s").collect()}
    batch = visitors.sliding_uv_exact(spark.createDataFrame(VISITS, EV))
    assert got == {(r.product_id, r.window_start): r.uv for r in batch.collect()}


def test_late_rows_are_dropped_after_the_watermark_passes(spark, scratch):
    # One product, one micro-batch per list, times in seconds.
    secs = [[("p", "a", 10), ("p", "b", 20)], [("p", "c", 67)], [("p", "d", 30)], [("p", "a", 200)],
            [("p", "e", 40)], [("p", "f", 50)], [("zz", "x", SENTINEL_MS // 1000)]]
    batches = [[(p, u, t * 1000) for p, u, t in b] for b in secs]
    _files(spark, f"{scratch}/ev", batches, EV)
    _run_memory(S.minute_sketch_stream(_stream(spark, f"{scratch}/ev", EV)), "late_s", f"{scratch}/ck")
    rows = spark.table("late_s").where("product_id = 'p' AND window.start = timestamp'1970-01-01 00:00:00'")
    est = rows.select(F.hll_sketch_estimate("sketch").alias("n")).collect()
    # a, b, d and e (the late filter lags one micro-batch); f is dropped.
    assert [r.n for r in est] == [4]


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _files(spark, src, READINGS[:1], TEL)
    stream = _stream(spark, src, TEL)
    q = S.start(S.speed_stats_stream(stream), out, ck)
    q.processAllAvailable()
    q.stop()
    _files(spark, src + "2", READINGS[1:], TEL)
    for f in sorted(glob.glob(f"{src}2/*.parquet")):
        shutil.copy(f, f"{src}/{os.path.basename(f).replace('part-', 'part-1')}")
    q = S.start(S.speed_stats_stream(_stream(spark, src, TEL)), out, ck)
    q.processAllAvailable()
    q.stop()
    got = sorted((r.vehicle_id, r.window_start, r.reading_count) for r in spark.read.parquet(out).collect())
    assert got == [("v1", 0, 4), ("v1", 60000, 1), ("v2", 0, 1)]


def test_ingest_batches_are_idempotent(spark, scratch):
    msgs = spark.createDataFrame(
        [(0, 0, '{"userId":"u","productId":"p","timestamp":1}'), (0, 1, "{bad"),
         (0, 0, '{"userId":"u","productId":"p","timestamp":1}')],
        "kafka_partition int, kafka_offset long, value string")
    handle = S.ingest_behavior_batches(spark, f"{scratch}/events", f"{scratch}/quarantine")
    handle(msgs, 0)
    handle(msgs, 0)
    assert spark.read.parquet(f"{scratch}/events").count() == 1
    assert spark.read.parquet(f"{scratch}/quarantine").collect()[0].value == "{bad"
    accepted_keys = msgs.where("kafka_offset = 0").select("kafka_partition", "kafka_offset")
    again = merge_new_rows(spark, accepted_keys, f"{scratch}/events",
                           ["kafka_partition", "kafka_offset"])
    assert again.count() == 0


def test_observed_metrics_per_batch(spark, scratch):
    rows = [[(1, "v", 1_000, 1.0, "1970-01-01 00:00:02")], [(2, "v", 2_000, 1.0, "1970-01-01 00:00:05")]]
    schema = "telemetry_id long, vehicle_id string, ts_ms long, speed double, arrival string"
    _files(spark, f"{scratch}/src", rows, schema)
    stream = _stream(spark, f"{scratch}/src", schema).withColumn("arrival_ts", F.col("arrival").cast("timestamp"))
    observed = S.observe_metrics(stream, "delivery", "arrival_ts", "ts_ms", "vehicle_id", "vehicles")
    q = S.start(observed, None, f"{scratch}/ck", fmt="memory", query_name="obs_s")
    q.processAllAvailable()
    metrics = [p["observedMetrics"]["delivery"] for p in q.recentProgress if p.get("observedMetrics")]
    q.stop()
    assert [m["event_count"] for m in metrics] == [1, 1]
    assert sorted(m["latency_max_ms"] for m in metrics) == [1000, 3000]
    assert [(m["vehicles"], m["latency_p50_ms"], m["latency_p99_ms"]) for m in metrics] == [(1, 1000, 1000), (1, 3000, 3000)]


CLICK = ("product_id string, user_id string, ts_ms long, kafka_ts timestamp, "
         "kafka_partition int, kafka_offset long")


def test_revision_feed_stream_publishes_firings_and_revisions(spark, scratch):
    # Made-up clicks, one micro-batch per list: (product, user, event time in s).
    secs = [[("p", "u1", 1), ("p", "u2", 20), ("p", None, 21)],
            [("p", "u3", 66)],                  # minute 0 fires (60 + 5 <= 66)
            [("p", "u4", 59), ("p", "u4", 59)],  # a revision of minute 0, and its copy
            [("p", "u1", 71), ("p", "u5", 30)],  # u5 is 10 s past minute 0: dropped
            [("zz", "x", SENTINEL_MS // 1000)]]  # fires minute 1
    batches, off = [], 0
    for b in secs:
        rows = []
        for p, u, t in b:
            rows.append((p, u, t * 1000, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=off), 0, off))
            off += 1
        batches.append(rows)
    batches[2][1] = batches[2][0]
    _files(spark, f"{scratch}/clicks", batches, CLICK)
    root = f"{scratch}/feed"
    handle = feed.trailing_uv_feed_batches(root)
    q = S.start_batches(_stream(spark, f"{scratch}/clicks", CLICK), handle, f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    got = sorted((r.product_id, r.window_end, r.revision, r.uv_count, r.batch_id)
                 for r in feed.read_feed(spark, root).collect())
    assert got == [("p", 60_000, 0, 2, 1), ("p", 60_000, 1, 3, 2), ("p", 120_000, 0, 4, 4)]
    assert {json.loads(r.value)["uvCount"] for r in feed.read_feed(spark, root).collect()} == {2, 3, 4}
    # A batch Spark runs again after it committed changes nothing.
    handle(spark.createDataFrame(batches[1], CLICK), 1)
    assert feed.read_feed(spark, root).count() == 3


def test_revision_feed_stream_ends_at_the_replayed_values(spark, scratch):
    rnd = random.Random(8)
    rows, arrival = [], 0
    for off in range(900):
        arrival += rnd.randrange(0, 700)
        delay = rnd.choice([0, 300, 1_500]) if rnd.random() < 0.7 else rnd.randrange(4_000, 14_000)
        rows.append((rnd.choice(["hot", "hot", "a", "b"]), f"u{rnd.randrange(0, 40)}", arrival - delay,
                     dt.datetime(2026, 1, 1) + dt.timedelta(milliseconds=arrival), off % 2, off))
    rows.append(("zz", "x", SENTINEL_MS, dt.datetime(2026, 1, 2), 0, 10_000))
    cut = [0, 150, 300, 450, 600, 750, len(rows)]
    _files(spark, f"{scratch}/clicks", [rows[a:b] for a, b in zip(cut, cut[1:])], CLICK)
    root = f"{scratch}/feed"
    q = S.start_batches(_stream(spark, f"{scratch}/clicks", CLICK),
                        feed.trailing_uv_feed_batches(root), f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    last = {}
    for r in feed.read_feed(spark, root).collect():
        k = (r.product_id, r.window_end)
        if k not in last or r.revision > last[k][0]:
            last[k] = (r.revision, r.uv_count)
    clicks = spark.createDataFrame(rows, CLICK)
    hw = arrival_high_water(clicks, ["kafka_ts", "kafka_partition", "kafka_offset"], "ts_ms")
    end = (F.floor(F.col("ts_ms") / 60_000) + 1) * 60_000
    kept = hw.where(~window_closed("high_water", end, 10_000)).where("product_id != 'zz'")
    want = {(r.product_id, r.window_end): r.uv_count
            for r in visitors.trailing_uv(visitors.minute_sketches(kept)).collect()}
    assert {k: v for k, (_, v) in last.items()} == want
    dropped = hw.where(window_closed("high_water", end, 10_000))
    late = {(r.kafka_partition, r.kafka_offset): r.behind_ms for r in feed.read_late(spark, root).collect()}
    assert late == {(r.kafka_partition, r.kafka_offset): r.high_water - r.ts_ms
                    for r in dropped.collect()}
    assert late


def test_revision_feed_stream_resumes_without_loss_or_repeats(spark, scratch):
    # Made-up clicks; the first run sees three micro-batches, the restarted
    # one the other three.
    secs = [[("p", "u1", 1)], [("p", "u2", 66)], [("p", "u3", 59)],
            [("p", "u4", 130)], [("q", "u1", 131)], [("zz", "x", SENTINEL_MS // 1000)]]
    batches = [[(p, u, t * 1000, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), 0, i)]
               for i, b in enumerate(secs) for p, u, t in b]
    src, root, ck = f"{scratch}/clicks", f"{scratch}/feed", f"{scratch}/ck"
    _files(spark, src, batches[:3], CLICK)
    q = S.start_batches(_stream(spark, src, CLICK), feed.trailing_uv_feed_batches(root), ck)
    q.processAllAvailable()
    q.stop()
    _files(spark, src + "2", batches[3:], CLICK)
    for f in sorted(glob.glob(f"{src}2/*.parquet")):
        shutil.copy(f, f"{src}/{os.path.basename(f).replace('part-', 'part-1')}")
    q = S.start_batches(_stream(spark, src, CLICK), feed.trailing_uv_feed_batches(root), ck)
    q.processAllAvailable()
    q.stop()
    got = sorted((r.product_id, r.window_end, r.revision, r.uv_count)
                 for r in feed.read_feed(spark, root).collect())
    assert got == [("p", 60_000, 0, 1), ("p", 60_000, 1, 2), ("p", 120_000, 0, 3),
                   ("p", 180_000, 0, 4), ("q", 180_000, 0, 1)]


FRAME = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, value binary"


CHG = "change_id long, vehicle_id string, updated_ms long, model string, owner string"


def test_stream_enrichment_applies_changes_first(spark, scratch):
    # Made-up dimension changes and readings, one micro-batch per list.
    changes = [[(1, "v1", 1_000, "A", "x")], [(2, "v1", 2_000, "B", None)]]
    readings = [[(11, "v1", 500, 90.0), (12, "v1", 1_000, 95.0)],
                [(13, "v1", 1_500, 99.0), (14, "v1", 2_500, 81.0), (15, "v2", 100, 85.0)]]
    _files(spark, f"{scratch}/chg", changes, CHG)
    _files(spark, f"{scratch}/rd", readings, TEL)
    stream = S.changes_and_readings(_stream(spark, f"{scratch}/chg", CHG),
                                    _stream(spark, f"{scratch}/rd", TEL))
    handle = S.enrich_as_of_batches(spark, f"{scratch}/log", f"{scratch}/enriched")
    q = S.start_batches(stream, handle, f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    got = sorted((r.telemetry_id, r.model, r.owner)
                 for r in spark.read.parquet(f"{scratch}/enriched").collect())
    assert got == [(11, None, None), (12, "A", "x"), (13, "A", "x"), (14, "B", None),
                   (15, None, None)]
    again = S.changes_and_readings(spark.createDataFrame(changes[1], CHG),
                                   spark.createDataFrame(readings[1], TEL))
    handle(again, 1)
    assert spark.read.parquet(f"{scratch}/enriched").count() == 5
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_behavior_stream_buckets_match_the_bucket_report(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/user_behavior.parquet") \
        .select("product_id", "user_id", "ts_ms", "ingest_ts", "kafka_partition", "kafka_offset")
    rows = sorted(events.collect(), key=lambda r: (r.ingest_ts, r.kafka_partition, r.kafka_offset))
    schema = events.schema
    quarter = len(rows) // 4 + 1
    folder = f"{scratch}/ev"
    os.makedirs(folder)
    for i in range(4):
        part = spark.createDataFrame(rows[i * quarter:(i + 1) * quarter], schema)
        part.coalesce(1).write.parquet(f"{folder}-tmp{i}")
        shutil.copy(glob.glob(f"{folder}-tmp{i}/*.parquet")[0], f"{folder}/part-{i:05d}.parquet")
    stream = read_dump_stream(spark, folder, schema, 1)
    root = f"{scratch}/feed"
    handle = feed.trailing_uv_feed_batches(root, arrival=("ingest_ts", "kafka_partition", "kafka_offset"))
    q = S.start_batches(stream, handle, f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    got = {(r.product_id, r.window_start): r.uv for r in feed.read_buckets(spark, root)
           .select("product_id", "window_start", F.hll_sketch_estimate("sketch").alias("uv")).collect()}
    want = {(r.product_id, r.window_start): r.uv
            for r in B.minute_bucket_revisions(spark, sf0001).collect()}
    assert got == want and got


def test_current_state_stream_upserts_latest_change(spark, scratch):
    # Made-up changes: v1 changes twice (the second clears the owner), v2 once.
    changes = [[(1, "v1", 1_000, "A", "x"), (2, "v2", 1_000, "B", "y")],
               [(3, "v1", 2_000, "C", None)]]
    _files(spark, f"{scratch}/chg", changes, CHG)
    handle = S.current_state_batches(spark, f"{scratch}/current")
    q = S.start_batches(_stream(spark, f"{scratch}/chg", CHG), handle, f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    handle(spark.createDataFrame(changes[1], CHG), 1)
    # A snapshot whose write did not finish is never read.
    os.makedirs(f"{scratch}/current/version=99")
    got = sorted((r.vehicle_id, r.change_id, r.model, r.owner)
                 for r in read_current(spark, f"{scratch}/current").collect())
    assert got == [("v1", 3, "C", None), ("v2", 2, "B", "y")]
    batch = enrichment.latest_state(spark.createDataFrame(changes[0] + changes[1], CHG))
    assert got == sorted((r.vehicle_id, r.change_id, r.model, r.owner) for r in batch.collect())


def test_revision_feed_stream_drops_copies_by_position(spark, scratch):
    # Made-up clicks; the third micro-batch re-delivers the first click.
    first = ("p", "u1", 1_000, dt.datetime(2026, 1, 1), 0, 0)
    batches = [[first], [("p", "u2", 66_000, dt.datetime(2026, 1, 1, 0, 1), 0, 1)], [first],
               [("zz", "x", SENTINEL_MS, dt.datetime(2026, 1, 2), 0, 2)]]
    _files(spark, f"{scratch}/clicks", batches, CLICK)
    results = {}
    for dedupe in (False, True):
        stream = _stream(spark, f"{scratch}/clicks", CLICK)
        if dedupe:
            stream = (stream.withWatermark("kafka_ts", "1 hour")
                      .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))
        root = f"{scratch}/feed-{dedupe}"
        q = S.start_batches(stream, feed.trailing_uv_feed_batches(root), f"{scratch}/ck-{dedupe}")
        q.processAllAvailable()
        q.stop()
        results[dedupe] = sorted((r.product_id, r.window_end, r.revision, r.uv_count)
                                 for r in feed.read_feed(spark, root).collect())
    assert results[True] == [("p", 60_000, 0, 1), ("p", 120_000, 0, 2)]
    assert results[False] == [("p", 60_000, 0, 1), ("p", 60_000, 1, 1), ("p", 120_000, 0, 2)]


def test_click_ingest_stream_resumes_and_drops_copies(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/click_messages.parquet")
    rows = sorted(raw.collect(), key=lambda r: (r.kafka_partition, r.kafka_offset))
    half = len(rows) // 2
    src, out, ck = f"{scratch}/topic", f"{scratch}/clicks", f"{scratch}/ck"
    os.makedirs(src)
    # The second file repeats the last rows of the first, as a replay would.
    for i, part in enumerate([rows[:half], rows[half - 20:]]):
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(f"{src}-tmp{i}")
        shutil.copy(glob.glob(f"{src}-tmp{i}/*.parquet")[0], f"{src}/part-{i:05d}.parquet")
        q = S.start_batches(read_dump_stream(spark, src, raw.schema, 1),
                            S.ingest_click_batches(spark, out), ck)
        q.processAllAvailable()
        q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(out)
                 .select("kafka_partition", "kafka_offset", "user_id", "product_id", "event_time_ms")
                 .collect())
    want = sorted(tuple(r) for r in topic_jobs.ingest_click_messages(spark, sf0001)
                  .select("kafka_partition", "kafka_offset", "user_id", "product_id", "event_time_ms")
                  .collect())
    assert got == want and got


@pytest.mark.parametrize("table,handler,batch_job", [
    ("telemetry_frames", S.ingest_telemetry_batches, topic_jobs.decode_telemetry_frames),
    ("car_messages", S.ingest_car_batches, topic_jobs.ingest_car_messages)])
def test_topic_ingest_streams_resume_and_drop_copies(spark, sf0001, scratch, table, handler,
                                                     batch_job):
    raw = spark.read.parquet(f"{sf0001}/{table}.parquet")
    rows = sorted(raw.collect(), key=lambda r: (r.kafka_partition, r.kafka_offset))
    half = len(rows) // 2
    src, out, ck = f"{scratch}/topic", f"{scratch}/rows", f"{scratch}/ck"
    os.makedirs(src)
    for i, part in enumerate([rows[:half], rows[half - 20:]]):
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(f"{src}-tmp{i}")
        shutil.copy(glob.glob(f"{src}-tmp{i}/*.parquet")[0], f"{src}/part-{i:05d}.parquet")
        q = S.start_batches(read_dump_stream(spark, src, raw.schema, 1), handler(spark, out), ck)
        q.processAllAvailable()
        q.stop()
    want_df = batch_job(spark, sf0001)
    cols = want_df.columns
    got = sorted(repr(tuple(r)) for r in spark.read.parquet(out).select(*cols).collect())
    want = sorted(repr(tuple(r)) for r in want_df.collect())
    assert got == want and got


def _resumed(spark, src, schema, batches, start):
    """Run a query over the first micro-batch, and again from its checkpoint over the others."""
    _files(spark, src, batches[:1], schema)
    for k, more in enumerate([[], batches[1:]]):
        _files(spark, f"{src}-{k}", more, schema)
        for f in sorted(glob.glob(f"{src}-{k}/*.parquet")):
            shutil.copy(f, f"{src}/{os.path.basename(f).replace('part-', 'part-1')}")
        q = start(_stream(spark, src, schema))
        yield q
        q.stop()


def _written(spark, out, schema):
    return spark.read.schema(schema).parquet(out).collect() if os.path.isdir(f"{out}/_spark_metadata") else []


CAR_TOPIC = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def test_live_means_come_out_when_their_window_closes(spark, scratch):
    def message(partition, offset, hours_ago, car, speed):
        return (partition, offset, dt.datetime(2026, 1, 2) - dt.timedelta(hours=hours_ago), json.dumps({"carId": car, "speed": speed}))

    # Made-up messages.  The second run brings a copy, and partition 1, which lags by a day.
    first = [message(0, 5, 0, "a", 80.0), message(0, 6, 0, "a", 100.0), message(0, 6, 0, "a", 100.0), message(0, 7, 0, "b", 10.0)]
    second = [message(0, 6, 0, "a", 100.0), message(1, 0, 24, "a", 40.0), message(1, 1, 24, "c", 30.0)]
    out = f"{scratch}/out"
    start = lambda stream: S.start(S.car_speed_results_stream(stream, 2_000), out, f"{scratch}/ck", trigger={"processingTime": "500 milliseconds"})
    for q, rows in zip(_resumed(spark, f"{scratch}/cars", CAR_TOPIC, [first, second], start), (2, 4)):
        until = time.time() + 90
        while time.time() < until and len(_written(spark, out, "car_id string, avg_speed double")) < rows:
            assert q.exception() is None
            time.sleep(0.5)
        time.sleep(3)  # nothing else may follow
    got = spark.read.parquet(out).collect()
    assert sorted((r.car_id, r.avg_speed) for r in got) == [("a", 40.0), ("a", 90.0), ("b", 10.0), ("c", 30.0)]
    assert all(r.window_end - r.window_start == 2_000 and r.window_start % 2_000 == 0 for r in got)


def test_dense_uv_stream_equals_batch_through_a_restart(spark, scratch):
    def messages(rows):
        values = [v if isinstance(v, str) else json.dumps({"userId": v[1], "productId": v[0], "timestamp": v[2]}) for v in rows]
        return [(0, next(offsets), dt.datetime(2026, 1, 1), v) for v in values]

    offsets = iter(range(1000))
    # Made-up events; the last of the second batch is late for some of its windows only.
    batches = [[*VISITS, "{bad"], [("p1", "u9", 3_700_000), ("p1", "", 7_300_000)], [("p1", "u8", 3_650_000), "[1]"], [("zz", "x", SENTINEL_MS)], [("zz", "x", SENTINEL_MS)]]
    batches = [messages(b) for b in batches]
    out = f"{scratch}/out"
    start = lambda stream: S.start(S.product_uv_results_stream(stream), out, f"{scratch}/ck")
    for q in _resumed(spark, f"{scratch}/topic", CAR_TOPIC, batches, start):
        q.processAllAvailable()
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    users, want = defaultdict(set), []
    passed = 0
    for batch in batches[:3]:
        events = [json.loads(v) for *_, v in batch if v.startswith("{\"")]
        for e in events:
            for start_minute in range(e["timestamp"] // 60_000 - 59, e["timestamp"] // 60_000 + 1):
                if (start_minute + 60) * 60_000 > passed:
                    users[e["productId"], start_minute].add(e["userId"])
        passed = max([passed, *(e["timestamp"] - 30_000 for e in events)])
    for (product, s), who in users.items():
        want.append(f"ProductUVResult{{productId='{product}', uv={len(who)}, windowStart={s * 60_000}, windowEnd={(s + 60) * 60_000}}}")
    assert got == sorted(want)
    rejects = S.behavior_rejects_stream(_stream(spark, f"{scratch}/topic", CAR_TOPIC))
    _run_memory(rejects, "rejects_s", f"{scratch}/ck-rejects")
    assert sorted(r.value for r in spark.table("rejects_s").collect()) == ["[1]", "{bad"]


def test_registers_estimate_within_bound():
    from roadpulse.functions import registers
    rng = np.random.default_rng(1)
    for n in (0, 1, 50, 5_000, 40_000, 60_000, 400_000):
        own = np.zeros(registers.PLACES, np.uint8)
        hashes = rng.integers(-2**63, 2**63 - 1, n)
        registers.add(own, hashes)
        registers.add(own, hashes[:100])
        assert abs(registers.estimate(own) - n) <= max(1, 0.025 * n)


def test_revision_feed_goes_on_with_a_new_checkpoint(spark, scratch):
    # Made-up clicks; the second query starts from a checkpoint of its own.
    root, at = f"{scratch}/feed", dt.datetime(2026, 1, 1)
    runs = [[[("p", "u1", 1_000, at, 0, 0)]], [[("p", "u2", 2_000, at, 0, 1)], [("zz", "x", SENTINEL_MS, at, 0, 2)]]]
    for k, batches in enumerate(runs):
        _files(spark, f"{scratch}/clicks{k}", batches, CLICK)
        q = S.start_batches(_stream(spark, f"{scratch}/clicks{k}", CLICK), feed.trailing_uv_feed_batches(root), f"{scratch}/ck{k}")
        q.processAllAvailable()
        q.stop()
    got = [(r.product_id, r.window_end, r.revision, r.uv_count, r.batch_id) for r in feed.read_feed(spark, root).collect()]
    assert got == [("p", 60_000, 0, 2, 2)]
