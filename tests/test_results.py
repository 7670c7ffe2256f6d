"""Result encodings: exact text and JSON on small rows built here (odd ids,
nulls), round trips of the published queries at sf0.01, and a streaming
publication read back from its file sink."""

import json
import re

from roadpulse.plans import pipelines
from roadpulse.sinks import results
from roadpulse.streaming import jobs as S

UV = "product_id string, uv long, window_start long, window_end long"


def test_uv_text_lines(spark):
    rows = [("p1", 3, 0, 3_600_000), ("it's-ü", 0, -60_000, 3_540_000)]
    got = [r.value for r in results.uv_text(spark.createDataFrame(rows, UV)).collect()]
    assert got == [
        "ProductUVResult{productId='p1', uv=3, windowStart=0, windowEnd=3600000}",
        "ProductUVResult{productId='it's-ü', uv=0, windowStart=-60000, windowEnd=3540000}"]


def test_uv_json_keys_and_fields(spark):
    df = spark.createDataFrame([("p\"1", 7, 60_000, 3_660_000)], UV)
    r = results.uv_json(df, uv="uv").collect()[0]
    assert r.key == 'p"1'
    assert r.value == '{"productId":"p\\"1","uvCount":7,"windowEnd":3660000,"windowStart":60000}'
    assert json.loads(r.value)["productId"] == 'p"1'


def test_row_json_keeps_nulls_and_labels(spark):
    df = spark.createDataFrame([(5, None, float("nan"))], "vehicle_id long, model string, x double")
    r = results.row_json(df, "vehicle_id").collect()[0]
    assert r.key == "5"
    assert json.loads(r.value) == {"vehicle_id": 5, "model": None, "x": "NaN"}
    lines = results.labelled(results.row_json(df, "vehicle_id"), "speed").collect()
    assert lines[0].value.startswith('speed> {"vehicle_id":5')


_LINE = re.compile(r"ProductUVResult\{productId='(.*)', uv=(\d+), windowStart=(-?\d+), "
                   r"windowEnd=(-?\d+)\}")


def test_dense_messages_round_trip(spark, sf001):
    lines = [r.value for r in pipelines.product_uv_dense_messages(spark, sf001).collect()]
    parsed = sorted((m[1], int(m[2]), int(m[3]), int(m[4]))
                    for m in (_LINE.fullmatch(x) for x in lines))
    rows = sorted((r.product_id, r.uv, r.window_start, r.window_end)
                  for r in pipelines.product_uv_dense_job(spark, sf001).collect())
    assert parsed == rows and rows


def test_overspeed_messages_round_trip(spark, sf001):
    msgs = pipelines.overspeed_stats_messages(spark, sf001).collect()
    stats = pipelines.overspeed_stats_job(spark, sf001).collect()
    assert len(msgs) == len(stats) > 0
    want = {(r.vehicle_id, r.window_start): r.asDict() for r in stats}
    for m in msgs:
        obj = json.loads(m.value)
        assert m.key == obj["vehicle_id"]
        assert want[(obj["vehicle_id"], obj["window_start"])] == obj


def test_overspeed_job_looks_up_vehicles(spark, sf001):
    files = pipelines.overspeed_stats_job(spark, sf001).inputFiles()
    assert any("vehicle_info" in f for f in files)


def test_streamed_uv_results_read_back(spark, scratch):
    # Made-up visits; the far-future row closes every window.
    visits = [("p", "u1", 1_000), ("p", "u2", 61_000), ("q", "u1", 62_000),
              ("zz", "x", 10**10)]
    folder = f"{scratch}/ev"
    spark.createDataFrame(visits, "product_id string, user_id string, ts_ms long") \
        .coalesce(1).write.parquet(folder)
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).parquet(folder)
    published = results.uv_json(S.trailing_uv_stream(stream)).select("key", "value")
    q = S.start(published, f"{scratch}/out", f"{scratch}/ck", fmt="json")
    q.processAllAvailable()
    q.stop()
    got = sorted((r.key, r.value) for r in spark.read.json(f"{scratch}/out").collect())
    assert got == [
        ("p", '{"productId":"p","uvCount":1,"windowEnd":60000,"windowStart":-3540000}'),
        ("p", '{"productId":"p","uvCount":2,"windowEnd":120000,"windowStart":-3480000}'),
        ("q", '{"productId":"q","uvCount":1,"windowEnd":120000,"windowStart":-3480000}')]
