"""The trailing-hour results feed of a live click stream, with revisions.

A ``foreachBatch`` job.  Each micro-batch applies the bucketed job's
lateness rule record by record, in arrival order, seeded with the high
water (largest event time) carried from earlier batches, so the clicks it
keeps are exactly those the batch replay keeps.  A minute bucket ending at
``E`` is published in the micro-batch in which the high water reaches
``E + fire_ms``, and again in every later micro-batch that brings it clicks
(its revisions, until ``E + allowed_ms``).  Each publication carries the
estimate over the trailing hour at that point, so the last publication of a
minute is its final value.  A bounded replay ends with a far-future click to
fire the last minutes.

State lives in Parquet tables below the job folder ``root``:

* ``buckets``: the merged sketch of every bucket a batch changed;
* ``feed``: the rows published by a batch (``product_id, window_start,
  window_end, uv_count, revision, key, value``);
* ``late``: the visits a batch dropped, with how far behind they were;
* ``commits``: one row per finished batch with the high water after it, the
  query and its own number of the batch.  A query with a new checkpoint counts
  its batches from 0 again; the job's ``batch_id`` goes on.

Every table is partitioned by ``batch_id`` and ``run`` (one id per attempt),
and readers only see runs listed in ``commits``, which a batch writes last.
A batch already committed is skipped when Spark re-runs it after a failure,
and the output of an attempt that failed midway is never read, so each
publication is made exactly once and nothing has to be deleted.  A batch
filters the buckets to the last 61 minutes and the feed rows to the minutes
it publishes, so Parquet statistics skip the other row groups; the folders
themselves accumulate, one per batch, and a long-running job needs the
folders older than the trailing hour and its lateness compacted or expired
by the table's owner.

Copies of a message are removed within a micro-batch.  Spark's Kafka source
does not deliver a message twice, but a topic that holds copies written by
a replaying producer delivers them again in later batches, where a copy
counts as one more revision (the estimate does not change).  Such a stream
should first be de-duplicated by topic position, for example with
``withWatermark("kafka_ts", ...)`` and ``dropDuplicatesWithinWatermark``
on ``kafka_partition, kafka_offset``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from roadpulse.functions import sketches
from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS, floor_div
from roadpulse.operators import lateness
from roadpulse.sinks import results
from roadpulse.sinks.tables import read_existing

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
_RUN = [StructField("batch_id", LongType()), StructField("run", StringType())]
BUCKETS = StructType([StructField("product_id", StringType()), StructField("b", LongType()),
                      StructField("sketch", BinaryType()), *_RUN])
FEED = StructType([StructField("product_id", StringType()), StructField("window_start", LongType()),
                   StructField("window_end", LongType()), StructField("uv_count", LongType()),
                   StructField("revision", IntegerType()), StructField("key", StringType()),
                   StructField("value", StringType()), *_RUN])
COMMITS = StructType([StructField("high_water", LongType()), StructField("query", StringType()),
                      StructField("query_batch", LongType()), *_RUN])


def _data(schema: StructType) -> StructType:
    """The columns stored in the files (the partition columns come from paths)."""
    return StructType([f for f in schema.fields if f.name not in ("batch_id", "run")])


def _committed(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    runs = read_existing(spark, f"{root}/commits", COMMITS).select("batch_id", "run")
    return read_existing(spark, f"{root}/{table}", schema).join(runs, ["batch_id", "run"], "left_semi")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every committed publication, with the batch that made it."""
    return _committed(spark, root, "feed", FEED).drop("run")


def read_late(spark: SparkSession, root: str) -> DataFrame:
    """Every committed dropped visit: the arrival columns, ``product_id,
    user_id, ts_ms`` and ``behind_ms`` (high water minus event time)."""
    runs = read_existing(spark, f"{root}/commits", COMMITS).select("batch_id", "run")
    return (spark.read.parquet(f"{root}/late")
            .join(runs, ["batch_id", "run"], "left_semi").drop("run"))


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The current sketch of every product minute: ``product_id,
    window_start, window_end, sketch`` from the latest committed version."""
    latest = (_committed(spark, root, "buckets", BUCKETS).groupBy("product_id", "b")
              .agg(F.max_by("sketch", "batch_id").alias("sketch")))
    start = F.col("b") * F.lit(MINUTE_MS)
    return latest.select("product_id", start.alias("window_start"),
                         (start + F.lit(MINUTE_MS)).alias("window_end"), "sketch")


def trailing_uv_feed_batches(root: str, fire_ms: int = 5_000, allowed_ms: int = 10_000,
                             window_ms: int = HOUR_MS, bucket_ms: int = MINUTE_MS,
                             arrival: tuple[str, ...] = tuple(ARRIVAL)
                             ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over visits (``product_id, user_id,
    ts_ms`` and the ``arrival`` columns: a time, then tie-breakers) that
    keeps the feed tables below ``root``.  Parsed clicks arrive in ``kafka_ts,
    kafka_partition, kafka_offset`` order; behaviour events pass
    ``("ingest_ts", "kafka_partition", "kafka_offset")``.  The ``buckets``
    table is then the bucket table of the behaviour stream, one upserted
    version per product minute and batch."""
    arrival = list(arrival)
    n = window_ms // bucket_ms
    if n * bucket_ms != window_ms:
        raise ValueError("the window must be a whole number of buckets")

    def handle(batch: DataFrame, query_batch: int) -> None:
        spark = batch.sparkSession
        commits = read_existing(spark, f"{root}/commits", COMMITS)
        # The id stays with the checkpoint.  Outside a query, any query's batch counts.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        same = (F.col("query_batch") == query_batch) & (F.lit(query is None) | (F.col("query") == F.lit(query)))
        if commits.where(same).limit(1).count():
            return
        run = uuid.uuid4().hex
        # One row: the high water after the last committed batch, and its number.
        hw0, last = commits.agg(F.max("high_water"), F.max("batch_id")).first()
        batch_id = 0 if last is None else last + 1

        clicks = (batch.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                  .select("product_id", "user_id", "ts_ms", *arrival).distinct())
        hw = lateness.arrival_high_water(clicks, arrival, "ts_ms")
        if hw0 is not None:
            hw = hw.withColumn("high_water", F.greatest("high_water", F.lit(hw0)))
        end = (floor_div("ts_ms", bucket_ms) + 1) * F.lit(bucket_ms)
        closed = lateness.window_closed("high_water", end, allowed_ms)
        kept = hw.where(~closed)
        # The dropped visits go to the late-data table with how far behind
        # the stream they arrived.
        hw.where(closed).select(
            *arrival, "product_id", "user_id", "ts_ms",
            (F.col("high_water") - F.col("ts_ms")).alias("behind_ms")) \
            .write.parquet(f"{root}/late/batch_id={batch_id}/run={run}")
        hw1 = clicks.agg(F.max("ts_ms")).first()[0]
        hw1 = hw0 if hw1 is None else (hw1 if hw0 is None else max(hw0, hw1))

        # Buckets that can take part: everything back to the trailing hour of
        # the oldest bucket that may still be published.
        lo = None if hw0 is None else (hw0 - allowed_ms) // bucket_ms - n - 1
        earlier = _committed(spark, root, "buckets", BUCKETS)
        if lo is not None:
            earlier = earlier.where(F.col("b") >= lo)
        latest = (earlier.groupBy("product_id", "b")
                  .agg(F.max_by("sketch", "batch_id").alias("sketch")))

        changed = (kept.groupBy("product_id", floor_div("ts_ms", bucket_ms).alias("b"))
                   .agg(sketches.sketch_of("user_id").alias("new")))
        merged = (changed.join(latest, ["product_id", "b"], "left")
                  .select("product_id", "b",
                          F.coalesce(F.hll_union("sketch", "new", False), F.col("new")).alias("sketch")))
        # The batch and run ids come from the folder names.
        merged.write.parquet(f"{root}/buckets/batch_id={batch_id}/run={run}")
        merged = spark.read.schema(_data(BUCKETS)).parquet(
            f"{root}/buckets/batch_id={batch_id}/run={run}")

        now = (latest.join(merged.select("product_id", "b"), ["product_id", "b"], "left_anti")
               .withColumn("changed", F.lit(False))
               .unionByName(merged.withColumn("changed", F.lit(True))))
        bucket_end = (F.col("b") + 1) * F.lit(bucket_ms)
        fired_before = F.lit(False) if hw0 is None else bucket_end + F.lit(fire_ms) <= F.lit(hw0)
        fired_after = F.lit(False) if hw1 is None else bucket_end + F.lit(fire_ms) <= F.lit(hw1)
        publish = now.where((fired_after & ~fired_before) | (F.col("changed") & fired_before)) \
            .select("product_id", "b")

        window = (publish.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                  .withColumn("src", F.col("b") - F.col("i")))
        uv = (window.join(now.select("product_id", F.col("b").alias("src"), "sketch"),
                          ["product_id", "src"])
              .groupBy("product_id", "b")
              .agg(sketches.estimate(sketches.merge_of("sketch")).alias("uv_count")))
        published = _committed(spark, root, "feed", FEED)
        if lo is not None:
            published = published.where(F.col("window_end") > F.lit(lo * bucket_ms))
        prior = (published
                 .join(publish.select("product_id", bucket_end.alias("window_end")),
                       ["product_id", "window_end"], "left_semi")
                 .groupBy("product_id", "window_end").agg(F.count(F.lit(1)).alias("seen")))
        rows = (uv.withColumn("window_end", bucket_end)
                .join(prior, ["product_id", "window_end"], "left")
                .select("product_id", (F.col("window_end") - F.lit(window_ms)).alias("window_start"),
                        "window_end", "uv_count",
                        F.coalesce(F.col("seen"), F.lit(0)).cast("int").alias("revision")))
        results.uv_json(rows).write.parquet(f"{root}/feed/batch_id={batch_id}/run={run}")
        # Written last: the batch's output becomes visible all at once.
        spark.createDataFrame([(hw1, query, query_batch)], _data(COMMITS)) \
            .write.parquet(f"{root}/commits/batch_id={batch_id}/run={run}")

    return handle
