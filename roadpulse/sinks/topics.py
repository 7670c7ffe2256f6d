"""Topics written as files: published messages with the columns that a consumer reads.

A batch of messages becomes ``kafka_partition, kafka_offset, kafka_ts, msg_key, value``.
Messages of one key go to one partition, in the order given.  Offsets rise within a
partition and from batch to batch and leave gaps, as a broker's may: the batch's number
is their upper part, so numbering needs no look at what is written already.

A batch is committed when its write has finished, and only once.  One that failed is
written anew beside its remains, which readers do not see.  For a broker, start the encoded
messages into Spark's Kafka sink instead."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timecols import HOUR_MS, floor_div
from roadpulse.operators.prefix import prefix_aggregate
from roadpulse.sinks.tables import VERSION_PREFIX, _versions, write_table

BATCH_PREFIX = "batch="
OFFSETS_PER_BATCH = 1 << 36


def publish(spark: SparkSession, messages: DataFrame, path: str, order: Sequence[str],
            batch_id: int = 0, partitions: int = 8) -> bool:
    """Write ``messages`` to the topic at ``path`` as its batch ``batch_id``; False if that
    batch is there already.

    ``messages`` has ``key``, ``value`` and the columns of ``order``, a total order that
    starts with a time in ms.  A partition's messages are counted within hours, so a topic
    of few partitions is written by as many tasks as there are hours."""
    folder = f"{path}/{BATCH_PREFIX}{batch_id}"
    if _versions(spark, folder):
        return False
    dealt = messages.withColumn("kafka_partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = prefix_aggregate(dealt, F.lit(1), order, floor_div(order[0], HOUR_MS), "_before",
                                how="sum", keys=["kafka_partition"])
    topic = numbered.select(
        "kafka_partition", (F.lit(batch_id * OFFSETS_PER_BATCH) + F.col("_before")).cast("long").alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"), F.col("key").alias("msg_key"), "value")
    attempts = _versions(spark, folder, complete_only=False)
    write_table(topic, f"{folder}/{VERSION_PREFIX}{attempts[-1] + 1 if attempts else 0}", "errorifexists")
    return True


def publish_batches(spark: SparkSession, encode: Callable[[DataFrame], DataFrame], path: str,
                    order: Sequence[str], partitions: int = 8) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes what ``encode`` makes of each micro-batch.
    A micro-batch that runs again after a stop adds nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(spark, encode(batch), path, order, batch_id, partitions)
    return handle


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The messages of all committed batches."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_PREFIX}*/{VERSION_PREFIX}*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return spark.read.parquet(*[f.getPath().getParent().toString() for f in found])
