"""Topic sources for Structured Streaming: Kafka, or a folder of topic dumps.

Both return the same columns, ``kafka_partition, kafka_offset, kafka_ts,
msg_key, value``, so every job runs unchanged against a live broker or
against Parquet files that hold a topic's records (for replays and tests).
Offsets are tracked in the query's checkpoint, never committed to Kafka.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reading presets per topic: where a fresh query starts and what it may see.
TOPIC_READ_OPTIONS = {
    "car-data": {"startingOffsets": "earliest"},
    "vehicle-telemetry-raw": {"startingOffsets": "earliest"},
    "user-behavior-topic": {"startingOffsets": "latest",
                            "kafka.fetch.min.bytes": "1048576",
                            "kafka.fetch.max.wait.ms": "500"},
    "click-events": {"startingOffsets": "latest", "kafka.isolation.level": "read_committed"},
}


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame over a Kafka topic (needs the Kafka connector)."""
    opts = dict(TOPIC_READ_OPTIONS.get(topic, {}))
    opts.update(options or {})
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for k, v in opts.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("key").alias("msg_key"), "value")


def read_dump_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files of topic records (or landed
    rows); new files are picked up in name order, one micro-batch each when
    ``max_files_per_trigger`` is 1."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
