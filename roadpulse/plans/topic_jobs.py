"""Ingest, replay and publishing jobs over raw topic dumps and landed tables.

Topic dumps have Kafka's columns (``kafka_partition, kafka_offset,
kafka_ts``, an optional key and ``value``); a repeated ``(kafka_partition,
kafka_offset)`` is one message delivered twice by a consumer replay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import avro
from roadpulse.session import new_checkpoint_path
from roadpulse.sinks import topics
from roadpulse.sinks.tables import merge_new_rows
from roadpulse.sources import messages
from roadpulse.sources.tables import (BEHAVIOR_MESSAGES, CAR_MESSAGES, CAR_READINGS,
                                      CLICK_MESSAGES, TELEMETRY_FRAMES, USER_BEHAVIOR,
                                      VEHICLE_TELEMETRY, one_per_key, read_landed, read_landed_exactly,
                                      read_table)

POSITION = ["kafka_partition", "kafka_offset"]


def _topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A topic dump with replayed copies still in it.

    Copies are exact, so the readers below parse first and remove copies
    from the typed rows: the de-duplicating shuffle then carries the parsed
    columns, not the raw message bytes, and each message is parsed once."""
    return read_table(spark, base_dir, name, [*POSITION, "kafka_ts", "value"])


def car_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed car topic, one row per message; fails on a bad message."""
    return one_per_key(messages.parse_cars(_topic(spark, base_dir, CAR_MESSAGES)), POSITION)


def ingest_car_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed car readings from the car topic's JSON messages."""
    return car_messages(spark, base_dir).drop("kafka_ts")


def behavior_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = messages.split_behavior(_topic(spark, base_dir, BEHAVIOR_MESSAGES))
    return one_per_key(accepted, POSITION), one_per_key(rejected, POSITION)


def ingest_behavior_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour events from the messages that parse."""
    accepted, _ = behavior_split(spark, base_dir)
    return accepted.select(*POSITION, "user_id", "product_id", "ts_ms", "event_type")


def behavior_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour messages the ingest rejects, with their original text."""
    _, rejected = behavior_split(spark, base_dir)
    return rejected.select(*POSITION, "value")


def click_messages(spark: SparkSession, base_dir: str, topic: str = CLICK_MESSAGES) -> DataFrame:
    """Parsed click topic, one row per message; fails on a bad message."""
    return one_per_key(messages.parse_clicks(_topic(spark, base_dir, topic)), POSITION)


def ingest_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks from UTF-8 JSON messages; unknown fields are ignored."""
    return click_messages(spark, base_dir).drop("kafka_ts")


def telemetry_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded telemetry topic with ``kafka_ts``; fails on an undecodable frame."""
    raw = _topic(spark, base_dir, TELEMETRY_FRAMES)
    decoded = raw.select(*POSITION, "kafka_ts", avro.decode_telemetry("value").alias("t"))
    return one_per_key(decoded.select(*POSITION, "kafka_ts", "t.*"), POSITION)


def decode_telemetry_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed telemetry rows from bare Avro datums."""
    return telemetry_frames(spark, base_dir).drop("kafka_ts")


def from_offsets(start: Mapping[int, int]) -> Column:
    """True from the starting offset of each row's partition on; a partition without one
    is read from its beginning.  Plain comparisons, which a Parquet scan checks against
    the statistics of files and row groups."""
    others = ~F.col("kafka_partition").isin(*start)
    return reduce(or_, [(F.col("kafka_partition") == p) & (F.col("kafka_offset") >= o)
                        for p, o in sorted(start.items())], others)


def topic_replay_from_offsets(spark: SparkSession, base_dir: str,
                              start: Mapping[int, int] | None = None,
                              topic: str = BEHAVIOR_MESSAGES) -> DataFrame:
    """Each message once, from the given starting offset of its partition.

    The offsets are pushed to the scan, which skips row groups that lie before them."""
    raw = read_landed(spark, base_dir, topic, ["kafka_ts", "value"])
    kept = raw.where(from_offsets(start)) if start else raw
    return kept.select(*POSITION, "kafka_ts", "value")


EVENT_COLUMNS = [*POSITION, "event_id", "user_id", "product_id", "ts_ms", "event_type", "ingest_ts"]


def land_behavior_events(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Merge the landed behaviour rows into the events table at ``target``,
    keyed by topic position, and return the table.

    Only positions the table does not hold yet are appended (see
    :func:`roadpulse.sinks.tables.merge_new_rows`), so replayed copies and
    repeated runs leave one row per ``(kafka_partition, kafka_offset)``."""
    rows = read_table(spark, base_dir, USER_BEHAVIOR, EVENT_COLUMNS)
    merge_new_rows(spark, rows, target, POSITION)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def upsert_behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table after merging all landed rows keyed by topic
    position: one row per ``(kafka_partition, kafka_offset)``.

    The rows are landed into a fresh table below the shared checkpoint folder."""
    return land_behavior_events(spark, base_dir, new_checkpoint_path(spark, "behavior-events"))


CAR_FIELDS = ["car_id", "ts_ms", "latitude", "longitude", "speed", "fuel_level", "engine_temperature",
              "status", "heading", "engine_rpm", "acceleration", "brake_engaged", "battery_level", "alerts"]
TELEMETRY_FIELDS = ["vehicle_id", "ts_ms", "speed", "soc", "event"]


def car_json(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key, value``: car readings as JSON keyed by car id; nulls are
    written as JSON null and NaN as the string ``"NaN"``.  The columns in
    ``keep`` stay beside them."""
    payload = F.struct(
        F.col("car_id").alias("carId"), F.col("ts_ms").alias("timestamp"),
        "latitude", "longitude", "speed", F.col("fuel_level").alias("fuelLevel"),
        F.col("engine_temperature").alias("engineTemperature"), "status", "heading",
        F.col("engine_rpm").alias("engineRpm"), "acceleration",
        F.col("brake_engaged").alias("brakeEngaged"),
        F.col("battery_level").alias("batteryLevel"), "alerts")
    return readings.select(*keep, F.col("car_id").alias("key"),
                           F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_car_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed car readings as JSON messages keyed by car id."""
    return car_json(read_landed_exactly(spark, base_dir, CAR_READINGS, CAR_FIELDS))


def write_car_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Publish the landed car readings to the topic folder ``topic``, each car's in order of
    time, and return the topic.  A repeated run adds nothing."""
    order = ["ts_ms", "reading_id"]
    readings = read_landed_exactly(spark, base_dir, CAR_READINGS, CAR_FIELDS)
    topics.publish(spark, car_json(readings, order), topic, order)
    return topics.read_topic(spark, topic)


def telemetry_avro(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key, value``: telemetry as bare Avro datums keyed by vehicle id bytes.
    The columns in ``keep`` stay beside them."""
    return readings.select(
        *keep, F.encode("vehicle_id", "UTF-8").alias("key"),
        avro.encode_telemetry("vehicle_id", "ts_ms", "speed", "soc", "event").alias("value"))


def publish_telemetry_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed telemetry as bare Avro datums keyed by vehicle id."""
    return telemetry_avro(read_landed_exactly(spark, base_dir, VEHICLE_TELEMETRY, TELEMETRY_FIELDS))


def write_telemetry_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Publish the landed telemetry to the topic folder ``topic``, each vehicle's in order of
    time, and return the topic.  A repeated run adds nothing."""
    order = ["ts_ms", "telemetry_id"]
    readings = read_landed_exactly(spark, base_dir, VEHICLE_TELEMETRY, TELEMETRY_FIELDS)
    topics.publish(spark, telemetry_avro(readings, order), topic, order)
    return topics.read_topic(spark, topic)
