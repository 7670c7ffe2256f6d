"""Landed tables and topic dumps stored as Parquet.

Each table lives at ``{base_dir}/{name}.parquet``.  Readers select only the
columns a job needs so the scan's ``ReadSchema`` stays narrow, and leave
filters to Catalyst, which pushes them into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

USER_BEHAVIOR = "user_behavior"
BEHAVIOR_MESSAGES = "behavior_messages"
CLICK_MESSAGES = "click_messages"
SALE_CLICK_MESSAGES = "sale_click_messages"
CAR_READINGS = "car_readings"
CAR_MESSAGES = "car_messages"
VEHICLE_TELEMETRY = "vehicle_telemetry"
TELEMETRY_FRAMES = "telemetry_frames"
VEHICLE_INFO = "vehicle_info"

# Landing id of each table: rows that share it are exact copies left by a
# consumer replay.
LANDING_KEYS = {
    USER_BEHAVIOR: ("event_id",),
    CAR_READINGS: ("reading_id",),
    VEHICLE_TELEMETRY: ("telemetry_id",),
    VEHICLE_INFO: ("change_id",),
    BEHAVIOR_MESSAGES: ("kafka_partition", "kafka_offset"),
    CLICK_MESSAGES: ("kafka_partition", "kafka_offset"),
    SALE_CLICK_MESSAGES: ("kafka_partition", "kafka_offset"),
    CAR_MESSAGES: ("kafka_partition", "kafka_offset"),
    TELEMETRY_FRAMES: ("kafka_partition", "kafka_offset"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse the copies that share a landing key.

    The tables promise that rows sharing a landing key are exact copies, so
    a ``distinct`` over the selected columns removes them.  It plans a hash
    aggregate whose map-side partial step folds the copies before the
    shuffle, even for a key repeated millions of times.  (``dropDuplicates``
    on the key alone needs ``first()`` of every other column, which falls
    back to a sort-based aggregate as soon as a column is a string.)
    ``keys`` documents the key and must be among the columns."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"landing key columns {missing} are not selected")
    return df.distinct()


def read_landed(spark: SparkSession, base_dir: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """A landed table or topic dump with replayed copies removed."""
    keys = LANDING_KEYS[name]
    cols = None
    if columns:
        cols = list(dict.fromkeys([*keys, *columns]))
    return one_per_key(read_table(spark, base_dir, name, cols), keys)


def read_landed_exactly(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """A landed table with one row per landing key, every value as it was
    stored: comparing whole rows would turn -0.0 into 0.0."""
    keys = LANDING_KEYS[name]
    rows = read_table(spark, base_dir, name, list(dict.fromkeys([*keys, *columns])))
    return rows.dropDuplicates(list(keys))
