"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.session import new_checkpoint_path

BITMAPS, BITMAP_BITS = 1024, 32_768  # 4 MB, whatever the input


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps share the rows, and a lost
    executor costs a second read instead of the work behind them."""
    path = new_checkpoint_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the driver collects garbage, which a calm driver seldom does."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def rows_among(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of a wide ``table`` whose ``key`` is in ``wanted``, which has each key once.

    Bitmaps of hashed keys, sent to all tasks, first drop most other rows where
    they are read, so that the exact join does not move the whole table."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITMAPS * BITMAP_BITS))
    number, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = wanted.groupBy(number.alias("_map")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = table.withColumn("_map", number).join(F.broadcast(maps), "_map").where(F.getbit(byte, (at % 8).cast("int")) == 1)
    # An inner join: Spark would move a semi-join before the one with the bitmaps.
    return near.join(wanted.select(key), key).select(*table.columns)
