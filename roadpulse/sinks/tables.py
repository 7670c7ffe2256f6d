"""Table sinks: Parquet writes, idempotent merges and keyed upserts.

Without a transactional table format, re-runs are made safe by keys:

* :func:`merge_new_rows` appends only rows whose key is not in the table
  yet, so merging the same input twice changes nothing (landed events keyed
  by topic position, quarantined messages).
* :func:`upsert_by_key` keeps a table of one row per key, the latest by a
  sequence, in hash buckets.  A batch writes the buckets that it touches into a
  fresh version folder and leaves older versions untouched; readers take each
  bucket from the highest version that has it.

Both read the existing table with the same schema and let Spark plan the
anti-join or the union: nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadpulse.session import ensure_checkpoint_dir

VERSION_PREFIX, BUCKET_PREFIX = "version=", "bucket="
FULL_EVERY = 64


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_existing(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_new_rows(spark: SparkSession, batch: DataFrame, path: str,
                   keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``batch`` whose ``keys`` are not in the table yet.

    Returns the rows that were appended (computed before the write)."""
    keys = list(keys)
    incoming = batch.dropDuplicates(keys)
    if not _exists(spark, path):
        # No table yet: nothing to compare with, and the write cannot change
        # a table that the same plan reads, so the rows are written directly.
        write_table(incoming, path, "append")
        return spark.read.parquet(path)
    existing = read_existing(spark, path, batch.schema).select(*keys)
    fresh = incoming.join(existing, keys, "left_anti")
    # Materialise the difference in the shared checkpoint folder before
    # appending, since the append changes the table the anti-join reads.
    ensure_checkpoint_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    write_table(fresh, path, "append")
    return fresh


def _versions(spark: SparkSession, path: str, complete_only: bool = True) -> list[int]:
    """Snapshot numbers below ``path``; by default only snapshots whose write
    finished (Spark's ``_SUCCESS`` marker), so a failed write is never read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where the newest rows of each bucket are.  Looks back to the last full version."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found: dict[int, str] = {}
    for version in reversed(_versions(spark, path)):
        p = jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION_PREFIX}{version}")
        for status in p.getFileSystem(conf).listStatus(p):
            name = status.getPath().getName()
            if name.startswith(BUCKET_PREFIX):
                found.setdefault(int(name[len(BUCKET_PREFIX):]), status.getPath().toString())
        if version % FULL_EVERY == 0:
            break
    return found


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a keyed table, or None before its first row."""
    folders = _folders(spark, path)
    return spark.read.parquet(*folders.values()) if folders else None


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str,
                  seq: str | Sequence[str], buckets: int = 64) -> int | None:
    """Merge ``batch`` into the keyed table at ``path``: per key the row with
    the largest ``seq`` wins, nulls included.

    Keys are dealt into ``buckets``, a number that stays the same for a table's life.  A
    version holds the buckets that its batch touches, read and written anew, and each
    ``FULL_EVERY``-th version holds all, so readers look at few folders and older ones may
    expire.  Returns the version's number, or None where there was nothing to merge."""
    order = [seq] if isinstance(seq, str) else list(seq)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # Numbered past any version, finished or not.
    versions = _versions(spark, path, complete_only=False)
    number = versions[-1] + 1 if versions else 0
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}  # ``buckets`` at most
    if not touched:
        return None
    folders = [f for b, f in _folders(spark, path).items() if b in touched or number % FULL_EVERY == 0]
    rows = spark.read.parquet(*folders).unionByName(batch) if folders else batch
    latest = (rows.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", key)
              .agg(F.max_by(F.struct(*[c for c in batch.columns if c != key]), F.struct(*order)).alias("_r"))
              .select("bucket", key, "_r.*"))
    write_table(latest, f"{path}/{VERSION_PREFIX}{number}", "errorifexists", ["bucket"])
    return number
