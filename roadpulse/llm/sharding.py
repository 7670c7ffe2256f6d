"""Training shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The rank
divided by the source's size is a fraction from 0 to 1; sorted by it, the
sources interleave in proportion, so cutting that order into equal runs gives
every shard the mixture of the whole (each source's count differs from its
share by about one row a source).

Both ranks are counted in two steps: within narrow ranges of the sort value,
and over the ranges' row counts.  No source and no shard is ever sorted in one
task, however large."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

RANGE_ROWS = 20_000
FRACTION_BITS = 48


def _rank(df: DataFrame, groups: list[str], range_col: str, order: list[str], out: str) -> DataFrame:
    """Add the 0-based rank ``out`` over ``groups`` by (range, order), counting
    each range on its own and adding the rows of the ranges below it."""
    sizes = df.groupBy(*groups, range_col).agg(F.count(F.lit(1)).alias("_n"))
    below = Window.partitionBy(*groups).orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, range_col, F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"))
    own = Window.partitionBy(*groups, range_col).orderBy(*order)
    return (df.withColumn("_own", F.row_number().over(own) - 1)
            .join(starts, [*groups, range_col])
            .withColumn(out, F.col("_below") + F.col("_own"))
            .drop("_below", "_own"))


def interleave(rows: DataFrame, id_col: str, stratum: str, n_shards: int, seed: int = 7) -> DataFrame:
    """All rows with ``shard int`` (0 to ``n_shards`` - 1) and ``slot long``.

    ``id_col`` is the seed of a row's place in the shuffle; repeated and null
    ids are rows like all others.  A null stratum is a stratum of its own.
    Shard sizes differ by one row at most; slots run from 0 without gaps.
    Columns named shard or slot are replaced.  An empty table gives no rows."""
    carried = F.struct(*[rows[c] for c in rows.columns if c.lower() not in ("shard", "slot")])
    base = rows.select(
        carried.alias("_row"), rows[id_col].alias("_id"),
        F.coalesce(F.concat(F.lit("="), rows[stratum].cast("string")), F.lit("null")).alias("_stratum"),
        F.xxhash64(F.lit(seed), rows[id_col]).alias("_draw"))
    sizes = base.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    total = sizes.agg(F.sum("_size").alias("_total")).scalar()
    ranges = F.ceil(total / F.lit(RANGE_ROWS))
    base = base.withColumn("_range", F.pmod(F.shiftright("_draw", 16), ranges))
    ranked = _rank(base, ["_stratum"], "_range", ["_draw", "_id"], "_rank").join(sizes, "_stratum")
    at = F.floor((2 * F.col("_rank") + 1) * F.lit(float(1 << (FRACTION_BITS - 1))) / F.col("_size"))
    cut = ranked.withColumn("_at", at).withColumn(
        "_cut", F.floor(F.col("_at") * ranges / F.lit(float(1 << FRACTION_BITS))))
    placed = _rank(cut, [], "_cut", ["_at", "_stratum", "_id"], "_place").withColumn("_total", total)
    return (placed.withColumn("_shard", F.expr(f"_place * {n_shards} div _total"))
            # Shard s starts at the smallest place p with p * n_shards >= s * total.
            .withColumn("_slot", F.expr(f"_place - (_shard * _total + {n_shards - 1}) div {n_shards}"))
            .select("_row.*", F.col("_shard").cast("int").alias("shard"), F.col("_slot").cast("long").alias("slot")))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts and source mixture.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1); ``law`` names what
    is equal between the shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, "doc_id", "source", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
