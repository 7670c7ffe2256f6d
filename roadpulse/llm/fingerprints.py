"""Document fingerprints from prefix polynomial hashes.

The prefix sums of a text's polynomial, taken modulo a prime, give the hash of
any span with one subtraction and one product.  So two spans compare in
constant time, and the longest common extension of two places is found by
binary search.  A document's fingerprint is the set of its smallest span
hashes, all spans of ``SPAN`` code points being considered; the share that two
fingerprints have in common estimates the share of spans that the texts do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StringType

from roadpulse.llm.words import mix
from roadpulse.session import new_checkpoint_path

PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 788_177_351
SPAN = 6
KEPT = 48
BLOCK_DOCS = 1024
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_run(base: int, prime: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo the prime, ``n`` of them."""
    run = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(run) < n:
        run = np.concatenate([run, run * np.uint64(pow(base, len(run), prime)) % np.uint64(prime)])
    if len(run) <= 1 << 18:
        _powers[base, prime] = run
    return run[:n]


class PrefixHashes:
    """Span hashes of one text under each prime; positions are code points.

    Hashes are brought down to position 0, so spans of any two texts compare."""

    def __init__(self, text: str, primes: tuple[int, ...] = PRIMES):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self._sums = len(points), {}
        for prime in primes:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(points * _power_run(BASE, prime, self.size) % np.uint64(prime), out=sums[1:])
            self._sums[prime] = sums

    def hash(self, at: int, length: int, prime: int) -> int:
        span = int(self._sums[prime][at + length]) - int(self._sums[prime][at])
        return span * pow(BASE, -at, prime) % prime

    def all_spans(self, length: int, prime: int) -> np.ndarray:
        """The hash of every span of ``length``, from the first on."""
        sums = self._sums[prime]
        spans = (sums[length:] - sums[:self.size - length + 1]) % np.uint64(prime)
        return spans * _power_run(pow(BASE, -1, prime), prime, len(spans)) % np.uint64(prime)

    def equal(self, at: int, other: "PrefixHashes", other_at: int, length: int) -> bool:
        return all(self.hash(at, length, p) == other.hash(other_at, length, p) for p in PRIMES)

    def common_extension(self, at: int, other: "PrefixHashes", other_at: int) -> int:
        """How many code points from ``at`` on equal those of ``other`` from ``other_at`` on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(at, other, other_at, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The ``KEPT`` smallest different 32-bit values, in order."""
    if len(hashes) > 16 * KEPT:
        # Most texts repeat few spans: a small share of the values is enough.
        few = np.unique(hashes[hashes < np.uint64((1 << 32) * 4 * KEPT // len(hashes))])
        if len(few) >= KEPT:
            return few[:KEPT]
    return np.unique(hashes)[:KEPT]


def fingerprint(text: str) -> str:
    """The fingerprint as hexadecimal text, 8 digits a span; empty for an empty
    text.  A text shorter than a span is one span."""
    if not text:
        return ""
    table = PrefixHashes(text, PRIMES[:1])
    return _smallest(mix(table.all_spans(min(SPAN, table.size), PRIMES[0])) >> np.uint64(32)).astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of spans in common, 0 to 1; two empty texts are alike."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    both = np.union1d(a, b)[:KEPT]
    return float((np.isin(both, a) & np.isin(both, b)).mean())


@F.pandas_udf(StringType())
def fingerprint_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(lambda t: fingerprint(t or ""))


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness(a or "", b or "") for a, b in zip(one, other)], dtype="float64")


def in_blocks(docs: DataFrame, id_col: str) -> DataFrame:
    """All rows in blocks of neighbouring ids, about ``BLOCK_DOCS`` each where
    ids are spread evenly, and in each block (``_own`` false) a copy of the row
    with the next smaller id than the block's; below the smallest comes the
    largest.  Ids are unique and not null.

    Which rows are copied stands in a table of one row a block.  It is written,
    so that its true size decides how it is joined."""
    spark = docs.sparkSession
    width = docs.agg(((F.max(id_col) - F.min(id_col)) / F.ceil(F.count(F.lit(1)) / BLOCK_DOCS)).alias("_width")).scalar()
    block = F.floor(F.col(id_col) / F.greatest(F.lit(1.0), F.coalesce(width, F.lit(1.0))))
    tops = docs.groupBy(block.alias("_block")).agg(F.max(id_col).alias("_top"))
    order = Window.orderBy("_block")
    below = F.coalesce(F.lag("_top").over(order), F.max("_top").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    path = new_checkpoint_path(spark, "block-edges")
    tops.select("_block", below.alias("_below")).write.parquet(path)
    copies = docs.join(spark.read.parquet(path), F.col(id_col) == F.col("_below")).drop("_below")
    return docs.withColumn("_block", block).withColumn("_own", F.lit(True)).unionByName(copies.withColumn("_own", F.lit(False)))


def with_next(blocks: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """The rows of ``in_blocks`` without the copies, with ``next_<column>`` of
    the row with the next smaller id."""
    walk = Window.partitionBy("_block").orderBy(F.desc("_own"), F.desc(id_col))
    return (blocks.select("*", *[F.lead(c).over(walk).alias(f"next_{c}") for c in columns])
            .where("_own").drop("_own", "_block"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, whose last
    third is replaced by the start of the next document by descending id."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = in_blocks(docs, "doc_id").withColumn("fingerprint", fingerprint_of("text"))
    paired = with_next(marked, "doc_id", ["text", "fingerprint"])
    third = F.expr("cast(n_chars div 3 as int)")
    edited = (paired.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third)))
              .withColumn("edited_fingerprint", fingerprint_of("edited")))
    return edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                         likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness_of("fingerprint", "next_fingerprint").alias("near_next"))
