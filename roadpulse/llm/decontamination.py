"""Find and remove the passages of test sets in training texts.

Words are runs of digits, letters and characters beyond ASCII, with A-Z as a-z.
Every ``N`` words in a row of a test item are one window; an item with fewer words
is a window as a whole.  The windows are hashed into a table of their own, which goes
to every task if it measures ``SENT_BYTES`` at most.  All windows of a text are looked
up there by hash, and those found are compared word by word, so texts never leave the
task that reads them.  Beyond that size, two hashes of every window of the texts are
joined with the table instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadpulse.llm.tables import stored

N = 10
SENT_BYTES = 32_000_000
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order; none if it is null."""
    pieces = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAK + "+")
    return F.filter(pieces, lambda w: w != "")


def test_windows(items: DataFrame, n: int = N) -> DataFrame:
    """``hash, words, items`` for every distinct window of ``items`` (``item_id,
    text``); items is the sorted list of the ids, as text, of those that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - n + 1))
    windows = words.select("item_id", "all", F.explode(starts).alias("at")).select("item_id", F.slice("all", F.col("at"), F.lit(n)).alias("words"))
    return windows.groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items")).select(F.xxhash64("words").alias("hash"), "words", "items")


def _covered(found: Column) -> Column:
    """Found windows ``start, end`` as sorted spans that do not touch."""
    spans = "array<struct<start:int,end:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))).cast(spans))

    return F.aggregate(F.array_sort(found), F.array().cast(spans), add)


def _window_hashes(words: Column, size: int) -> Column:
    """The hash of the ``size`` words from every word on."""
    return F.transform(words, lambda word, i: F.xxhash64(F.slice(words, i + 1, F.lit(size))))


def find_passages(rows: DataFrame, keys: list[str], items: DataFrame, n: int = N) -> DataFrame:
    """``keys, n_words, spans, items`` for every row of ``rows`` (``keys, text``).

    ``spans`` are the words that windows of ``items`` cover: the first word's place
    from 0 and the place behind the last.  ``items`` are the ids found, as sorted
    text.  The keys tell the rows apart.  A null text has no words; an item without
    an id still covers words; an item without words is never found."""
    windows = stored(test_windows(items, n), "test-windows")
    sizes = [size for size, in windows.select(F.size("words").alias("size")).distinct().orderBy("size").collect()]  # n at most
    texts = rows.select(*keys, words_of(F.col("text")).alias("all"))
    # One run over the text for each size; windows cut short by its end do no harm.
    hashes = F.concat(F.array().cast("array<bigint>"), *[_window_hashes(F.col("all"), size) for size in sizes])
    looked_up = texts.select(*keys, "all", F.size("all").alias("n_words"), F.posexplode_outer(hashes).alias("place", "own"))
    start = F.col("place") % F.col("n_words")
    if (windows.agg(F.sum(F.octet_length(F.to_json(F.struct("words", "items"))))).first()[0] or 0) <= SENT_BYTES:
        windows = F.broadcast(windows)
        same = F.slice("all", start + 1, F.size("words")) == F.col("words")
    else:
        size = F.element_at(F.array(*map(F.lit, sizes)), (F.col("place") / F.col("n_words")).cast("int") + 1)
        looked_up = looked_up.withColumn("proof", F.xxhash64(F.lit(1), F.slice("all", start + 1, size))).drop("all")
        same = F.col("proof") == F.xxhash64(F.lit(1), F.col("words"))
    found = looked_up.join(windows, (F.col("own") == F.col("hash")) & same, "left").where(F.col("hash").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
    span = F.when(F.col("hash").isNotNull(), F.struct(start.alias("start"), (start + F.size("words")).alias("end")))
    return found.select(*keys, "n_words", span.alias("span"), "items").groupBy(*keys).agg(
        F.first("n_words").cast("long").alias("n_words"), _covered(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def without_words(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what stands before each of them."""
    pieces = F.regexp_extract_all(text, F.lit(f"{BREAK}*{WORD}+"), F.lit(0))
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(pieces)))
    kept = F.zip_with(begins, ends, lambda begin, end: F.array_join(F.slice(pieces, begin + 1, end - begin), ""))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{BREAK}*\\z", 0))


def remove_passages(docs: DataFrame, items: DataFrame, n: int = N, whole: bool = False) -> DataFrame:
    """``docs`` without the passages of test items, or without the documents that
    hold one if ``whole``.  Columns stay as they are, apart from text."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-texts")
    found = find_passages(rows.select("row", F.col("doc.text").alias("text")), ["row"], items, n).where(F.size("spans") > 0)
    if whole:
        return rows.join(found, "row", "left_anti").select("doc.*")
    clean = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(without_words(F.col("doc.text"), F.col("spans")))
    return rows.join(found.select("row", "spans"), "row", "left").select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")


def check_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = find_passages(docs, ["row", "doc_id"], spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
