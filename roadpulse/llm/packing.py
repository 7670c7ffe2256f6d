"""Pack documents into training sequences of a fixed length.

Best fit under conflicts: a piece goes into the fullest open sequence that it
fits and that has neither its source nor its duplicate cluster yet, so no
sequence repeats a text or leans on one site.  Open sequences are kept in order
of the room they have left; the search starts at the first with enough room and
goes on to the next larger until one has no conflict.

Rows are dealt by a hash of their id into groups of about ``GROUP_ROWS``, packed
side by side.  Each group fills all its sequences but a few, so this costs little
room, and no source or cluster gathers in one task."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadpulse.llm import ngram_join
from roadpulse.llm.tables import stored

CAPACITY = 8192
GROUP_ROWS = 4096
PLACES = "doc_id long, piece int, start long, length long, sequence_id string, offset long"


def _bits(values: pd.Series) -> list[int]:
    """A bit of its own for every value; nulls conflict with nothing."""
    codes, _ = pd.factorize(values)
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of every piece, given in order; 0 is a piece without conflicts.

    ``sources`` and ``clusters`` are bitmaps with the piece's one bit."""
    room: list[tuple[int, int]] = []  # (room left, bin), sorted
    held: list[list[int]] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        for at in range(bisect_left(room, (length, -1)), len(room)):
            left, k = room[at]
            if not (held[k][0] & source or held[k][1] & cluster):
                del room[at]
                break
        else:
            left, k = capacity, len(held)
            held.append([0, 0])
        placed.append((k, capacity - left))
        held[k][0] |= source
        held[k][1] |= cluster
        if left > length:
            insort(room, (left - length, k))
    return placed


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Places of a group's documents; those longer than a sequence are cut."""
    rows = rows.sort_values(["doc_id", "cluster", "length"])
    counts = np.maximum(1, -(-rows["length"].to_numpy() // capacity))
    pieces = rows.loc[rows.index.repeat(counts)].reset_index(drop=True)
    pieces["piece"] = np.concatenate([np.arange(n) for n in counts])
    pieces["start"] = pieces["piece"] * capacity
    pieces["length"] = np.minimum(pieces["length"] - pieces["start"], capacity)
    pieces = pieces.sort_values("length", ascending=False, kind="stable")
    placed = best_fit(pieces["length"].tolist(), _bits(pieces["source"]), _bits(pieces["cluster"]), capacity)
    group = rows["group"].iloc[0]
    pieces["sequence_id"] = [f"{group}-{k}" for k, _ in placed]
    pieces["offset"] = [at for _, at in placed]
    return pieces[["doc_id", "piece", "start", "length", "sequence_id", "offset"]]


def pack(docs: DataFrame, length: Column, cluster: Column, capacity: int = CAPACITY) -> DataFrame:
    """Where every document goes: ``doc_id, piece, start, length, sequence_id, offset``.

    ``docs`` has doc_id and source; ``length`` is a document's size in the unit of
    ``capacity`` and ``cluster`` names its group of duplicates.  A document longer
    than a sequence is cut into pieces that fill one each, and a rest.  Empty
    documents take a place of length 0; null sources and clusters conflict with
    nothing; repeated rows are packed each."""
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), length.cast("long").alias("length"), cluster.cast("string").alias("cluster"))
    groups = F.ceil(docs.agg(F.count(F.lit(1)).alias("n")).scalar() / F.lit(GROUP_ROWS))
    return (rows.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.greatest(F.lit(1), groups)))
            .groupBy("group").applyInPandas(lambda part: _pack_group(part, capacity), PLACES))


def content_cluster() -> Column:
    """Texts that are equal but for case and white space share a cluster."""
    return F.xxhash64(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"\s+", " "))


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, text`` with a number of its own for every row, written once so that it stays."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), "numbered-texts")


def with_clusters(rows: DataFrame) -> DataFrame:
    """``doc_id, source, length, cluster`` of every row, near-duplicates sharing a
    cluster: five-word sequences, a similarity of 0.8 or more, A-Z as a-z.  Of the
    texts without words, the empty ones share one, and so do the blank ones.

    ``row`` tells the rows apart and must be the same whenever they are read."""
    alike = ngram_join.join_similar(rows.select(F.col("row").alias("doc_id"), "text"), n=5, percent=80)
    groups = alike.where("n_shingles > 0").select(F.col("doc_id").alias("row"), F.concat(F.lit("near-"), "component_id").alias("near"))
    length = F.length(F.coalesce("text", F.lit("")))
    own = rows.select("row", "doc_id", "source", length.alias("length"), F.when(length > 0, "blank").otherwise("empty").alias("same"))
    return own.join(groups, "row", "left").select("doc_id", "source", "length", F.coalesce("near", "same").alias("cluster"))


def sequences(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The packed texts: ``sequence_id, text, doc_ids, n_chars``.

    ``row`` tells the rows of ``docs`` apart and joins them to their ``places``."""
    parts = docs.select("row", "doc_id", F.coalesce("text", F.lit("")).alias("text")).join(places, "row").select(
        "sequence_id", F.struct("offset", "length", "doc_id", F.substring("text", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("text")).alias("part"))
    whole = parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    text = F.array_join(F.col("parts.text"), "")
    return whole.select("sequence_id", text.alias("text"), F.col("parts.doc_id").alias("doc_ids"), F.length(text).cast("long").alias("n_chars"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents in sequences of 8,192 characters."""
    # A row's place in its file names it, so the texts need not be written again with a number.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    docs = with_clusters(spark.read.parquet(f"{base_dir}/documents.parquet").select(place.alias("row"), "doc_id", "source", "text"))
    return pack(docs, F.col("length"), F.col("cluster"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """The documents as packed sequences of 8,192 characters.

    Ids may be null or repeated: each row is packed once, by a key written with it."""
    rows = numbered(docs)
    places = pack(rows.withColumn("doc_id", F.col("row")), F.length(F.coalesce("text", F.lit(""))), content_cluster())
    return sequences(rows, places.withColumnRenamed("doc_id", "row"))
