"""Mine hard negatives: vectors of other labels that score nearly as high as a true match.

All anchors meet all rows in tiles.  A tile's scores are one product of integer
matrices by Strassen's recursion: seven products of quarters in place of eight, with
odd sides filled up by zeros and whole-number additions, so every score is exact.
Small heaps keep the best of a tile; heaps of more tiles merge into one.

A first run finds each anchor's positives and multiplies rows of equal labels only.
The second finds the negatives, whose scores lie in a window below each positive's."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadpulse.llm.topk import usable

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90  # % of the positive's score
ANCHOR_BLOCK, ROW_BLOCK = 4096, 8192
STRIP = 512
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers; a sum beyond 64 bits wraps around."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        return multiply(np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2))))[:rows, :columns]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6, p7 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Best:
    """The ``size`` highest scores with their ids; of equal scores the smaller ids."""

    def __init__(self, size: int):
        self.size, self.heap = size, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows that are sorted from the best on."""
        for entry in zip(scores[:self.size].tolist(), (-ids[:self.size]).tolist()):
            if len(self.heap) < self.size:
                heapq.heappush(self.heap, entry)
            elif entry <= heapq.heappushpop(self.heap, entry):
                break  # so are all behind it

    def rows(self) -> Iterator[tuple[int, int]]:
        return ((-i, score) for score, i in self.heap)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class Tile:
    """The anchors and rows of one block each, rows in order of their ids."""

    def __init__(self, both: pa.Table):
        vectors = both.column("v").combine_chunks()
        matrix = _matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max(initial=0)))
        ids, labels, anchor = (both.column(c).to_numpy() for c in ("id", "label", "anchor"))
        self.ids, self.labels, self.anchors = ids[anchor], labels[anchor], matrix[anchor]
        order = np.flatnonzero(~anchor)
        order = order[np.argsort(ids[order], kind="stable")]
        self.row_ids, self.row_labels, self.rows = ids[order], labels[order], matrix[order]

    def ranked(self, anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor, scores, rows)`` with the rows from the best on, by strips of both."""
        for r in range(0, len(rows), STRIP * 4):
            part = rows[r:r + STRIP * 4]
            for a in range(0, len(anchors), STRIP):
                scores = multiply(self.anchors[anchors[a:a + STRIP]], self.rows[part].T)
                order = np.argsort(-scores, axis=1, kind="stable")
                for k, own, at in zip(anchors[a:a + STRIP], scores, order):
                    yield k, own[at], part[at]


def _positives(both: pa.Table, size: int) -> pa.Table:
    tile = Tile(both)
    best = [Best(size) for _ in tile.ids]
    for label in np.unique(tile.labels):
        for k, scores, rows in tile.ranked(np.flatnonzero(tile.labels == label), np.flatnonzero(tile.row_labels == label)):
            others = tile.row_ids[rows] != tile.ids[k]
            best[k].add(scores[others], tile.row_ids[rows][others])
    out = [(int(i), row, score) for i, heap in zip(tile.ids, best) for row, score in heap.rows()]
    return pa.table({name: pa.array([row[k] for row in out], pa.int64()) for k, name in enumerate(["anchor_id", "positive_id", "positive_score"])})


def _negatives(both: pa.Table, size: int, low: int, high: int) -> pa.Table:
    positives = [p for p in both.column("positives").to_pylist() if p is not None]
    tile = Tile(both)
    best = [[Best(size) for _ in own] for own in positives]
    for k, scores, rows in tile.ranked(np.arange(len(tile.ids)), np.arange(len(tile.row_ids))):
        other = tile.row_labels[rows] != tile.labels[k]
        scores, ids = scores[other], tile.row_ids[rows[other]]
        for heap, positive in zip(best[k], positives[k]):
            # Scores fall, so those in the window are one run.
            first = np.searchsorted(-100 * scores, -high * positive["score"], side="left")
            last = np.searchsorted(-100 * scores, -low * positive["score"], side="right")
            heap.add(scores[first:last], ids[first:last])
    out = [(int(i), p["id"], p["rank"], row, p["score"], score) for i, own, heaps in zip(tile.ids, positives, best) for p, heap in zip(own, heaps) for row, score in heap.rows()]
    names = ["anchor_id", "positive_id", "place", "negative_id", "positive_score", "negative_score"]
    return pa.table({name: pa.array([row[k] for row in out], pa.int64()) for k, name in enumerate(names)})


def _tiles(anchors: DataFrame, rows: DataFrame):
    """Every block of anchors with every block of rows, as groups."""
    def blocks(df: DataFrame, size: int) -> Column:
        return F.greatest(F.lit(1), F.ceil(df.agg(F.count(F.lit(1)).alias("n")).scalar() / F.lit(size))).cast("int")

    a_blocks, r_blocks = blocks(anchors, ANCHOR_BLOCK), blocks(rows, ROW_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = anchors.withColumns({"anchor": F.lit(True), "a": dealt(a_blocks)}).withColumn("r", every(r_blocks))
    right = rows.withColumns({"anchor": F.lit(False), "r": dealt(r_blocks)}).withColumn("a", every(a_blocks))
    return left.unionByName(right, allowMissingColumns=True).groupBy("a", "r")


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``id long, label int, v array<long>`` without nulls.  An
    anchor's positives are its best ``positives`` rows of the same label, other than
    those with its own id.  For each, the best ``negatives`` rows of other labels are
    returned that have ``low`` to ``high`` % of its score.  Of equal scores the
    smaller id comes first.  Repeated rows are each an answer; anchors with one id
    count once, with the smallest label and vector.  A positive with a score below 0
    has no negatives."""
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "v")).alias("own")).select("id", "own.*")
    best = _tiles(anchors, rows).applyInArrow(lambda both: _positives(both, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    own = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("rank").cast("long").alias("rank"), F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    met = _tiles(anchors.join(own, "id"), rows).applyInArrow(
        lambda both: _negatives(both, negatives, low, high),
        "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row moves on to the next of the ten labels first."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(usable(F.col("embedding")) & F.col("label").isNotNull())
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("v"))
    return mine(vectors, vectors.where("id % 100 = 0"))
