"""Exact search for the largest inner products, with a pivot table.

Vectors are integers.  For query q and candidate x,
``2 q.x = |q|**2 + |x|**2 - |q - x|**2``, and for every pivot p the distance
``|q - x|`` is at least ``| |q - p| - |x - p| |``.  The distances of all
candidates to many pivots are computed once; the largest such bound over the
pivots caps each candidate's score.  A query evaluates candidates from the
highest cap down and stops when the next cap is below its tenth best score, so
the result is exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SCALE = 1024
PIVOTS = 32
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512
STEP = 64


def usable(vector: Column) -> Column:
    """Not null, and every component is a finite number."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def _matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point where it is exact too."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[-1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class PivotTable:
    """Candidates of one block with their distances to pivots drawn from them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.pivots = vectors[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)].astype(np.float64)
        self.far = self._distances(vectors)

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(np.float64)
        square = (v ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * (v @ self.pivots.T)
        return np.sqrt(np.maximum(square, 0))

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` of other ids; of equal scores the smaller id."""
        gap = np.abs(self.far - self._distances(query[None])[0]).max(axis=1)
        norm = float((query.astype(np.float64) ** 2).sum())
        cap = (norm + self.norms - gap ** 2) / 2
        cap += 1 + 1e-9 * (norm + self.norms)  # rounding
        order = np.argsort(-cap, kind="stable")
        scores, ids, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for at in range(0, len(order), STEP):
            if worst is not None and cap[order[at]] < worst:
                break
            part = order[at:at + STEP]
            scores = np.concatenate([scores, _products(self.vectors[part], query)])
            ids = np.concatenate([ids, self.ids[part]])
            keep = np.flatnonzero(ids != query_id)
            keep = keep[np.lexsort((ids[keep], -scores[keep]))][:k]
            scores, ids = scores[keep], ids[keep]
            worst = scores[-1] if len(scores) == k else None
        return list(zip(scores.tolist(), ids.tolist()))


def _search_block(both: pd.DataFrame, k: int) -> pd.DataFrame:
    width = max(map(len, both["v"]), default=0)
    queries, rows = both[both["query"]], both[~both["query"]]
    out: list[tuple[int, int, int]] = []
    if len(rows):
        table = PivotTable(rows["id"].to_numpy(np.int64), _matrix(list(rows["v"]), width))
        for query_id, vector in zip(queries["id"], _matrix(list(queries["v"]), width)):
            out += [(query_id, i, s) for s, i in table.search(query_id, vector, k)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id long, v array<long>``.  A vector is no answer to
    its own id; shorter vectors count as filled up with 0.  Ids repeated among
    the vectors are each an answer.  Ties go to the smaller vec_id.

    Queries and candidates are dealt into blocks of bounded size, and every
    pair of blocks is one group; only its ``k`` best a query leave it."""
    def blocks(df: DataFrame, rows: int) -> Column:
        return F.greatest(F.lit(1), F.ceil(df.agg(F.count(F.lit(1)).alias("n")).scalar() / F.lit(rows))).cast("int")

    q_blocks, c_blocks = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = queries.select(F.col("vec_id").alias("id"), "v", F.lit(True).alias("query"), dealt(q_blocks).alias("qb"), every(c_blocks).alias("cb"))
    right = vectors.select(F.col("vec_id").alias("id"), "v", F.lit(False).alias("query"), every(q_blocks).alias("qb"), dealt(c_blocks).alias("cb"))
    best = left.unionByName(right).groupBy("qb", "cb").applyInPandas(lambda both: _search_block(both, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.select("vec_id", scaled.alias("v"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
