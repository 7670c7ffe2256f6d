"""Toxicity scores from a sparse linear model over hashed word patterns.

Features are the words of a text, neighbouring pairs and pairs that skip one
word, each hashed to a coordinate; a feature is there or not, however often.
FTRL-proximal learning gives every coordinate its own rate and leaves most
weights at exactly 0, so the model is small enough to send to every task.

Learning takes one row after another, so it uses at most ``TRAIN_ROWS``
labelled rows, drawn by a hash of the id; more add little to so sparse a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from roadpulse.llm.words import chunks, hash_words, mix

BITS = 20
TRAIN_ROWS = 8_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.01
BIAS = 1 << BITS
THRESHOLD = 0.3
# Words are runs of letters; every byte of a non-ASCII letter counts as one.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, coordinate)`` of all patterns of a chunk of texts, repeats included."""
    words, first = hash_words(data, offsets, NOT_LETTERS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, texts = [words], [owner]
    for skip, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        if len(words) > skip:
            same = owner[skip:] == owner[:-skip]
            found.append(mix(words[:-skip] * np.uint64(factor) + words[skip:])[same])
            texts.append(owner[skip:][same])
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def learn(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all coordinates and the bias, from rows of distinct coordinates."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= L1, 0.0, -(own - np.sign(own) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, y in zip(rows, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    return weights(slice(None))


def _learn_sample(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values(["order", "doc_id", "label"])
    rows: list[np.ndarray] = []
    for _, data, offsets in chunks(pa.array(sample["text"], pa.large_string())):
        text, at = features(data, offsets)
        order = np.argsort(text, kind="stable")
        parts = np.split(at[order], np.searchsorted(text[order], np.arange(1, len(offsets) - 1)))
        rows += [np.append(np.unique(part), BIAS) for part in parts]
    weights = learn(rows, sample["label"].to_numpy(float))
    used = np.flatnonzero(weights)
    return pd.DataFrame({"at": used, "weight": weights[used]})


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights of the model.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1).  Rows
    with a null id or label teach nothing.  Without any labelled row the model
    is empty and scores 0.5 throughout."""
    drawn = (labels.select("doc_id", "label").dropna().withColumn("order", F.xxhash64("doc_id"))
             .orderBy("order", "doc_id", "label").limit(TRAIN_ROWS))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = (texts.join(F.broadcast(drawn), "doc_id")  # TRAIN_ROWS rows of three numbers
             .groupBy(F.lit(0).alias("all")).applyInPandas(_learn_sample, "at long, weight double").toPandas())
    return model["at"].to_numpy(np.int64), model["weight"].to_numpy(float)


def scorer(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]) -> Callable[[str], Column]:
    """A column function from a text to its score: 0 to 1, higher where label 1
    is likelier.  A null or empty text has no features; its score is the model's
    bias."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BIAS + 1)
        weights[shared.value[0]] = shared.value[1]
        for column in texts:
            sums = np.full(len(column), weights[BIAS])
            for first, data, offsets in chunks(column):
                text, at = features(data, offsets)
                held = np.flatnonzero(weights[at])
                once = np.unique(text[held] * (BIAS + 1) + at[held])
                sums[first:first + len(offsets) - 1] += np.bincount(once // (BIAS + 1), weights[once % (BIAS + 1)], len(offsets) - 1)
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def held_out(doc_id: str) -> Column:
    """Rows that never teach the model: a quarter by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learned(spark: SparkSession, docs: DataFrame, base_dir: str) -> tuple[np.ndarray, np.ndarray]:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return train(docs, labels.where(~held_out("doc_id")))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; ``predicted`` is 1 from a score of 0.3 on."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    scored = docs.withColumn("score", scorer(spark, learned(spark, docs, base_dir))("text"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that score below the threshold; all of them if no label taught the model."""
    model = learned(spark, docs, base_dir)
    return docs.where(scorer(spark, model)("text") < THRESHOLD) if len(model[0]) else docs
