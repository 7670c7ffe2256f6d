"""Log-probabilities of texts under a hierarchical Pitman-Yor model.

Every context is a restaurant, every word a dish.  A context is the word before;
all contexts share one parent restaurant of words, whose parent is uniform.  A
customer of a context opens a table with a chance that grows with the parent's
probability of the word, and every table is a customer of the parent.

Seating is sampled by Gibbs sweeps: each sweep seats all customers of a word in a
context anew, given the tables of all others as the sweep before left them.  So
pairs of context and word are sampled side by side, and only the restaurants'
totals pass between them, by joins.  A lone customer always has one table, so only
repeated pairs are sampled.  The seatings of the last sweeps are averaged.

Counts are kept by context and word.  Pairs that only texts outside the training
set have are listed with a count of 0, so that every token finds its probability
by its pair.  Pairs that make up at least 1 / ``COMMON`` of all tokens number
``COMMON`` at most; their probabilities are sent to all tasks.  Tokens of the other
pairs are dealt out by pair to where their probabilities are, one slice of all pairs
after the other: only a slice's tokens and probabilities are on disk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadpulse.llm.tables import free_shuffles, stored
from roadpulse.llm.words import chunks, hash_words, mix

COMMON = 50_000
SWEEPS, AVERAGED = 3, 2
STRENGTH = 10.0
ONE_BY_ONE = 24
HELD_TOKENS = 2_000_000
TASK_TOKENS = 2_000_000
BLOCK_BITS = 12
SLICES, PART_SHIFT = 6, 20


def token_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, context, word)`` of all tokens in order: the words, then one end each.

    The end is word 0, and a text's first token has context 0."""
    words, first = hash_words(data, offsets)
    n = len(offsets) - 1
    # Each text takes one place more than it has words, for its end.
    place = np.arange(len(words)) + np.repeat(np.arange(n), np.diff(first))
    word, context = np.zeros(len(words) + n, np.uint64), np.zeros(len(words) + n + 1, np.uint64)
    word[place] = words
    context[place + 1] = words
    return np.repeat(np.arange(n), np.diff(first) + 1), context[:-1], word


def pair_code(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context << np.uint64(1)) ^ word


def count_pairs(texts: DataFrame, learnt: Column) -> DataFrame:
    """``context, word, n`` for every pair in ``texts``, with its count in those that are ``learnt``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            context, word, weight = map(np.concatenate, zip(*held))
            held.clear()
            _, at, pair = np.unique(pair_code(context, word), return_index=True, return_inverse=True)
            n = np.bincount(pair, weight, len(at)).astype(np.int64)
            order = np.argsort(context[at])  # equal contexts side by side take less room on disk
            at, n = at[order], n[order]
            return pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(word[at].view(np.int64)), pa.array(n)], names=["context", "word", "n"])

        for batch in batches:
            weights = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column(0)):
                text, context, word = token_pairs(data, offsets)
                held.append((context, word, weights[first + text]))
                if sum(len(h[0]) for h in held) > HELD_TOKENS:
                    yield flush()
        if held:
            yield flush()

    partial = texts.select("text", F.coalesce(learnt, F.lit(False)).cast("tinyint").alias("learnt")).mapInArrow(count, "context long, word long, n long")
    return partial.groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables that the customers of one dish in one restaurant take, for many at
    once.  ``pull`` is the weight of a new table.  The first customers are seated
    one by one, later ones in groups of an eighth of those seated; chance is a
    hash of ``seeds``, so a repeated task seats alike."""
    tables, left, at, step = np.ones(len(customers)), np.flatnonzero(customers > 1), 1, 0
    while len(left):
        group = np.minimum(1 if at < ONE_BY_ONE else at // 8, customers[left] - at)
        chance = pull[left] / (pull[left] + at - discount * tables[left])
        draw = (mix(seeds[left] + np.uint64(step * 0x9E3779B1)) >> np.uint64(11)) / float(1 << 53)
        tables[left] += np.minimum(np.floor(group * chance + draw), group)
        at += 1 if at < ONE_BY_ONE else at // 8
        step += 1
        left = left[customers[left] > at]
    return tables


def seat_pairs(pairs: DataFrame, contexts: DataFrame, words: DataFrame, discount: float, sweep: int) -> DataFrame:
    """Seat the customers of repeated pairs: ``tables`` of this sweep, and ``mean`` over the averaged ones."""
    share = 1 / AVERAGED if sweep >= SWEEPS - AVERAGED else 0.0

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            context, word, n, mean, tables, p = (b.column(k).to_numpy() for k in range(6))
            seeds = mix(pair_code(context.view(np.uint64), word.view(np.uint64))) + np.uint64(sweep)
            seated = seat(n, (STRENGTH + discount * tables) * p, discount, seeds)
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(mean + share * seated), pa.array(seated)], names=["context", "word", "n", "mean", "tables"])

    rows = (pairs.select("context", "word", "n", "mean")
            .join(contexts.select("context", F.col("tables").cast("double")).hint("shuffle_hash"), "context")
            .join(words.select("word", "p").hint("shuffle_hash"), "word"))
    return rows.select("context", "word", "n", "mean", "tables", "p").mapInArrow(step, "context long, word long, n long, mean double, tables double")


def with_tables(totals: DataFrame, key: str, seated: DataFrame, tables: str) -> DataFrame:
    """``totals`` with all tables by ``key``: one a pair, and those that repeated pairs have besides."""
    more = seated.groupBy(key).agg(F.sum(F.col(tables) - 1).alias("more"))
    return totals.join(more, key, "left").withColumn("tables", F.col("pairs") + F.coalesce("more", F.lit(0.0))).drop("more")


def seat_parent(words: DataFrame, pull: float, discount: float, sweep: int) -> DataFrame:
    """Seat the tables of all contexts as the parent's customers: ``own`` tables by word."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            word, arrived = b.column(0).to_numpy().view(np.uint64), b.column(4).to_numpy()
            own = np.minimum(seat(arrived.astype(np.int64), np.full(len(arrived), pull), discount, mix(word) + np.uint64(997 + sweep)), arrived)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own)], names=[*b.schema.names, "own"])

    return words.select("word", "total", "pairs", "mean_p", "tables").mapInArrow(step, "word long, total long, pairs long, mean_p double, tables double, own double")


def fit(pairs: DataFrame) -> tuple[DataFrame, int, int]:
    """Sample the seating and return the model, the number of training tokens and of their words.

    The model has ``code, n, total, score`` for each pair: its code and count, its
    word's count and the logarithm of the word's probability in the context."""
    seen = F.count_if(F.col("n") > 0).alias("pairs")
    contexts = stored(pairs.groupBy("context").agg(F.sum("n").alias("customers"), seen), "lm-contexts")
    words = stored(pairs.groupBy("word").agg(F.sum("n").alias("total"), seen), "lm-words")
    once, twice = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, vocabulary = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    discount = min(0.95, max(0.1, once / max(1.0, once + 2 * twice)))
    base, parent_tables = 1 / (vocabulary + 1), float(vocabulary)

    words = words.withColumn("mean_p", F.lit(0.0)).withColumn("p", F.col("total") / F.lit(float(max(1, tokens))))
    seated, tables = pairs.where("n > 1").withColumn("mean", F.lit(0.0)), contexts.withColumn("tables", F.col("pairs"))
    for sweep in range(SWEEPS):
        free_shuffles(pairs.sparkSession)
        seated = stored(seat_pairs(seated, tables, words, discount, sweep), "lm-seated")
        tables = with_tables(contexts, "context", seated, "tables")
        words = stored(seat_parent(with_tables(words, "word", seated, "tables"), (STRENGTH + discount * parent_tables) * base, discount, sweep), "lm-words")
        customers, parent_tables = words.agg(F.coalesce(F.sum("tables"), F.lit(0.0)), F.coalesce(F.sum("own"), F.lit(0.0))).first()
        spare = (STRENGTH + discount * parent_tables) / (STRENGTH + customers) * base
        words = words.withColumn("p", (F.col("tables") - discount * F.col("own")) / (STRENGTH + customers) + spare)
        if sweep >= SWEEPS - AVERAGED:
            words = words.withColumn("mean_p", F.col("mean_p") + F.col("p") / AVERAGED)

    room = STRENGTH + F.col("customers")
    shares = stored(with_tables(contexts, "context", seated, "mean").select("context", room.alias("room"), ((STRENGTH + discount * F.col("tables")) / room).alias("spare")), "lm-shares")
    settled = pairs.where("n < 2").withColumn("mean", F.col("n").cast("double")).unionByName(seated.drop("tables"))
    given = settled.join(shares.hint("shuffle_hash"), "context").select(
        F.shiftleft("context", 1).bitwiseXOR(F.col("word")).alias("code"), "word", "n", ((F.col("n") - discount * F.col("mean")) / F.col("room")).alias("own"), "spare")
    model = given.join(words.select("word", "total", "mean_p").hint("shuffle_hash"), "word").select(
        "code", "n", "total", F.log10(F.col("own") + F.col("spare") * F.col("mean_p")).alias("score"))
    return model, tokens, vocabulary


def sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by place; numpy counts in integers where there are none."""
    return np.bincount(at, values, n).astype(float)


class Lookup:
    """Word counts and log-probabilities of the pairs in a part of the model."""

    def __init__(self, part: pa.Table, everything: int):
        codes, total, score = (part.column(c).combine_chunks().to_numpy() for c in ("code", "total", "score"))
        order = np.argsort(codes.view(np.uint64))
        self.codes, self.total, self.scores = codes.view(np.uint64)[order], total[order], score[order]
        self.everything = everything

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def score(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, base scores and model scores of the pairs at these places."""
        return self.total[at], np.log10((self.total[at] + 1) / self.everything), self.scores[at]


def score_texts(docs: DataFrame, model: DataFrame, tokens: int, vocabulary: int) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of
    ``docs``, all of whose pairs the model must list.

    A null or empty text is its end alone.  Repeated ids are scored each.  ``docs`` is
    read once a slice and must give its rows in the same order, as a stored table does."""
    least, everything = max(1.0, tokens / COMMON), tokens + vocabulary + 1
    common = model.where(F.col("n") >= least).toArrow()  # COMMON pairs at most
    shared = docs.sparkSession.sparkContext.broadcast(Lookup(common, everything))
    sums_of, late_sums = ["n_tokens", "n_known", "base_score", "score"], ["rows", "known", "base", "scores"]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each text over its common pairs."""
        table = shared.value
        for batch in batches:
            for first, data, offsets in chunks(batch.column(2)):
                n = len(offsets) - 1
                text, context, word = token_pairs(data, offsets)
                at, here = table.find(pair_code(context, word))
                counts, base, score = table.score(at[here])
                own = text[here]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(np.bincount(text, minlength=n)),
                     pa.array(np.bincount(own[counts > 0], minlength=n)), pa.array(sums(own, base, n)), pa.array(sums(own, score, n))],
                    names=["row", "doc_id", *sums_of])

    parts = max(1, tokens // TASK_TOKENS // SLICES)

    def deal(number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Codes and rows of the slice's tokens whose pairs are not common, as lists for each part."""
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, held = shared.value, []

            def flush() -> pa.RecordBatch:
                rows, codes = map(np.concatenate, zip(*held))
                held.clear()
                part = (codes >> np.uint64(PART_SHIFT)) // np.uint64(SLICES) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                ends = pa.array(np.append(starts, len(order)).astype(np.int32))
                start = rows.min() if len(rows) else 0
                return pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(np.full(len(found), start)), pa.ListArray.from_arrays(ends, pa.array((rows[order] - start).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(codes[order].view(np.int64)))], names=["part", "start", "rows", "codes"])

            for batch in batches:
                numbers = batch.column(0).to_numpy()
                for first, data, offsets in chunks(batch.column(1)):
                    text, context, word = token_pairs(data, offsets)
                    codes = pair_code(context, word)
                    own = np.flatnonzero((codes >> np.uint64(PART_SHIFT)) % np.uint64(SLICES) == number)
                    own = own[~table.find(codes[own])[1]]
                    held.append((numbers[first + text[own]], codes[own]))
                    if sum(len(h[0]) for h in held) > HELD_TOKENS:
                        yield flush()
            if held:
                yield flush()
        return step

    def by_block(rows: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Sums by text, as one row of lists for each block of texts."""
        rows, at = np.unique(rows, return_inverse=True)
        n, blocks = len(rows), rows >> BLOCK_BITS
        cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if n else np.zeros(0, np.int64)
        ends = pa.array(np.append(cuts, n).astype(np.int32))
        lists = [rows, *[sums(at, v, n) for v in values]]
        return pa.Table.from_arrays([pa.array(blocks[cuts]), *[pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists]], names=["block", *late_sums])

    def finish(late: pa.Table, part: pa.Table) -> pa.Table:
        table, lists = Lookup(part, everything), late.column("rows").combine_chunks()
        rows = lists.flatten().to_numpy() + np.repeat(late.column("start").to_numpy(), lists.value_lengths().to_numpy())
        counts, base, score = table.score(table.find(late.column("codes").combine_chunks().flatten().to_numpy().view(np.uint64))[0])
        return by_block(rows, counts > 0, base, score)

    def merge(late: pa.Table) -> pa.Table:
        return by_block(*[late.column(c).combine_chunks().flatten().to_numpy() for c in late_sums])

    def add(own: pa.Table, late: pa.Table) -> pa.Table:
        order = np.argsort(rows := own.column("row").combine_chunks().to_numpy())
        lists = {c: late.column(c).combine_chunks().flatten().to_numpy() for c in late_sums}
        at = order[np.searchsorted(rows, lists["rows"], sorter=order)]
        sums = [own.column(c).combine_chunks().to_numpy() + np.bincount(at, lists[x], len(rows)) for c, x in (("n_known", "known"), ("base_score", "base"), ("score", "scores"))]
        return pa.Table.from_arrays([own.column("doc_id").combine_chunks(), own.column("n_tokens").combine_chunks(), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])], names=["doc_id", *sums_of])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    place = F.shiftrightunsigned("code", PART_SHIFT)
    late, lists = [], "block long, rows array<long>, known array<double>, base array<double>, scores array<double>"
    for number in range(SLICES):
        free_shuffles(docs.sparkSession)
        dealt = numbered.select("row", "text").mapInArrow(deal(number), "part long, start long, rows array<int>, codes array<long>")
        rare = model.where((F.col("n") < least) & (place % SLICES == number)).select("code", "total", "score", (F.floor(place / SLICES) % parts).alias("part"))
        late.append(stored(dealt.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(finish, lists)
                           .groupBy("block").applyInArrow(merge, lists), "lm-late"))
    free_shuffles(docs.sparkSession)
    own = numbered.mapInArrow(begin, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    return (own.withColumn("block", F.shiftright("row", BLOCK_BITS)).groupBy("block").cogroup(reduce(DataFrame.unionByName, late).groupBy("block"))
            .applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def held_out() -> Column:
    """Documents that the model does not learn from: a seventh by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and smoothed-count log-probabilities of all documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model, tokens, vocabulary = fit(stored(count_pairs(docs, ~held_out()).sortWithinPartitions("context"), "lm-pairs"))
    scored = score_texts(docs, model, tokens, vocabulary)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
