"""Join documents whose sets of word n-grams are nearly equal.

Two sets with a Jaccard similarity of at least ``PERCENT`` % have that share of
the larger one in common.  Three steps use that; none loses a pair.

1. *Meeting.*  Of each set's n-grams, ordered from rare to frequent, the first
   (100 - PERCENT) % and one more are keys, so two similar sets have at least one
   key in common.  Documents with a common key meet in the cell of the smallest of
   them.  Copies are one set.  Most keys in common are so by chance, in two sets;
   their outlines, counts in ``OUTLINE`` hash groups, part them at once.
2. *Searching.*  In a cell, each set is a point: its numbers of n-grams in
   ``DIMENSIONS`` hash groups.  The sum of the coordinates' minima bounds the
   overlap of two sets, also of one set with all points in a box, so an R-tree
   of the points gives the few candidates.
3. *Checking.*  Candidates that no links join yet are compared exactly.

Cells are cut into blocks of bounded size.  Sets tied to the cell's own set need
no comparison between blocks; the few others are taken to every block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.llm.components import components
from roadpulse.llm.tables import rows_among, stored
from roadpulse.llm.words import chunks, hash_words, mix

PERCENT = 85
N = 4
DIMENSIONS = 256
FANOUT = 16
SLOTS = 1 << 20
SLOT_SHIFT = np.uint64(44)
SLOT_PART = 1 << 14
BLOCK_SHINGLES = 1_000_000
TASK_SHINGLES = 4_000_000
BLOCK_SETS = 10_000
BUCKET_SHINGLES = 8_000_000
OUTLINE = 32
OUTLINED = 1 << 12  # n-grams; larger sets have no outline, as chance alone fills all groups alike
HELD_KEYS = 1_000_000
_WEIGHTS = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0x2545F4914F6CDD1D, 0xA0761D6478BD642F], dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams of words.  A
    text with fewer words has one, of all its words; one without words none."""
    words, first = hash_words(data, offsets)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams += words[k:k + len(grams)] * _WEIGHTS[k]
    grams = mix(grams)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= n:
            sets.append(np.unique(grams[start:end - n + 1]))
        else:
            sets.append(mix((words[start:end] * _WEIGHTS[:end - start]).sum(keepdims=True) + np.uint64(end - start)) if end > start else words[:0])
    return sets


def rarest(own: np.ndarray, seen_in: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams at which a set meets all similar ones.

    Similar sets have ``percent`` % of the larger one in common.  So in any order
    that holds for all sets, the first n-grams that exceed the rest by one hold a
    common one.  With rare n-grams first, a passage that many texts share brings
    only those together that hold little else."""
    needed = -(-len(own) * percent // 100)
    return own[np.argsort(seen_in[own >> SLOT_SHIFT], kind="stable")[:len(own) - needed + 1]]


class CountTree:
    """R-tree over points of counts; a box is known by its upper corner and its smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, least = self.levels[-1]
            cuts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """All points whose summed minima with ``point`` allow the similarity."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            overlap = np.minimum(corners[at], point).sum(axis=1)
            at = at[(100 + percent) * overlap >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def count_point(own: np.ndarray) -> np.ndarray:
    """A set's numbers of n-grams by hash group."""
    return np.bincount((own >> np.uint64(56)).astype(np.int64), minlength=DIMENSIONS).astype(np.int32)


def packed_point(own: np.ndarray) -> bytes:
    """``count_point`` in the fewest bytes a number that hold all of them."""
    point = count_point(own)
    return point.astype(np.min_scalar_type(point.max())).tobytes()


def unpacked_points(packed: pd.Series) -> np.ndarray:
    return np.array([np.frombuffer(p, f"u{len(p) // DIMENSIONS}") for p in packed], np.int32)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first of those that links join it to, directly or not."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([count_point(s) for s in sets])
    tree, group = CountTree(points, sizes), np.arange(len(sets))
    for k, own in enumerate(sets):
        near = tree.search(points[k], sizes[k], percent)
        while len(near := near[group[near] != group[k]]):
            other, near = near[0], near[1:]
            common = len(np.intersect1d(own, sets[other], assume_unique=True))
            if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                low, high = sorted((group[k], group[other]))
                group[group == high] = low
    return group


def _link_cells(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of all cell blocks in ``rows``: each set with the first it is tied to."""
    out = []
    for (cell, block), part in rows.groupby(["cell", "block"], sort=False):
        part = part.assign(own=part["set_id"] != cell).sort_values(["own", "set_id"])  # the cell's own set first
        ids = part["set_id"].to_numpy()
        group = link_sets([np.asarray(s).view(np.uint64) for s in part["shingles"]], percent)
        out.append(pd.DataFrame({"cell": cell, "block": block, "a": ids, "b": ids[group]}))
    return pd.concat(out)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(s) for s in sets], np.uint64)
    ends = np.cumsum(lengths).astype(np.int64)
    sums = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets) + np.uint64(5)), dtype=np.uint64))
    return np.where(lengths > 0, mix(sums[ends] - sums[ends - lengths.astype(np.int64)] + lengths), np.uint64(0))


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, point`` for every document, with -1 as ``part``.
    In the other parts' rows, point is a part of a task's slot counts: how many of
    its sets have an n-gram in each slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_in = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, n)
                for own in sets:
                    seen_in[own >> SLOT_SHIFT] += 1  # a slot counts once a set
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_ids(sets).view(np.int64)), pa.array([packed_point(s) for s in sets], pa.binary()), pa.array([-1] * len(sets), pa.int64())],
                    names=["doc_id", "n_shingles", "set_id", "point", "part"])
        for part, seen in enumerate(seen_in.reshape(-1, SLOT_PART)):
            if seen.any():
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64())] * 3 + [pa.array([seen.tobytes()], pa.binary()), pa.array([part], pa.int64())], names=["doc_id", "n_shingles", "set_id", "point", "part"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, point binary, part long")


def _slot_counts(described: DataFrame) -> np.ndarray:
    """In how many documents an n-gram of each slot stands: ``SLOTS`` numbers, whatever the input."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen_in in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(seen_in.as_buffer(), np.int64)
        for part, seen_in in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([seen_in.tobytes()], pa.binary())], names=["part", "seen_in"])

    schema = "part long, seen_in binary"
    counted = described.where("part >= 0").select("part", "point").mapInArrow(add_up, schema).repartition("part").mapInArrow(add_up, schema)
    total = np.zeros((SLOTS // SLOT_PART, SLOT_PART), np.float32)
    for part, seen_in in counted.collect():
        total[part] = np.frombuffer(seen_in, np.int64)
    return total.ravel()


def outline(own: np.ndarray) -> np.ndarray:
    """A set's numbers of n-grams in few hash groups; zeros if it is too large for them."""
    return np.bincount((own >> np.uint64(59)).astype(np.int64), minlength=OUTLINE).astype(np.uint8) * (len(own) < OUTLINED)


def may_be_similar(outlines: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the outlines (pair, 2, group) and sizes (pair, 2) of two sets allow the similarity."""
    overlap = outlines.min(axis=1).sum(axis=1, dtype=np.int64)
    return ((100 + percent) * overlap >= percent * sizes.sum(axis=1)) | (sizes.max(axis=1) >= OUTLINED)


def _meetings(docs: DataFrame, n: int, percent: int, seen_in: np.ndarray, buckets: int) -> DataFrame:
    """``cell, set_id``: each set with the smallest one that has a key in common.

    Keys outnumber documents by far, so they travel packed: one row for all keys
    of a bucket in a batch, 8 bytes each, of which two point into the row's lists
    of sets, their sizes and outlines.  Of copies in one task, one has keys.  The sets
    of a key are parted where the next size is too large for any similar pair across.

    Near-copies have many keys in common and meet once in every bucket, so buckets
    are as large as a task can hold."""
    shared = docs.sparkSession.sparkContext.broadcast(seen_in)
    columns = ["keys", "sets", "sizes", "outlines"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[np.ndarray] = []
        ids: list[int] = []
        lengths: list[int] = []
        outlines: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            owner = np.repeat(np.arange(len(keys), dtype=np.uint64), [len(k) for k in keys])
            found = np.concatenate(keys)
            place = (found % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            packed, place = (found[order] & np.uint64(0xFFFFFFFFFFFF0000)) | owner[order], place[order]
            facts = np.array(ids, np.uint64), np.array(lengths, np.int32), np.array(outlines)
            rows = []
            for part in np.split(packed, np.flatnonzero(place[1:] != place[:-1]) + 1):
                own, at = np.unique(part & np.uint64(0xFFFF), return_inverse=True)
                rows.append([(part & np.uint64(0xFFFFFFFFFFFF0000) | at.astype(np.uint64)).tobytes(), *[fact[own.astype(np.int64)].tobytes() for fact in facts]])
            keys.clear(), ids.clear(), lengths.clear(), outlines.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.unique(place)), *[pa.array(column, pa.binary()) for column in zip(*rows)]], names=["bucket", *columns])

        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                sets = shingle_sets(data, offsets, n)
                for own, i in zip(sets, _set_ids(sets).tolist()):
                    if len(own) and i not in seen:
                        seen.add(i), ids.append(i), lengths.append(len(own)), outlines.append(outline(own)), keys.append(rarest(own, shared.value, percent))
                        held += len(keys[-1])
                        if len(ids) == 1 << 16 or held > HELD_KEYS:
                            yield flush()
                            held = 0
        if ids:
            yield flush()

    def meet(rows: pa.Table) -> pa.Table:
        packed, ids, sizes, outlines = ([np.frombuffer(cell.as_buffer(), kind) for cell in rows.column(name)] for name, kind in zip(columns, (np.uint64, np.int64, np.int32, np.uint8)))
        before = np.cumsum([0, *map(len, ids[:-1])])
        own = np.concatenate([(k & np.uint64(0xFFFF)).astype(np.int64) + start for k, start in zip(packed, before)])
        ids, sizes, outlines = np.concatenate(ids), np.concatenate(sizes).astype(np.int64), np.concatenate(outlines).reshape(-1, OUTLINE)
        key = np.concatenate(packed) >> np.uint64(16)
        order = np.lexsort((sizes[own], key))
        key, own = key[order], own[order]
        size = sizes[own]
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (100 * size[:-1] < percent * size[1:])))
        count = np.diff(np.append(starts, len(key)))
        cell = np.repeat(np.minimum.reduceat(ids[own], starts), count)
        two = starts[count == 2]
        pairs, at = np.unique(np.stack([own[two], own[two + 1]]), axis=1, return_inverse=True)
        apart = two[~may_be_similar(outlines[pairs.T], sizes[pairs.T], percent)[at.ravel()]]
        kept = cell != ids[own]
        kept[apart] = kept[apart + 1] = False
        cell, own = cell[kept], ids[own][kept]
        met = np.unique(np.stack([np.append(cell, cell), np.append(own, cell)]), axis=1)  # the cell's own set too
        return pa.table({"cell": met[0], "set_id": met[1]})

    packed = docs.select("text").mapInArrow(pack, "bucket long, keys binary, sets binary, sizes binary, outlines binary")
    return packed.groupBy("bucket").applyInArrow(meet, "cell long, set_id long").distinct()


def _sets_of(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, shingles`` of all given documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, n)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _search_cells(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of whole cells that have a candidate in their cell.

    Candidates are mutual, so one search settles all sets that it finds, and a
    group of near-copies takes one search, not one for each member."""
    kept = []
    for _, part in rows.groupby("cell", sort=False):
        points = unpacked_points(part["point"])
        sizes = part["size"].to_numpy()
        tree = CountTree(points, sizes)
        paired = np.zeros(len(part), bool)
        for k in range(len(part)):
            if not paired[k]:
                near = tree.search(points[k], sizes[k], percent)
                paired[near] = len(near) > 1  # each finds itself
        kept.append(part[paired])
    return pd.concat(kept)[["cell", "set_id", "doc_id", "size"]]


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """``met`` without the sets that the R-tree of their cell's points rules out.

    Many sets meet by a passage that they share, so this saves most of the
    reading to come.  Cells too large for one task stay whole."""
    sizes = met.groupBy("cell").agg(F.count(F.lit(1)).alias("sets"))
    tasks = F.greatest(F.lit(1), F.ceil(sizes.agg(F.sum("sets").alias("n")).scalar() / BLOCK_SETS))
    sized = met.join(sizes, "cell")
    searched = (sized.where(F.col("sets") <= BLOCK_SETS).groupBy(F.pmod(F.xxhash64("cell"), tasks).alias("task"))
                .applyInPandas(lambda part: _search_cells(part, percent), "cell long, set_id long, doc_id long, size long"))
    found = searched.union(sized.where(F.col("sets") > BLOCK_SETS).select("cell", "set_id", "doc_id", "size"))
    return stored(found, "ngram-candidates")


def _links(docs: DataFrame, met: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` that tie together all similar sets of every cell in ``met``
    (``cell, set_id, doc_id, size``)."""
    blocks = met.groupBy("cell").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    tasks = F.greatest(F.lit(1), F.ceil(met.agg(F.sum("size").alias("n")).scalar() / TASK_SHINGLES))
    places = met.join(blocks, "cell").withColumn("block", F.when(F.col("set_id") != F.col("cell"), F.pmod(F.xxhash64("set_id"), "blocks")))
    # The cell's own set stands in every block.
    places = places.withColumn("block", F.explode(F.when(F.col("block").isNotNull(), F.array("block")).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def with_sets(places: DataFrame) -> DataFrame:
        # Written, so that Spark knows the size and sends few ids to the texts, not the texts to the ids.
        meant = rows_among(docs, stored(places.select("doc_id").distinct(), "ngram-meant"), "doc_id")
        return places.join(_sets_of(meant, n), "doc_id").select("cell", "blocks", "block", "set_id", "shingles")

    def linked(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.pmod(F.xxhash64("cell", "block"), tasks).alias("task"))
                .applyInPandas(lambda part: _link_cells(part, percent), "cell long, block long, a long, b long"))

    inside = stored(linked(with_sets(places)), "ngram-links")
    wide = stored(with_sets(places.where("blocks > 1")), "ngram-wide-cells")
    loose = wide.join(inside.where("b <> cell").select("cell", "block", F.col("a").alias("set_id")), ["cell", "block", "set_id"], "left_semi")
    guests = loose.withColumn("home", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> home").drop("home")
    visited = wide.join(guests.select("cell", "block").distinct(), ["cell", "block"], "left_semi")
    return inside.select("a", "b").union(linked(visited.unionByName(guests)).select("a", "b")).where("a <> b")


def join_similar(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``docs`` has unique ids in doc_id, and text.  The component is the smallest
    doc_id that links reach.  Null and empty texts, and those without words, have
    no n-grams and are linked with nothing.  Sets are told apart by 64-bit hashes.

    Large groups of near-copies meet in many cells.  So each set is first linked
    in one cell, and then only cells that still hold unconnected sets are searched."""
    described = stored(_describe(docs, n), "ngram-sets")
    facts = described.where("part < 0")
    buckets = 1 + (facts.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    cells = stored(_meetings(docs, n, percent, _slot_counts(described), buckets), "ngram-meetings")
    first = rows_among(facts, stored(cells.select("set_id").distinct(), "ngram-met"), "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("point").alias("point"))
    met = _candidates(stored(cells.join(first, "set_id"), "ngram-cells"), percent)

    own_cell = met.groupBy("set_id").agg(F.min("cell").alias("cell")).select("cell", "set_id")
    start = own_cell.union(own_cell.select("cell", F.col("cell").alias("set_id"))).distinct()
    links = stored(_links(docs, met.join(start, ["cell", "set_id"], "left_semi"), n, percent), "ngram-first-links")
    named = met.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    open_cells = named.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("cell")
    rest = stored(met.join(open_cells, "cell", "left_semi"), "ngram-open-cells")
    roots = components(links.union(_links(docs, rest, n, percent)))

    named = facts.join(roots, facts["set_id"] == roots["node"], "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def join_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % of their four-word sequences."""
    return join_similar(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The first row of every group of near-duplicates: five-word sequences, a
    similarity of 0.8 or more.

    Rows are told apart by a number written with them, so ids may be null or
    repeated.  Equal rows are near-duplicates too.  Texts without words all stay."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-texts")
    alike = join_similar(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), n=5, percent=80)
    dropped = stored(alike.where("doc_id <> component_id").select(F.col("doc_id").alias("row")), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
