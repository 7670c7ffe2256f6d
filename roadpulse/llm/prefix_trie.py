"""The trie of conversation beginnings, and how many tokens shared prefixes save.

A turn's id is the digest of its role and text, ``WIDTH`` bytes wide, so a
conversation is a string of bytes.  An adaptive radix tree holds these strings: a
node's layout grows with its children, and bytes without a branch are one path.  Only
byte depths at which a turn ends are nodes of the trie.

Equal conversations are first counted as one string.  The strings are cut into ranges
in byte order, one tree for each, so a beginning that very many conversations share
is spread over many tasks.  Beginnings that reach over the end of a range are
``open``: each tree gives its part of them, and the parts are added up after.  They
are few: the beginnings of the strings at which the ranges are cut."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from roadpulse.llm.tables import stored

WIDTH = 16
TASK_TURNS = 200_000
SAMPLED = 20  # strings sampled for every range
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256().hexdigest()
FOLDED = "key binary, words array<int>, conv_id long, n_convs long, ends_sha256 string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, words long, open binary, open_parent binary")


class Node:
    """A node of the radix tree: the bytes that lead to it, the string that ends in it, its children.

    Up to 16 children stand beside their bytes, up to 48 are found through an index
    of all bytes, and more have a place for every byte."""

    __slots__ = ("path", "row", "keys", "children")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row, self.keys, self.children = path, row, bytearray(), []

    def find(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys[byte] if len(self.keys) == 256 else self.keys.find(byte)
        return self.children[at] if 0 <= at < len(self.children) else None

    def put(self, byte: int, child: Node) -> None:
        if self.keys is None:
            self.children[byte] = child
            return
        wide = len(self.keys) == 256
        at = self.keys[byte] if wide else self.keys.find(byte)
        if 0 <= at < len(self.children):
            self.children[at] = child
            return
        self.children.append(child)
        if not wide and len(self.children) <= 16:
            self.keys.append(byte)
        elif not wide:
            index = bytearray(b"\xff" * 256)
            for place, key in enumerate([*self.keys, byte]):
                index[key] = place
            self.keys = index
        elif len(self.children) <= 48:
            self.keys[byte] = len(self.children) - 1
        else:
            self.keys[byte] = len(self.children) - 1
            self.children = [self.children[at] if at < 255 else None for at in self.keys]
            self.keys = None


def insert(root: Node, key: bytes, row: int) -> None:
    """Add a string; ``row`` tells it apart."""
    node, at = root, 0
    while at < len(key):
        child = node.find(key[at])
        if child is None:
            node.put(key[at], Node(key[at:], row))
            return
        if not key.startswith(child.path, at):
            rest = key[at:at + len(child.path)]
            same = next((k for k, byte in enumerate(rest) if byte != child.path[k]), len(rest))
            fork = Node(child.path[:same])
            child.path = child.path[same:]
            fork.put(child.path[0], child)
            node.put(key[at], fork)
            child = fork
        node, at = child, at + len(child.path)
    node.row = row


class Below:
    """What has been found below a point of the tree: members, and the trie's nodes that await their parent."""

    __slots__ = ("row", "least", "members", "tops", "leaves", "saved")

    def __init__(self):
        self.row, self.least, self.members, self.tops, self.leaves, self.saved = -1, None, 0, [], 0, 0

    def add(self, row: int, least: int, members: int) -> None:
        self.row, self.members = row, self.members + members
        self.least = least if self.least is None else min(self.least, least)

    def join(self, other: Below) -> None:
        self.add(other.row, other.least, other.members)
        self.tops += other.tops
        self.leaves += other.leaves
        self.saved += other.saved


def trie_nodes(rows: list[tuple], opened: set[bytes]) -> list[list]:
    """The trie's nodes over distinct strings ``key, words, conv_id, n_convs,
    ends_sha256``, as lists in the order of ``NODES``.

    Of a node in ``opened``, only what its closed descendants add is counted."""
    root = Node(b"")
    for k, row in enumerate(rows):
        insert(root, row[0], k)
    out: list[list] = []

    def leave(node: Node, end: int, below: Below) -> None:
        """Count a node's own string, then give out the trie's nodes on the path to it."""
        if node.row is not None:
            below.add(node.row, rows[node.row][2], rows[node.row][3])
        first = end - len(node.path)
        for depth in range(end // WIDTH, -1 if node is root else first // WIDTH, -1):
            key, words = rows[below.row][:2]
            prefix, size = key[:depth * WIDTH], words[depth - 1] if depth else 0
            ends = rows[node.row][4] if node.row is not None and depth * WIDTH == end else NOBODY
            is_open = prefix in opened
            for top in below.tops:
                out[top][2] = below.least
                out[top][10] = prefix if is_open else None
            children = len(below.tops)
            if not is_open:
                below.leaves = below.leaves or 1
                below.saved += (below.members - 1) * size
            out.append([below.least, depth, None, below.members, children, below.leaves, below.saved, ends, size, prefix if is_open else None, None])
            below.tops = [] if is_open else [len(out) - 1]
            if is_open:
                below.leaves = below.saved = 0

    # From the leaves up, without recursion: paths can be long.
    stack = [(root, 0, Below(), None, False)]
    while stack:
        node, end, below, above, visited = stack.pop()
        if not visited:
            stack.append((node, end, below, above, True))
            stack += [(child, end + len(child.path), Below(), below, False) for child in node.children if child is not None]
            continue
        leave(node, end, below)
        if above is not None:
            above.join(below)
    return out


def beginnings(cut: bytes) -> set[bytes]:
    """The turn by turn beginnings of a string, without itself."""
    return {cut[:k] for k in range(0, len(cut), WIDTH)}


def _range_nodes(part: pa.Table, cuts: list[bytes]) -> pa.Table:
    task = part.column("task")[0].as_py()
    rows = list(zip(*(part.column(c).to_pylist() for c in ("key", "words", "conv_id", "n_convs", "ends_sha256"))))
    nodes = trie_nodes(rows, set().union(*map(beginnings, cuts[max(0, task - 1):task + 1])))
    names = [column.split()[0] for column in NODES.split(", ")]
    types = [pa.string() if " string" in c else pa.binary() if " binary" in c else pa.int64() for c in NODES.split(", ")]
    return pa.table([pa.array([row[k] for row in nodes], t) for k, t in enumerate(types)], names=names)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal strings as one row.  They come in a row, with ids ascending, and are never held together."""
    names = [column.split()[0] for column in FOLDED.split(", ")]
    types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    current: list | None = None

    def closed(rows: list[list]) -> pa.RecordBatch:
        done = [[*row[:4], row[4].hexdigest()] for row in rows]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], t) for k, t in enumerate(types)], names=names)

    for batch in batches:
        keys, ids, done = batch.column(0), batch.column(2).to_numpy(), []
        if not len(ids):
            continue
        new = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
        for start, end in zip(new, np.append(new[1:], len(ids))):
            key, own = keys[start].as_py(), ",".join(map(str, ids[start:end].tolist()))
            if current is None or current[0] != key:
                if current is not None:
                    done.append(current)
                current = [key, batch.column(1)[start].as_py(), int(ids[start]), 0, hashlib.sha256()]
            else:
                own = "," + own
            current[3] += int(end - start)
            current[4].update(own.encode())
        if done:
            yield closed(done)
    if current is not None:
        yield closed([current])


def _cuts(strings: DataFrame) -> list[bytes]:
    """Strings at which ranges of about ``TASK_TURNS`` turns begin, as short as they can be.

    They come from a sample of ``SAMPLED`` strings a range, taken by hash."""
    count, turns = strings.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    ranges = 1 + turns // TASK_TURNS
    every = max(1, count // (ranges * SAMPLED))
    sample = sorted(bytes(key) for key, in strings.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").collect()) if ranges > 1 else []
    cuts = []
    for k in range(1, ranges):
        at = k * len(sample) // ranges
        if 0 < at < len(sample):
            low, high = sample[at - 1], sample[at]
            cuts.append(next(high[:d] for d in range(WIDTH, len(high) + WIDTH, WIDTH) if high[:d] > low))
    return sorted(set(cuts))


def build_trie(conversations: DataFrame) -> DataFrame:
    """The trie's nodes over ``conv_id long, turns array<struct<role, text>>``, of
    which each id stands once and no text or role is null.

    For each node ``conv_id`` (the smallest of its members), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    below it or itself), ``saved_tokens`` (words that need no second pass when all
    members share their beginnings) and ``ends_sha256`` (a digest of the ids that end
    there).  Conversations without turns are members of the root alone.  Without
    conversations there is no node."""
    name = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]).cast("binary"))
    strings = conversations.select(F.unhex(F.array_join(F.transform("turns", name), "")).alias("key"),
                                   F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD))).alias("words"), "conv_id")
    strings = stored(strings.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_fold, FOLDED), "trie-strings")
    cuts = _cuts(strings)

    @F.arrow_udf(IntegerType())
    def task(keys: pa.Array) -> pa.Array:
        order = np.array([*cuts, None], object)[:-1]
        return pa.array(np.searchsorted(order, np.array([*keys.to_pylist(), None], object)[:-1], side="right").astype(np.int32))

    nodes = stored(strings.withColumn("task", task("key")).groupBy("task").applyInArrow(lambda part: _range_nodes(part, cuts), NODES), "trie-nodes")
    opened = _merge_open(nodes.where(F.col("open").isNotNull()))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where(F.col("open").isNull())
    parents = opened.select(F.col("open").alias("open_parent"), F.col("conv_id").alias("_parent"))
    closed = inner.join(parents, "open_parent", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    above = opened.join(parents, F.substring("open", F.lit(1), F.length("open") - WIDTH) == F.col("open_parent"), "left")
    above = above.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("_parent")))
    return closed.select(*names).union(above.select(*names))


def _merge_open(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts that the ranges give of them."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256")
    whole = parts.groupBy("open", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("words").alias("words"), ends)
    children = whole.where("depth > 0").groupBy(F.substring("open", F.lit(1), F.length("open") - WIDTH).alias("open")).agg(F.count(F.lit(1)).alias("more"))
    whole = whole.join(children, "open", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Every node adds its own numbers to those above it.
    leaves = F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")
    lines = whole.select(leaves.alias("n_leaves"), saved.alias("saved_tokens"), "open", F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("up"))
    totals = lines.groupBy(F.substring("open", F.lit(1), F.col("up") * WIDTH).alias("open")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return whole.drop("n_leaves", "saved_tokens").join(totals, "open")


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``.

    Turns are in order of turn, null first, then of role and text; a null role or
    text is empty.  Rows without a conv_id belong to no conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(turn))
    return turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.transform(sorted_turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def with_shared_openings(conversations: DataFrame) -> DataFrame:
    """Each conversation with 0 to 3 first turns (by checksum of its id) taken from
    the first of its twenty, as if an assistant's users picked up a common thread."""
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    heads = conversations.where("conv_id % 20 = 0").select(F.col("conv_id").alias("thread"), F.slice("turns", 1, 3).alias("head"))
    joined = conversations.withColumns({"taken": taken, "thread": F.col("conv_id") - F.col("conv_id") % 20}).join(heads, "thread", "left")
    own = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns") - F.col("taken"), F.lit(0)))
    return joined.select("conv_id", F.when(F.col("head").isNull(), own).otherwise(F.concat(F.slice("head", F.lit(1), F.col("taken")), own)).alias("turns"))


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, with their shared openings."""
    return build_trie(with_shared_openings(in_order(spark.read.parquet(f"{base_dir}/conversations.parquet"))))
