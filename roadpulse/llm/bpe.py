"""Byte-level byte-pair encoding and decoding of whole texts.

The token ids equal those of the ``tokenizers`` library for the same
vocabulary file.  Merges are not replayed.  For each prefix of a piece exactly
one token can come last; an automaton lists the tokens that end at each
position, and the one that fits behind the last token of the remaining prefix
is stored.  Following these back from the end gives the ids, in time linear in
the piece, so a text without any blank is no harder than others."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# White space as Unicode's property has it; Python's own \\s also takes U+001C to U+001F.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No piece reaches over the start of one of these runs, which are much faster to find.
RUNS = rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
CACHED_PIECES = 500_000
CACHED_LENGTH = 40
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary: ``model`` is the text of its JSON file."""

    def __init__(self, model: str):
        spec = json.loads(model)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.added.items()}
        self._by_text = {str(i): b for i, b in self.token_bytes.items()}
        self._lengths = {i: len(b) for i, b in self.token_bytes.items()}
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self._merges[a, b] = rank
            self._parts.setdefault(vocab[left + right], (rank, a, b))
        self._matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._matches.add_word(self.token_bytes[i].decode("latin-1"), i)
        self._matches.make_automaton()
        self._runs = re.compile(RUNS).findall
        self._pieces = regex.compile(PIECES).findall
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split if self.added else None
        self._fits = lru_cache(1 << 18)(self._fits_behind)
        self._edge = lru_cache(1 << 17)(self._edge_of)
        self._cache: dict[str, str] = {}

    def _edge_of(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """The symbols at one edge of a token while it is built, from a byte up,
        each with the rank of the merge that takes it up."""
        steps, taken = [], NEVER
        while True:
            steps.append((token, taken))
            if token not in self._parts:
                return tuple(reversed(steps))
            taken, *halves = self._parts[token]
            token = halves[side]

    def _fits_behind(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together ends with just
        these two: no merge across their border may come before the merges
        that take up its two symbols."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            # Of equal merges the leftmost is done first.
            rank = self._merges.get((a, b), NEVER)
            if rank < a_taken and rank <= b_taken and rank < NEVER:
                return False
            if a_taken == b_taken == NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "replace").decode("latin-1")
        last = [-1] * (len(data) + 1)
        lengths, fits = self._lengths, self._fits
        for end, token in self._matches.iter(data):
            if last[end + 1] < 0:
                start = end + 1 - lengths[token]
                if start == 0 or fits(last[start], token):
                    last[end + 1] = token
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        return ids[::-1]

    def _ids_of(self, run: str) -> str:
        """The ids of one run, kept for the next time if it is short."""
        pieces = self._pieces(run)
        if len(pieces) > 1:
            ids = ",".join([self._cache.get(p) or self._ids_of(p) for p in pieces])
        else:
            ids = ",".join(map(str, self.encode_piece(run)))
        if len(run) <= CACHED_LENGTH:
            if len(self._cache) >= CACHED_PIECES:
                self._cache.clear()
            self._cache[run] = ids
        return ids

    def encode(self, text: str) -> str:
        """Decimal ids joined by commas; empty for an empty text."""
        get, make = self._cache.get, self._ids_of
        if self._split and any(t in text for t in self.added):
            parts = self._split(text)
            found = chain.from_iterable([str(self.added[p])] if k % 2 else [get(x) or make(x) for x in self._runs(p)] for k, p in enumerate(parts))
            return ",".join(found)
        return ",".join([get(x) or make(x) for x in self._runs(text)])

    def decode(self, ids: str) -> str:
        if not ids:
            return ""
        return b"".join(map(self._by_text.__getitem__, ids.split(","))).decode("utf-8", "replace")


@lru_cache(1)
def _codec(model: str) -> BytePairCodec:
    """One codec for all tasks of a worker process, with what it has cached."""
    return BytePairCodec(model)


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default byte_bpe_50k.json in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, unless left out,
    ``token_ids array<int>`` and ``decoded`` for every row of ``docs``.

    ``docs`` has doc_id and text; a null text is empty and has no tokens.  The
    vocabulary's size is fixed, so it is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", token_ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        digest = lambda s: hashlib.sha256(s.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                texts = [codec.decode(i) for i in ids]
                columns = [part.column(0), pa.array([i.count(",") + 1 if i else 0 for i in ids], pa.int64()),
                           pa.array(map(digest, ids), pa.string()), pa.array(map(digest, texts), pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array([[int(x) for x in i.split(",")] if i else [] for i in ids], pa.list_(pa.int32())), pa.array(texts, pa.string())]
                    names += ["token_ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary(), with_ids=False)
