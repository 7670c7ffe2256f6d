"""The prefix trie against a count of all beginnings.  All turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from roadpulse.llm import prefix_trie

SEQUENCES = "conv_id long, turns array<struct<role:string,text:string>>"


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * words
            leaves[node[:depth]] += children[node] == 0
    ends = {node: ",".join(str(c) for c in own if len(conversations[c]) == len(node)) for node, own in members.items()}
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items())


def _got(nodes):
    return sorted(tuple(-1 if x is None else x for x in row) for row in nodes.collect())


@pytest.mark.parametrize("turns_a_task", [200_000, 100, 20])
def test_trie_equals_a_count_of_all_beginnings(spark, monkeypatch, turns_a_task):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", turns_a_task)
    rnd = random.Random(turns_a_task)
    talks = {c: [("user", "x y z"[:rnd.choice([0, 1, 3])] + str(rnd.randrange(2))) for _ in range(rnd.choice([0, 1, 2, 5, 9]))] for c in range(200)}
    talks |= {c: [("user", "hello there"), ("bot", "")] for c in range(200, 300)}  # a third are copies
    talks |= {c: [("user", "hello there"), ("bot", f"a{rnd.randrange(300)}")] for c in range(300, 600)}
    talks[600] = [("user", str(k)) for k in range(1200)]
    assert _got(prefix_trie.build_trie(spark.createDataFrame(list(talks.items()), SEQUENCES))) == _expected(talks)


def test_layouts_grow_with_the_children():
    keys = [bytes([a, b]) * 8 for a in range(0, 256, 3) for b in range(0, a, 5)]
    random.Random(2).shuffle(keys)
    nodes = prefix_trie.trie_nodes([(k, [1], i, 1, "x") for i, k in enumerate(keys)], set())
    assert sorted(n[0] for n in nodes if n[1]) == list(range(len(keys)))
    assert [n[3:7] for n in nodes if n[1] == 0] == [[len(keys), len(keys), len(keys), 0]]


def test_order_nulls_and_shared_openings(spark, scratch):
    rows = [(20, 1, "bot", "b"), (20, None, None, "a"), (20, 1, "bot", None), (None, 0, "user", "nobody's"), (21, 0, "user", "c"), (47, 5, "user", "d")]
    rows += [(k, t, "user", f"{k % 2} {t}") for k in range(60, 80) for t in range(4)] * 2
    clash = [(*r, "other") for r in rows]
    spark.createDataFrame(clash, "conv_id long, turn long, role string, text string, turns string").write.parquet(f"{scratch}/conversations.parquet")
    own = defaultdict(list)
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[c].append((role or "", text or ""))
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    rebuilt = {c: own.get(c - c % 20, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    assert _got(prefix_trie.conversation_trie(spark, scratch)) == _expected(rebuilt)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], SEQUENCES)).count() == 0
