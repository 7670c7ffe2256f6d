"""Passages of test items in training texts, against a search word by word."""

import random
import re

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, items string, spans int"


def _words(text):
    return WORD.findall((text or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER)))


@pytest.fixture(scope="module")
def tables():
    rnd = random.Random(1)
    some = lambda n: " ".join(rnd.choice(["road", "İs", "map", "été", "a1", "Tyre"]) + rnd.choice(["", ",", "."]) for _ in range(n))
    items = [(1, some(30)), (10, some(12)), (2, some(10)), (3, "only four words here"), (4, "straße"), (5, None), (6, ""), (7, "-- !"), (None, "id is missing here")]
    items.append((8, items[0][1]))  # a repeated text
    docs = [None, "", " .,", "Straße", "only four", "ONLY four;words HERE", "id is missing here, only four words here only four words here"]
    docs += [f"{some(k)} {items[k % 3][1]} {some(40 - k)} {items[(k + 1) % 3][1]}" for k in range(8)]
    docs += [" ".join(items[0][1].split(" ")[3:15]) + "!", some(5000) + " " + items[1][1]] + [docs[7]] * 2
    return items, [(k // 2 if k < 4 else k, text, "clash", k) for k, text in enumerate(docs)]


def _expected(items, text, n=10):
    words, hit, found = _words(text), set(), set()
    for item, own in ((i, _words(t)) for i, t in items):
        for k in range(max(1, len(own) - n + 1)) if own else []:
            window = own[k:k + n]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("sent_bytes", [decontamination.SENT_BYTES, 0])
def test_passages_equal_a_search_word_by_word(spark, tables, monkeypatch, sent_bytes):
    monkeypatch.setattr(decontamination, "SENT_BYTES", sent_bytes)
    items, docs = tables
    rows = spark.createDataFrame([(k, t) for k, (_, t, *_) in enumerate(docs)], "row long, text string")
    got = decontamination.find_passages(rows, ["row"], spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.row: (r.n_words, [k for s in r.spans for k in range(s.start, s.end)], r["items"]) for r in got} == {
        k: _expected(items, t) for k, (_, t, *_) in enumerate(docs)}


def test_removal_keeps_all_other_words_and_columns(spark, tables):
    items, docs = tables
    df, tests = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    clean = decontamination.remove_passages(df, tests)
    assert clean.columns == df.columns
    got = {r.spans: r.text for r in clean.collect()}
    for _, text, _, k in docs:
        _, hit, _ = _expected(items, text)
        assert _words(got[k]) == [w for i, w in enumerate(_words(text)) if i not in hit]
        assert hit or got[k] == text
    whole = decontamination.remove_passages(df, tests, whole=True)
    assert sorted(r.spans for r in whole.collect()) == [k for _, t, _, k in docs if not _expected(items, t)[1]]


def test_empty_tables(spark, tables):
    items, docs = tables
    df, tests = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.remove_passages(df.limit(0), tests).count() == 0
    assert decontamination.remove_passages(df, tests.limit(0)).exceptAll(df).count() == 0
    found = decontamination.find_passages(df.select(F.col("spans").alias("row"), "text"), ["row"], tests.limit(0))
    assert {r.row: r.n_words for r in found.collect()} == {k: len(_words(t)) for _, t, _, k in docs}
