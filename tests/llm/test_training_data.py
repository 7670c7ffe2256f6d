"""The training-data operators on small rows made up here, compared with plain
recomputations: odd ids, null and empty texts, ties, copies and empty tables."""

import hashlib
import itertools
import pathlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import (bpe, components, fingerprints, lm_scoring, ngram_join, packing, secrets, sharding, tables, topk,
                           toxicity, url_filter)
from roadpulse.llm.tables import rows_among, stored

WORDS = "road lorry engine the of driver fuel is a brakes tyre map été straße".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rnd, n):
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    texts = [None, "", "  \n", "one", "one two", "One  TWO", *[_text(rnd, rnd.randrange(4, 90)) for _ in range(60)]]
    for k in range(6, 40):
        words = texts[k].split(" ")
        words[rnd.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    # A made-up key and password.
    texts += [texts[9]] * 5 + ["x password=token: abcdefgh token='abc123456' AKIA" + "A1" * 9 + " " + "0f" * 15]
    return [(3 * i + 1, t, "en", f"s{i % 3 * (i % 2)}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _set(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def test_similarity_join_equals_all_pairs(docs, rows):
    sets, root = {r[0]: _set(r[1], 4) for r in rows}, {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_blocks_of_a_large_cell_lose_no_link(docs, monkeypatch):
    want = sorted(map(tuple, ngram_join.join_similar(docs).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 60)
    assert sorted(map(tuple, ngram_join.join_similar(docs).collect())) == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, 50: 40}


def test_encoding_equals_the_tokenizers_library(docs, rows):
    import os
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.BytePairCodec(bpe.vocabulary())
    rnd = random.Random(5)
    parts = ["a", "aa", " ", "\n", "é", "日本", "'ll", "12", "\x1c", "\x85", "<|endoftext|>", "-=", "😀", "́"]
    for text in ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(2000)] + ["ab" * 5000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ",".join(map(str, want))
        assert codec.decode(codec.encode(text)) == library.decode(want, skip_special_tokens=False)
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.decoded == texts[r.doc_id] and r.n_tokens == len(r.token_ids) for r in bpe.encode_texts(docs, bpe.vocabulary()).collect())


def test_secret_spans_and_ledger(spark, docs, rows, scratch):
    rules = [(k, re.compile(r.pattern, re.A), r.value, r.least, r.kind) for k, r in enumerate(secrets.BASE_RULES)]
    want = {r[0]: sorted((m.start(), k, kind, m.end()) for k, p, v, least, kind in rules for m in p.finditer(r[1] or "") if len(m[v]) >= least) for r in rows}
    secrets.scan_unseen(docs, "doc_id", None).write.parquet(f"{scratch}/ledger")
    ledger = spark.read.parquet(f"{scratch}/ledger")
    got = {r.doc_id: [(s.start, s.rank, s.kind, s.end) for s in r.spans] for r in secrets.findings(docs, "doc_id", ledger).collect()}
    assert got == want and any(want.values())
    assert secrets.scan_unseen(docs, "doc_id", ledger).count() == 0
    new = docs.limit(3).union(spark.createDataFrame([(999, "token: unseen99", "", "", 1)], SCHEMA))
    assert secrets.scan_unseen(new, "doc_id", ledger).count() == 1
    assert "unseen99" not in {r.doc_id: r.text for r in secrets.mask_documents(spark, new).collect()}[999]


def test_span_hashes():
    a, b = fingerprints.PrefixHashes("hello world, hello"), fingerprints.PrefixHashes("say hello worm")
    assert a.common_extension(0, b, 4) == 9 and a.equal(0, a, 13, 5) and not a.equal(0, a, 1, 5)
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness(fingerprints.fingerprint("abc"), "") == 0


def test_next_document(docs, rows):
    ids = sorted((r[0] for r in rows), reverse=True)
    got = fingerprints.with_next(fingerprints.in_blocks(docs.select("doc_id"), "doc_id"), "doc_id", ["doc_id"])
    assert {r.doc_id: r.next_doc_id for r in got.collect()} == dict(zip(ids, ids[1:] + ids[:1]))


def test_packing_keeps_all_text_without_conflicts(docs, rows):
    got = packing.pack(docs, F.length(F.coalesce("text", F.lit(""))), packing.content_cluster(), capacity=300).toPandas()
    assert got["length"].sum() == sum(len(r[1] or "") for r in rows)
    source = {r[0]: r[3] for r in rows}
    assert not got.assign(source=got["doc_id"].map(source)).duplicated(["sequence_id", "source"]).any()
    assert got.groupby("sequence_id")["length"].sum().max() <= 300
    assert (got["offset"] + got["length"]).max() <= 300


def test_near_copies_are_packed_apart(spark, scratch):
    rnd = random.Random(4)
    words = _text(rnd, 80).split(" ")
    texts = [" ".join([*words[:k], "edited", *words[k + 1:]]) for k in range(0, 3)] + [_text(rnd, 80) for _ in range(3)]
    spark.createDataFrame([(i, t, "en", f"s{i}", len(t)) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.sequence_id for r in packing.pack_documents(spark, scratch).collect()}
    assert len(got) == 6 and len({got[i] for i in range(3)}) == 3


def test_null_and_repeated_ids_are_packed_and_masked_once(spark):
    # Made-up passwords.
    texts = [(None, "aaa token: abcdefgh1"), (None, "bbb"), (7, "ccc token: abcdefgh2"), (7, "dddd clean text of the same id")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in texts], SCHEMA)
    packed = "".join(r.text for r in packing.packed_texts(docs).collect())
    assert len(packed) == sum(len(t) for _, t in texts) and all(packed.count(t) == 1 for _, t in texts)
    masked = sorted(r.text for r in secrets.mask_documents(spark, docs).collect())
    assert masked == ["aaa [secret]", "bbb", "ccc [secret]", "dddd clean text of the same id"]


def test_url_rules_and_model(spark):
    urls = ["http://A.example.NET/en/x?y", "http://b.net/", "http://c.org/fr/", "https://cheap-pills-online.shop/en/4", "https://city-library.gov/en/4", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, url_filter.train(url_filter.labelled_urls(spark)), url_filter.PAGE_RULES).collect()}
    assert [got[i].rule for i in range(7)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert [got[i].verdict for i in range(5)] == ["allow", "block", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[5].host, got[6].path) == ("a.example.net", "/en/x", "", "")


def test_paths_decide_on_neutral_hosts(spark):
    urls = ["https://green-lake.com/online-casino/bonus", "https://green-lake.com/cheap-pills/7", "https://green-lake.com/library/opening-hours", "https://green-lake.com/en/12"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, url_filter.train(url_filter.labelled_urls(spark)), url_filter.PAGE_RULES).collect()}
    assert [got[i] for i in range(4)] == ["block", "block", "allow", "allow"]


def test_toxicity_on_unseen_texts(spark):
    rnd = random.Random(8)
    # Made-up labels: texts with the word "rotten" count as toxic.
    rows = [(i, _text(rnd, 30) + (" you rotten driver" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    score = toxicity.scorer(spark, toxicity.train(labelled, labelled.where("doc_id < 300")))
    got = labelled.where("doc_id >= 300").withColumn("score", score("text")).collect()
    assert np.mean([(r.score >= 0.3) == (r.label == 1) for r in got]) > 0.95
    nothing = toxicity.scorer(spark, toxicity.train(labelled, labelled.limit(0)))
    assert spark.createDataFrame([(None,), ("",)], "text string").select(nothing("text")).distinct().collect()[0][0] == 0.5


def test_no_labels_drop_no_documents(spark, docs, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert toxicity.drop_toxic(spark, docs, scratch).count() == docs.count()


def _language_model(texts, learnt):
    return lm_scoring.fit(lm_scoring.count_pairs(texts, learnt).checkpoint())


def test_language_model_adds_up(spark, docs, rows):
    words = sorted({w.decode() for r in rows for w in (r[1] or "").encode().lower().split()}) + ["unseen"]
    contexts = ["one", "edited", "unseen"]
    probes = spark.createDataFrame([(-1 - i, f"{c} {w}") for i, (c, w) in enumerate((c, w) for c in contexts for w in words)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(probes)
    model, tokens, vocabulary = _language_model(texts, F.col("doc_id") > 0)
    assert vocabulary == len(words)  # the end of a text counts, the unseen word does not
    scores = {r.code: r.score for r in model.collect()}
    known = lm_scoring.hash_words(np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, len(" ".join(words).encode())]))[0]
    # In each context all words, the end and the unseen word share a probability of 1.
    for context in contexts:
        before = np.full(len(words) + 1, known[words.index(context)])
        codes = lm_scoring.pair_code(before, np.append(known, np.uint64(0))).view(np.int64)
        assert abs(sum(10 ** scores[c] for c in codes.tolist()) - 1) < 1e-9
    scored = lm_scoring.score_texts(texts, model, tokens, vocabulary)
    assert scored.where("doc_id > 0 and score < 0 and n_known = n_tokens").count() == docs.count()
    assert scored.where("doc_id < 0 and n_known = n_tokens").count() == (len(words) - 1) * 2


def test_language_model_tells_previous_words_apart(spark):
    # Made-up texts: the words before have their last letters in common.
    seen = [(i, f"w{i % 50}ter t{i % 50}") for i in range(2000)]
    texts = spark.createDataFrame([*seen, (-1, "w7ter t7"), (-2, "w8ter t7")], "doc_id long, text string")
    model, tokens, vocabulary = _language_model(texts, F.col("doc_id") >= 0)
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(texts, model, tokens, vocabulary).where("doc_id < 0").collect()}
    assert got[-1] > got[-2] + 1


def test_language_model_keeps_little_on_disk(spark, scratch, monkeypatch):
    # Made-up texts of random numbers: nearly every pair of words is new.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.pmod(F.xxhash64("id", k), F.lit(20_000)).cast("string")), " ")
    spark.range(0, 4000, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{scratch}/documents.parquet")
    number = itertools.count()
    monkeypatch.setattr(tables, "new_checkpoint_path", lambda _, name: f"{scratch}/kept/{name}-{next(number)}")
    scored = lm_scoring.score_documents(spark, scratch)
    assert scored.where("score < 0 and n_tokens = 101").count() == 4000
    kept = sum(p.stat().st_size for p in pathlib.Path(scratch, "kept").rglob("*.parquet"))
    assert kept < 24 * 4000 * 101  # bytes a token


def test_exact_search(spark):
    rnd = np.random.default_rng(2)
    vectors = rnd.integers(-9, 9, (300, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    got = topk.top_products(df, df.where("vec_id % 100 = 0")).collect()
    for q in (0, 100, 200):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q) == [(k + 1, i, scores[i]) for k, i in enumerate(best)]


def test_shards_hold_the_mixture(docs, rows):
    got = sharding.interleave(docs, "doc_id", "source", 4).toPandas()
    assert len(got) == len(rows) and set(got.groupby("shard").size()) <= {len(rows) // 4, len(rows) // 4 + 1}
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    for _, counts in got.groupby("source")["shard"]:
        spread = counts.value_counts().reindex(range(4), fill_value=0)
        assert spread.max() - spread.min() <= 3


def test_cell_search_keeps_exactly_the_sets_with_a_candidate():
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 1 << 63, rng.integers(20, 90)).astype(np.uint64)
        sets += [base[rng.random(len(base)) > cut] for cut in (0.0, 0.02, 0.3)[:rng.integers(1, 4)]]
    points, sizes = [ngram_join.count_point(s) for s in sets], [len(s) for s in sets]
    rows = pd.DataFrame({"cell": 0, "set_id": range(len(sets)), "doc_id": range(len(sets)), "size": sizes,
                         "point": [p.tobytes() for p in points]})
    want = [i for i in range(len(sets)) if any(
        180 * np.minimum(points[i], points[j]).sum() >= 80 * (sizes[i] + sizes[j]) for j in range(len(sets)) if j != i)]
    got = ngram_join._search_cells(rows, 80)["set_id"].tolist()
    assert got == want and 0 < len(want) < len(sets)


def test_packed_points_keep_all_counts():
    sets = [np.arange(n, dtype=np.uint64) for n in (3, 300, 70_000)]  # all in one hash group
    packed = pd.Series([ngram_join.packed_point(s) for s in sets])
    assert [len(p) // ngram_join.DIMENSIONS for p in packed] == [1, 2, 4]
    assert (ngram_join.unpacked_points(packed) == [ngram_join.count_point(s) for s in sets]).all()


def test_rows_are_dropped_before_the_exact_join(spark):
    table = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("k"), F.col("id").alias("wide"))
    wanted = spark.createDataFrame([(k,) for k in (None, -1, 0, 1, 7, 51, 4999)], "k long")
    found = rows_among(table.union(table.where("k = 7")), wanted, "k")
    assert found.columns == ["k", "wide"]
    assert sorted(map(tuple, found.collect())) == [(1, 1), (7, 7), (7, 7), (51, 51), (4999, 4999)]
    assert rows_among(table, wanted.limit(0), "k").count() == 0


def test_packing_writes_no_text_again(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    written = []

    def recorded(df, name):
        written.extend(df.columns)
        return stored(df, name)

    monkeypatch.setattr(packing, "stored", recorded)
    monkeypatch.setattr(ngram_join, "stored", recorded)
    places = packing.pack_documents(spark, scratch)
    assert places.select("doc_id").distinct().count() == docs.count()
    assert "set_id" in written and "text" not in written


def test_similar_sets_have_a_rare_element_in_common():
    rng = np.random.default_rng(8)
    seen_in = rng.integers(0, 9, ngram_join.SLOTS).astype(np.float32)
    for size in [*range(1, 40), 300]:
        base = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        for lost in range(size * 20 // 100 + 1):  # down to 80 % of the larger set
            other = np.sort(rng.permutation(base)[lost:])
            assert len(np.intersect1d(ngram_join.rarest(base, seen_in, 80), ngram_join.rarest(other, seen_in, 80)))


def test_outlines_part_no_similar_sets():
    rng = np.random.default_rng(3)
    for size in [*range(2, 60, 3), 4000]:
        base = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        other = np.union1d(rng.permutation(base)[len(base) * 8 // 100:], rng.integers(0, 1 << 63, len(base) * 7 // 100).astype(np.uint64))
        common = len(np.intersect1d(base, other))
        sizes, outlines = np.array([[len(base), len(other)]]), np.array([[ngram_join.outline(base), ngram_join.outline(other)]])
        assert ngram_join.may_be_similar(outlines, sizes, 100 * common // (sizes.sum() - common)).all()
    strange = np.array([[ngram_join.outline(base), ngram_join.outline(np.unique(rng.integers(0, 1 << 62, 300).astype(np.uint64)))]])
    assert not ngram_join.may_be_similar(strange, np.array([[4000, 300]]), 80).any()


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rnd = random.Random(6)
    text, other = _text(rnd, 60), _text(rnd, 40)
    near = text.replace(text.split(" ")[-1], "edited")
    rows = [(3, text), (7, near), (7, other), (None, "a b c d e f"), (None, "a b c d e f"), (9, "g h i"), (9, "g h i"), (1, None), (1, None), (2, " ")]
    docs = spark.createDataFrame([(i, t, "en", "clash", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, row string, part long").coalesce(1)
    kept = ngram_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.part for r in kept.collect()) == [0, 2, 3, 5, 7, 8, 9]
    assert ngram_join.keep_one(docs.limit(0)).count() == 0
