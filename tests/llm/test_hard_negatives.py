"""Hard negatives against a search through all scores."""

import numpy as np
import pytest

from roadpulse.llm import hard_negatives

ROWS = "id long, label int, v array<long>"


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 67, 129), (100, 64, 300), (33, 40, 0), (128, 128, 128)])
def test_products_are_exact(shape):
    rng, (m, k, n) = np.random.default_rng(0), shape
    a, b = rng.integers(-2**40, 2**40, (m, k)), rng.integers(-2**18, 2**18, (k, n))
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def _expected(rows, anchors):
    out = []
    for i, label, vector in anchors:
        score = lambda v: sum(x * y for x, y in zip(v, vector))
        best = lambda own: sorted(((-score(v), j) for j, other, v in rows if own(j, other)))
        for minus, positive in best(lambda j, other: other == label and j != i)[:5]:
            inside = [(s, j) for s, j in best(lambda j, other: other != label) if -30 * minus <= -100 * s <= -90 * minus]
            out += [(i, positive, k + 1, j, -minus, -s) for k, (s, j) in enumerate(inside[:10])]
    return sorted(out)


def test_negatives_equal_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # A third of the rows has one label; small numbers give many equal scores, and vectors differ in length.
    rows = [(i, int(rng.choice([0, 0, 1, 2, 3])), rng.integers(-3, 6, 6 - i % 2).tolist()) for i in range(300)]
    rows += [(1000, 9, [1, 2, 3]), (1001, 2, [0] * 6), (1002, 2, [])]
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] > 1000]
    df, own = spark.createDataFrame(rows, ROWS), spark.createDataFrame(anchors, ROWS)
    want = _expected(rows, anchors)
    assert sorted(map(tuple, hard_negatives.mine(df, own).collect())) == want and len(want) > 300
    for name, size in (("ANCHOR_BLOCK", 7), ("ROW_BLOCK", 50), ("STRIP", 4)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert sorted(map(tuple, hard_negatives.mine(df, own).collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, [2, 2]), (1, 0, [2, 2]), (2, 0, [2, 1]), (3, 1, [1, 2]), (3, 1, [1, 2])]
    df = spark.createDataFrame(rows, ROWS)
    got = sorted(map(tuple, hard_negatives.mine(df, df.where("id = 1"), low=10, high=100).collect()))
    assert got == [(1, 2, 1, 3, 6, 6), (1, 2, 2, 3, 6, 6)]
    assert hard_negatives.mine(df, df.limit(0)).count() == 0 and hard_negatives.mine(df.limit(0), df).count() == 0


def test_odd_embeddings_take_no_part(spark, scratch):
    good = [(k, [0.5 + k / 1000, 0.25], k % 3) for k in range(1, 60)]
    odd = [(0, None, 1), (100, [float("nan"), 1.0], 1), (200, [None, 1.0], 1), (300, [0.5, 0.5], None), (400, [0.5, 0.5], 1)]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert {r.anchor_id for r in hard_negatives.mine_embeddings(spark, scratch).collect()} <= {400}
