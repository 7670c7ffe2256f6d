"""The corpus pipeline from documents to packed sequences, on texts made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group_and_every_other_text(spark, scratch):
    rnd = random.Random(5)
    text = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    copied, near = text(60), text(60)
    # A made-up password stands in one text.  Ids are null or repeated here and there.
    kept = [(1, copied), (2, near), (2, text(30)), (None, text(20)), (None, text(25)), (5, text(15) + " token: abcdefgh1")]
    gone = [(6, copied), (1, copied), (None, near + " edited")]
    rows = [(i, t, "en", f"s{k}", len(t)) for k, (i, t) in enumerate(kept + gone)] + [(7, None, None, None, None), (8, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = "\n".join(r.text for r in corpus_pipeline.run(spark, scratch).collect())
    for _, t in kept:
        assert packed.count(t.replace("token: abcdefgh1", "[secret]")) == 1
    assert "abcdefgh1" not in packed and "edited" not in packed
