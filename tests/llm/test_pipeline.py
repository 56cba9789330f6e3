"""The stages over a small made-up corpus: each decision takes effect."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    texts = [text(150) for _ in range(40)]
    item = text(30)
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0]), (101, texts[1] + " more"), (102, f"{text(50)} {item} {text(50)}"), (103, "## " * 80),
                                                    (104, None), (105, f"{text(60)} jo@example.com"), (None, text(70)), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert set(found) == {*range(40), 105, None} and kept.count() == 42
    assert found[105].endswith(" <EMAIL>") and found[3] == texts[3]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(found)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
