"""Counts equal a plain reading; robust limits reject junk and keep the rest."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidyspark.llm import outliers


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text("ab é#\n\t", max_size=60)), min_size=1, max_size=40))
def test_counts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    rows = docs.select("i", outliers.text_counts("text").alias("c")).orderBy("i").collect()
    assert [tuple(r.c)[:5] for r in rows] == [plain_counts(t) for t in texts]


def test_rejects_junk_and_keeps_ordinary_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    ordinary = [" ".join(rng.choices(words, k=rng.choice([12, 80, 3000]))) for _ in range(300)]
    junk = [" ".join(w + "###" for w in rng.choices(words, k=100)) for _ in range(30)]
    rows = [(i, t, None if i % 7 == 0 else "en", "big" if i % 3 else f"s{i}", 1) for i, t in enumerate([*ordinary, *junk, None, "", "few words"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    kept = {r.doc_id: r.kept for r in outliers.judge(docs).collect()}
    assert kept == {i: i < 300 for i in range(333)}
    assert outliers.judge(docs.where("false")).collect() == []


def test_rejects_junk_that_fills_a_third_of_a_source(spark):
    # The texts are made up: random words, and the same with symbols added.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(w + "#" * (i >= 650) for w in rng.choices(words, k=100)) for i in range(1000)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge(docs).collect() if r.kept} == set(range(650))


def test_cells_find_the_same_outliers_as_single_texts():
    rng = np.random.default_rng(3)
    clean = rng.normal([0.02, 0.04, 0.0, 0.0, 1.7], [0.01, 0.02, 0.01, 0.01, 0.1], (2000, 5))
    junk = rng.normal([0.6, 0.04, 0.0, 0.0, 2.6], 0.02, (1100, 5))
    x = np.abs(np.concatenate([clean, junk]))
    sums = np.array([[*v, *(v[i] * v[j] for i in range(5) for j in range(i, 5))] for v in x])
    _, cell = np.unique(np.floor(x / outliers.LEAST_SPREAD), axis=0, return_inverse=True)
    n = np.bincount(cell).astype(float)
    grouped = np.stack([np.bincount(cell, weights=c) for c in sums.T], axis=1)
    for size, total, _ in (outliers.concentrated(np.ones(len(x)), sums), outliers.concentrated(n, grouped)):
        centre, inverse, _ = outliers.shape(total / size)
        gap = x - centre
        kept = np.sqrt(((gap @ inverse) * gap).sum(axis=1)) <= outliers.GREATEST_DISTANCE
        assert kept.tolist() == [True] * 2000 + [False] * 1100


def test_core_holds_half_of_a_group_of_few_cells():
    rates = np.random.default_rng(5).uniform(0, 0.3, (60, 2, len(outliers.RATES)))
    for n_first, x in enumerate(rates, 2):
        n = np.array([float(n_first), 1.0])
        moments = np.array([[*r, *(r[i] * r[j] for i, j in outliers._PAIRS)] for r in x])
        size, total, _ = outliers.concentrated(n, n[:, None] * moments)
        assert 2 * size >= n.sum() and np.isfinite(total).all()


def test_repeated_words_fail_the_limits(spark):
    docs = spark.createDataFrame([(1, "one two three four five six " * 4, "en", "a"), (1, "one two three four five six " * 4, "en", "a")],
                                 "doc_id long, text string, lang string, source string")
    assert [(r.fails_limits, r.kept) for r in outliers.judge(docs).collect()] == [(True, False)] * 2
