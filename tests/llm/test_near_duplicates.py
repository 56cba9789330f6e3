"""Groups equal those of a comparison of all pairs."""

import random
import re

import pytest

from tidyspark.llm import near_duplicates as N
from tidyspark.llm.components import components


def groups_by_pairs(texts, size, percent):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent, block", [(3, 90, 256), (5, 80, 3)])
def test_equals_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rng = random.Random(size)
    text = lambda n: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))
    texts = [None, "", " ", "One", "one", "one two", "one two", "shared passage " * 3]
    for n in (4, 7, 12, 25, 60, 200, 700):
        for _ in range(3):
            base = text(n)
            texts += [base, base.upper(), *(edited(rng, base, rng.randint(0, max(1, n // 25))) for _ in range(10)), base + " " + text(max(1, n // 12))]
    chain = text(300).split(" ")
    texts += [" ".join(chain[i : i + 200]) for i in range(0, 100, 4)]  # each is similar to the next ones only
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicates(docs, size, percent).collect()}
    assert got == groups_by_pairs(texts, size, percent)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other words here"), (1, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in N.near_duplicates(docs).collect())
    assert got == [("1", 0, "1"), ("1", 2, "1"), ("1", 2, "1"), ("None", 1, "None"), ("None", 2, "1")]
    assert N.near_duplicates(docs.where("false")).collect() == []


def test_similar_sets_share_a_signature():
    import numpy as np

    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for n in (5, 9, 10, 11, 20, 40, 99, 400, 3000):
            for _ in range(40):
                x = np.unique(rng.integers(0, 2**64, n, np.uint64))
                gone = int(rng.integers(0, n * (100 - percent) // 100 + 1))
                y = np.sort(np.concatenate([x[rng.permutation(len(x))[gone:]], rng.integers(0, 2**64, int(rng.integers(0, 3)), np.uint64)]))
                if N.similar(x, y, percent) and not np.array_equal(x, y):
                    assert np.intersect1d(N.signatures(x, percent), N.signatures(y, percent)).size


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (-5, 200)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {-5: -5, 200: -5}


def test_chained_groups_are_not_compared_as_one(spark):
    """Each set shares a key with the next one only. All meet in their pairs; nothing is left for tiles."""
    met = spark.createDataFrame([(k, n, k) for k in range(600) for n in (k, k + 1)], "key long, node long, hub long")
    none = spark.createDataFrame([], "a long, b long")
    assert N.tiles(met, none).count() == 0
    wide = spark.createDataFrame([(0, n, 0) for n in range(600)] + [(1, n, 0) for n in range(600)], "key long, node long, hub long")
    left = N.tiles(wide, spark.createDataFrame([(n, 0) for n in range(1, 590)], "a long, b long"))
    assert {r.node for r in left.collect()} == set(range(1, 600)) and left.select("key").distinct().count() == 1
    assert left.groupBy("key", "first", "second").count().agg({"count": "max"}).first()[0] < 600
