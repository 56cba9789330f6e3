"""Counts equal a plain count; the mixed model is a distribution and predicts
held-out texts better than word frequencies."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidyspark.llm import language_model
from tidyspark.llm.language_model import score


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def test_scores(spark):
    rng = random.Random(2)
    after = {w: rng.choices(range(40), k=3) for w in range(40)}

    def text(n):
        words = [rng.randrange(40)]
        while len(words) < n:
            words.append(rng.choice(after[words[-1]]) if rng.random() < 0.8 else rng.randrange(40))
        return " ".join(f"W{w}" for w in words)

    texts = [None, "", "unknown words only", *(text(rng.randint(1, 80)) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in score(docs, F.col("doc_id") % 5 != 2).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 2 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        tokens = split(t)
        assert (rows[i].trains, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            i % 5 != 2, len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    held = [r for i, r in rows.items() if i % 5 == 2]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert score(docs.where("false"), F.lit(True)).collect() == []


def made_up_texts(n):
    rng = random.Random(4)
    return [" ".join(rng.choices(["a b", "b c", "c", "d a"], k=rng.randint(0, 12))) for _ in range(n)]


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(120))), "doc_id long, text string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in (1, 4, 64):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({r.doc_id: r.score for r in score(docs, F.col("doc_id") % 7 != 2).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_weights_are_learned_from_each_text_held_out(spark, monkeypatch):
    seen = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *cells: seen.append(cells) or learn(*cells))
    texts = made_up_texts(40)
    score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True)).collect()
    expected = Counter()
    tokens = [split(t) for t in texts]
    size = sum(map(len, tokens)) + len({w for t in tokens for w in t}) + 1
    for i, held in enumerate(tokens):
        others = [t for j, t in enumerate(tokens) if j != i]
        words, pairs = Counter(w for t in others for w in t), Counter(p for t in others for p in zip([None, *t], t))
        for before, word in zip([None, *held], held):
            likelier = size * pairs[before, word] / words[before] / (words[word] + 1) if pairs[before, word] else 0.0
            expected[math.ceil(math.log2(words[before] + 1)), round(likelier, 1)] += 1
    (buckets, likelier, times), = seen
    found = Counter()
    for b, x, n in zip(buckets.tolist(), likelier.tolist(), times.tolist()):
        found[b, round(x, 1)] += n
    assert sum((expected - found).values()) <= 0.02 * sum(expected.values())  # ratios are rounded to a thousandth


def test_mixture(spark, monkeypatch):
    """With given weights, every token has the mixed probability."""
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: np.array([0.0] + [0.25] * (language_model.BUCKETS - 1)))
    texts = ["a b a c", "a b b", "c a b", "a unknown b", "b"]
    docs = spark.createDataFrame([(i, t, i < 3) for i, t in enumerate(texts)], "doc_id long, text string, t boolean")
    words, pairs = Counter(), Counter()
    for t in texts[:3]:
        words.update(split(t))
        pairs.update(zip([None, *split(t)], split(t)))
    size = sum(words.values()) + len(words) + 1
    for r in score(docs, F.col("t")).collect():
        expected = 0.0
        for before, word in zip([None, *split(texts[r.doc_id])], split(texts[r.doc_id])):
            anywhere = (words[word] + 1) / size
            expected += math.log10(0.25 * pairs[before, word] / words[before] + 0.75 * anywhere if words[before] else anywhere)
        assert math.isclose(r.score, expected, abs_tol=0.0005 * r.n_tokens)
