"""Codes and whitened vectors equal plain numpy versions."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tidyspark.llm import vector_codes, whitening

BAD = [None, [], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [0.0, math.inf, 0.0, 0.0]]


def table(spark, vectors, ids=None):
    rows = [(i if ids is None else ids[i], v, f"x{i}") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string").repartition(5)


def made(n, d, seed):
    """Rounded, so that some vectors are equal and distances tie."""
    return np.round(np.random.default_rng(seed).normal(size=(n, d)), 1).tolist()


def lloyd(x, parts, entries, rounds):
    """Plain integers throughout."""
    cut = [[v[p * len(v) // parts : (p + 1) * len(v) // parts] for v in x] for p in range(parts)]
    books = [list(c[:entries]) for c in cut]

    def near(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for c, book in zip(cut, books):
            entry = [near(v, book)[1] for v in c]
            for e in set(entry):
                members = [v for v, k in zip(c, entry) if k == e]
                book[e] = [sum(col) // len(members) for col in zip(*members)]
    found = [[near(v, book) for v in c] for c, book in zip(cut, books)]
    return [([f[i][1] for f in found], sum(f[i][0] for f in found)) for i in range(len(x))], books


def test_codes_equal_plain_lloyd(spark):
    vectors = made(300, 4, 1)
    coded, books = vector_codes.encode(table(spark, vectors + BAD), parts=2, entries=8, rounds=3)
    expected, expected_books = lloyd([[math.floor(1024 * c) for c in v] for v in vectors], 2, 8, 3)
    assert {r.about.vec_id: (r.codes, r.error) for r in coded.collect()} == dict(enumerate(expected))
    assert books.tolist() == expected_books


def test_codes_of_one_hot_vector_and_repeated_ids(spark):
    vectors = [[1.0, 2.0, 3.0, 4.0]] * 500 + made(100, 4, 2)
    coded, _ = vector_codes.encode(table(spark, vectors, [None] * 300 + [7] * 300), parts=2, entries=4, rounds=2)
    rows = coded.collect()
    assert Counter(r.about.codes for r in rows) == Counter(f"x{i}" for i in range(600))
    assert len({tuple(r.codes) for r in rows if int(r.about.codes[1:]) < 500}) == 1


def test_few_and_no_vectors(spark):
    coded, books = vector_codes.encode(table(spark, [[1.0, 2.0, 3.0, 4.0], *BAD]), entries=256)
    assert [(r.codes, r.error) for r in coded.collect()] == [([0, 0, 0, 0], 0)] and books.shape == (4, 1, 1)
    assert vector_codes.encode(table(spark, BAD))[0].collect() == []
    white, fit = whitening.whiten(table(spark, BAD))
    assert white.collect() == [] and fit["n"] == 0


def test_large_components_stay_exact():
    parts, book = np.array([[2**29, -(2**29)]]), np.array([[-(2**29), 2**29], [2**29 - 1, 0]])
    assert [v.tolist() for v in vector_codes.nearest(parts, book)] == [[1], [1 + 2**58]]
    with pytest.raises(ValueError):
        vector_codes.nearest(parts * 4, book)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_equals_plain_version(spark, weigh_copies):
    vectors = made(200, 5, 3) + [[0.5, 1.0, -1.0, 2.0, 0.0]] * 90
    x = np.floor(64 * np.array(vectors)) + 1_000_000
    fit_on = x if weigh_copies else np.unique(x, axis=0)
    n, mean = len(fit_on), fit_on.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit_on.T, bias=True))
    expected = ((x - mean) @ axes / np.sqrt(values))[:, ::-1][:, :3]
    white, fit = whitening.whiten(table(spark, vectors + BAD), components=3, weigh_copies=weigh_copies)
    rows = {r.about.vec_id: r for r in white.collect()}
    assert sorted(rows) == list(range(len(vectors)))
    found = np.array([rows[i].whitened for i in range(len(vectors))])
    assert np.allclose(found, expected * np.sign(found[0] * expected[0]), atol=1e-8)
    assert fit["n"] == n and np.allclose(fit["explained"], values[::-1][:3] / values.sum()) and fit["identity_error"] < 1e-9
    sums = [int(c) for c in fit_on.sum(axis=0)]
    assert all(rows[i].deviation == Decimal(sum((n * int(c) - s) ** 2 for c, s in zip(v, sums))) for i, v in enumerate(x))


def test_components_without_variance_are_null(spark):
    white, fit = whitening.whiten(table(spark, [[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [2.0, 4.0, 0.0]]))
    assert sorted((abs(round(r.whitened[0], 6)), r.whitened[1], r.whitened[2]) for r in white.collect()) == [(1.0, None, None)] * 3
    assert fit["n"] == 2 and fit["identity_error"] < 1e-9
