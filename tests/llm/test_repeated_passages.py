"""Kept words equal those of a search through all windows."""

import random
import re

import pytest

from tidyspark.llm.repeated_passages import without_repeats


def by_search(docs, size):
    first = {}
    split = [(i if i is not None else float("inf"), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    for i, words in split:
        for a in range(len(words) - size + 1):
            run = tuple(words[a : a + size])
            first[run] = min(first.get(run, i), i)
    out = []
    for (i, words), (given, _) in zip(split, docs):
        gone = {a + k for a in range(len(words) - size + 1) if first[tuple(words[a : a + size])] < i for k in range(size)}
        out.append((str(given), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("size", [6, 10])
def test_equals_search(spark, size):
    rng = random.Random(size)
    text = lambda n: rng.choice([" ", "\n", "  "]).join(f"W{rng.randint(0, 400)}é" for _ in range(n))
    shared = [text(n) for n in (size - 1, size, size + 1, 3 * size)]
    docs = [(i, " ".join([text(rng.randint(0, 30)), rng.choice(shared), text(rng.randint(0, 30)), rng.choice(shared)])) for i in range(60)]
    docs += [(60, docs[5][1]), (61, docs[5][1]), (61, docs[5][1]), (None, docs[5][1]), (None, None), (62, ""), (63, "same " * 40), (2, "same " * 30), (64, text(300))]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int")
    assert sorted((str(r[0]), *r[1:]) for r in without_repeats(frame, size).collect()) == by_search(docs, size)
    assert without_repeats(frame.where("false"), size).collect() == []
