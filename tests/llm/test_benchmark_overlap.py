"""Matches equal a search of every window in every document."""

import random
import re

from tidyspark.llm import benchmark_overlap as B


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_search(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        other = split(item_text)
        n = min(window, len(other))
        for i in range(len(other) - n + 1 if other else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == other[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), found


def test_equals_search(spark, monkeypatch):
    rng = random.Random(3)
    item = lambda n: " ".join(rng.choices(["red", "Blue", "é", "x1", "fox", "sun"], k=n))
    items = [(1, item(30)), (2, item(30)), (2, item(4)), (3, ""), (4, None), (5, "?!"), (6, item(9))]
    texts = [None, "", "no match here", *(item(rng.randint(1, 60)) for _ in range(60)), items[0][1].upper().replace(" ", ", "),
             f"{item(40)} {items[1][1][10:90]} {item(5)} {items[1][1]}", items[0][1], items[0][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, overlap string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (8 << 20, 1):
        monkeypatch.setattr(B, "BLOCK_BYTES", block)
        found = B.with_overlap(docs, benchmark, window=6).select("doc_id", "overlap", B.words_covered("overlap.matches").alias("n"))
        for r in found.collect():
            assert (r.overlap.n_words, r.n, {m.item for m in r.overlap.matches}) == by_search(texts[r.doc_id], items, 6)
            for m in r.overlap.matches:
                words = split(texts[r.doc_id])[m.doc_word : m.doc_word + m.words]
                assert any(words == split(t)[m.item_word : m.item_word + m.words] for i, t in items if str(i) == m.item)
    assert B.with_overlap(docs, benchmark.where("false")).select(B.words_covered("overlap.matches").alias("n")).distinct().collect() == [(0,)]
    assert B.with_overlap(docs.where("false"), benchmark).collect() == []
