"""Lines that many documents share go; everything else stays as it was."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tidyspark.llm.common_lines import without_common_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def plainly(texts, min_documents, min_chars):
    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for lines in split for k in {key(x) for x in lines})
    kept = [[x for x in lines if len(key(x)) < min_chars or found[key(x)] < min_documents] for lines in split]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(split, kept)]


@settings(max_examples=12, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text("aAÉé \n\n\t\r\x0b\x85 ", max_size=12)), min_size=1, max_size=30), min_chars=st.integers(0, 2))
def test_equals_plain_version(spark, texts, min_chars):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i long, text string, lines string").repartition(3)
    rows = without_common_lines(docs, 3, min_chars).orderBy("i").collect()
    assert [tuple(r.lines) for r in rows] == plainly(texts, 3, min_chars)


def test_repeated_rows_long_texts_and_empty_tables(spark):
    long = "\n".join(["Menu", *(f"line {i}" for i in range(50_000)), "menu "])
    texts = [long, long, "menu", "Menu\nown", None]
    docs = spark.createDataFrame([(1, t) for t in texts], "key long, text string")
    found = without_common_lines(docs, 3, into="place")
    assert sorted(tuple(r.place) for r in found.collect()) == sorted(plainly(texts, 3, 1))
    assert found.columns == ["key", "text", "place"]
    assert without_common_lines(docs.where("false"), 3).collect() == []
