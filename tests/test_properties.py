"""Properties: text cleaning agrees with Python's own string methods on
generated text, and deduplication is idempotent and order independent."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyspark.functions.text import WHITESPACE, normalize_text, strip, title
from tidyspark.operators.dedupe import dedupe_rows

LATIN = st.characters(min_codepoint=0x20, max_codepoint=0x24F, blacklist_categories=("Cs",))
TEXT = st.text(alphabet=st.one_of(LATIN, st.sampled_from(WHITESPACE + "'-3.‎")), max_size=24)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=5, derandomize=True, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_strip_and_title_agree_with_python(spark, values):
    assert spark_values(spark, values, strip) == [v.strip() for v in values]
    assert spark_values(spark, values, title) == [v.title() for v in values]
    expected = [" ".join(v.strip().title().split()) if v.strip() else "" for v in values]
    got = spark_values(spark, values, normalize_text)
    assert [" ".join(g.split()) for g in got] == expected


@settings(max_examples=4, derandomize=True, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Café", "cafe", "CAFE", " cafe", None, "tea"]),
                          st.one_of(st.none(), st.integers(0, 3))), min_size=1, max_size=60))
def test_dedupe_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, "s string, n int")
    once = sorted((tuple(r) for r in dedupe_rows(df).collect()), key=repr)
    twice = sorted((tuple(r) for r in dedupe_rows(dedupe_rows(df)).collect()), key=repr)
    shuffled = sorted((tuple(r) for r in dedupe_rows(df.repartition(5)).collect()), key=repr)
    assert once == twice == shuffled
    folded = {(None if s is None else s.lower().replace("é", "e"), n) for s, n in rows}
    assert len(once) == len(folded)
