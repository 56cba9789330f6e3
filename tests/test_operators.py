"""Table operators on small rows built here, including awkward ones, checked
against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tidyspark.operators.dedupe import dedupe_by_key, dedupe_rows, duplicate_count, duplicate_summary
from tidyspark.operators.metrics import group_share, pivot_sum, rank_groups, rounded_sum, share_of_total, top_k
from tidyspark.operators.quality import check_ranges, null_audit, profile_columns
from tidyspark.operators.rows import (
    delete_where,
    filter_date_range,
    filter_text,
    normalize_column_names,
)
from tidyspark.operators.upsert import rows_with_existing_key, rows_with_new_key, upsert


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedupe_ignores_case_and_accents_not_padding(spark):
    df = spark.createDataFrame([("Café", 1), ("cafe", 1), (" cafe", 1), ("CAFE", 2), (None, 3), (None, 3)],
                               "name string, n int")
    out = dedupe_rows(df)
    assert out.count() == 4
    kept = {r["name"] for r in out.filter(F.col("n") == 1).collect()}
    assert len(kept) == 2 and " cafe" in kept


def test_dedupe_is_stable_under_repartitioning(spark):
    data = [(f"Name{i % 7}", i % 3, None if i % 5 == 0 else f"x{i % 2}") for i in range(200)]
    df = spark.createDataFrame(data, "a string, b int, c string")
    first = rows(dedupe_rows(df, copies_col="copies"))
    again = rows(dedupe_rows(df.repartition(13), copies_col="copies"))
    assert first == again
    assert sum(r[-1] for r in first) == 200


def test_duplicate_summary_counts(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("b", 2), ("b", 2), ("b", 2), ("c", None)], "s string, n int")
    r = duplicate_summary(df).first()
    assert (r["total_rows"], r["groups"], r["duplicate_groups"], r["surplus_rows"]) == (6, 3, 2, 3)
    assert duplicate_count(df).first()["duplicate_rows"] == 2


def test_hot_group_of_copies_collapses(spark):
    hot = [("same", 1)] * 3000 + [(f"k{i}", i) for i in range(100)]
    df = spark.createDataFrame(hot, "s string, n int").repartition(8)
    assert dedupe_rows(df).count() == 101


def test_dedupe_by_key_keeps_first_in_order(spark):
    df = spark.createDataFrame([("1", "late", 5), ("1", "early", 2), ("2", "only", 9), (None, "n1", 4), (None, "n0", 1)],
                               "id string, v string, ord int")
    assert rows(dedupe_by_key(df, ["id"], "ord")) == sorted([("1", "early"), ("2", "only"), (None, "n0")], key=repr)


def test_upsert_replaces_whole_key_groups(spark):
    existing = spark.createDataFrame([("1", "old"), ("1", "old"), ("2", "old"), (None, "old")], "num string, v string")
    incoming = spark.createDataFrame([("1", "new"), ("3", "new"), ("3", "new"), (None, "new")], "num string, v string")
    out = Counter(tuple(r) for r in upsert(existing, incoming, ["num"]).collect())
    assert out == Counter({("2", "old"): 1, ("1", "new"): 1, ("3", "new"): 2, (None, "new"): 1})
    again = upsert(upsert(existing, incoming, ["num"]), incoming, ["num"])
    assert Counter(tuple(r) for r in again.collect()) == out


def test_updates_plus_inserts_equal_batch(spark):
    existing = spark.createDataFrame([("1",), ("1",), (None,)], "num string")
    batch = spark.createDataFrame([("1",), ("2",), (None,), (None,), ("2",)], "num string")
    upd = rows_with_existing_key(batch, existing, ["num"]).count()
    ins = rows_with_new_key(batch, existing, ["num"]).count()
    assert (upd, ins) == (3, 2)
    assert rows_with_new_key(batch, None, ["num"]).count() == 5


def test_share_of_total_twin(spark):
    # Interactions summing to 128 over the kept posts give the stored rates.
    values = [0, 1, 3, 5, 7, 9, 103]
    df = spark.createDataFrame([(float(v),) for v in values], "t double")
    got = dict((r["t"], r["rate"]) for r in share_of_total(df, "t", "rate", 4).collect())
    assert [got[float(v)] for v in (0, 1, 3, 5, 7, 9)] == [0.0, 0.7812, 2.3438, 3.9062, 5.4688, 7.0312]
    zero = spark.createDataFrame([(0.0,), (0.0,)], "t double")
    assert [r["rate"] for r in share_of_total(zero, "t", "rate").collect()] == [None, None]


def test_group_share_and_rank(spark):
    keys = ["a"] * 5 + ["b"] * 3 + ["c"] * 3 + ["d"] * 1 + [None] * 3
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    shares = {r["k"]: (r["n"], r["pct"]) for r in group_share(df, "k", "n", "pct").collect()}
    assert shares["a"] == (5, 33.33) and shares["d"] == (1, 6.67)
    ranks = {r["k"]: r["rk"] for r in rank_groups(df, "k", "n", "rk").collect()}
    assert ranks == {"a": 1, "b": 2, "c": 2, None: 2, "d": 5}


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)], "p string, s double")
    out = top_k(df, "p", {"total": F.sum("s")}, "total", 3, "rank").collect()
    assert [(r["rank"], r["p"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_pivot_sum_fills_gaps(spark):
    df = spark.createDataFrame([("p", "m2", 1.0), ("p", "m1", 2.0), ("p", "m1", 3.0), ("q", "m2", 4.0)],
                               "page string, metric string, value double")
    out = {r["page"]: (r["m1"], r["m2"]) for r in pivot_sum(df, ["page"], "metric", "value").collect()}
    assert out == {"p": (5.0, 1.0), "q": (0.0, 4.0)}
    assert pivot_sum(df, ["page"], "metric", "value").columns == ["page", "m1", "m2"]


def test_profile_and_null_audit(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 1.0), (None, 2.0), ("y", None)], "Name string, Value double")
    prof = {r["column_name"]: r for r in profile_columns(df).collect()}
    assert prof["Name"]["position"] == 1 and prof["Value"]["data_type"] == "double"
    assert prof["Name"]["null_count"] == 1 and prof["Name"]["row_count"] == 4 and prof["Name"]["duplicate_rows"] == 1
    audit = [(r["column_name"], r["null_count"], r["null_pct"]) for r in null_audit(df).collect()]
    assert sorted(audit) == [("Name", 1, 25.0), ("Value", 1, 25.0)]
    empty = profile_columns(df.limit(0)).collect()
    assert {(r["row_count"], r["duplicate_rows"]) for r in empty} == {(0, 0)}


def test_rows_operators(spark):
    df = spark.createDataFrame([(" Boxes Shipped ", 1)], "`x` string, `Sub-Category` int")
    assert normalize_column_names(df.toDF(" Boxes Shipped ", "Sub-Category")).columns == ["boxes_shipped", "sub-category"]
    ts = spark.createDataFrame([(dt.datetime(2025, 12, 31, 0, 0, 0),), (dt.datetime(2025, 12, 31, 0, 0, 1),), (None,)],
                               "t timestamp_ntz")
    assert filter_date_range(ts, "t", "2024-01-01", "2025-12-31").count() == 1
    txt = spark.createDataFrame([("CryptoCurrency",), ("crypto currency",), ("Crypto",), ("Fin",)], "i string")
    assert filter_text(txt, "i", "crypto", prefix=True).count() == 3
    nums = spark.createDataFrame([(1,), (None,), (-1,)], "n int")
    assert delete_where(nums, F.col("n") < 0).count() == 2
    assert check_ranges(nums, [F.col("n") < 0, F.col("n") > 120]).count() == 1


def test_named_inventory_operators(spark, scratch):
    import json

    from tidyspark.operators.metrics import count_by, distinct_values
    from tidyspark.operators.nested import NAMED_ITEM, flatten_named, read_json_pages
    from tidyspark.operators.quality import step_audit
    from tidyspark.operators.rows import drop_incomplete_rows, sort_rows

    df = spark.createDataFrame([("2024-01-01", None, "c"), (None, "Bill", "c"), (None, None, "c"), ("x", "y", None)],
                               "d string, t string, c string")
    assert drop_incomplete_rows(df, ["d", "t"], ["c"]).count() == 2
    assert [r["d"] for r in sort_rows(df, ["d"]).collect()][-1] is None
    assert step_audit(df, df.filter("c IS NOT NULL"), "category").first()["rows_removed"] == 1
    assert {tuple(r) for r in count_by(df, ["c"]).collect()} == {("c", 3), (None, 1)}
    words = spark.createDataFrame([("Crypto",), ("crypto",), ("Fin",), (None,)], "i string")
    assert [tuple(r) for r in distinct_values(words, "i", ignore_case_accents=True).collect()] == [
        (None, 1), ("Crypto", 2), ("Fin", 1)]
    # Made-up landed response pages: one with items, one error page.
    folder = os.path.join(scratch, "pages", "page_id=7")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.json"), "w") as fh:
        fh.write(json.dumps({"data": [{"id": "1", "name": "A"}, {"id": "2"}], "paging": {}}) + "\n")
        fh.write(json.dumps({"error": {"message": "limit", "code": 4}}) + "\n")
    items = read_json_pages(spark, os.path.join(scratch, "pages"), NAMED_ITEM, parent="page_id")
    got = sorted(tuple(r) for r in flatten_named(items, keep=["parent_id"]).collect())
    assert got == [("7", "1", "A"), ("7", "2", "")]


def test_hot_keys_keep_results_whole(spark):
    """One key holds a third of the rows on every join and grouping input."""
    from tidyspark.operators.nested import attach_parent

    n = 3000
    children = spark.createDataFrame([("hot" if i % 3 == 0 else f"p{i % 50}", i) for i in range(n)],
                                     "page_id string, post int").repartition(8)
    parents = spark.createDataFrame([("hot", "Hot Page")] + [(f"p{i}", f"Page {i}") for i in range(50)]
                                    + [("hot", "Hot Page Renamed")], "id string, name string")
    joined = attach_parent(children, parents, "page_id", "id", "name", "page_name")
    assert joined.count() == n + n // 3
    batch = spark.createDataFrame([(None if i % 3 == 0 else str(i % 7), i) for i in range(n)], "num string, v int")
    existing = spark.createDataFrame([(None, -1)] * 500 + [("1", -2)], "num string, v int")
    out = upsert(existing, batch, ["num"])
    assert out.count() == n and out.filter(F.col("v") < 0).count() == 0
    firsts = dedupe_by_key(batch.withColumn("ord", F.col("v")), ["num"], "ord")
    assert {(r["num"], r["v"]) for r in firsts.collect()} == {(None, 0)} | {(str(k), min(i for i in range(n) if i % 3 and i % 7 == k)) for k in range(7)}


def test_projection_and_inspection_operators(spark):
    from tidyspark.operators.dedupe import find_duplicates, number_duplicates
    from tidyspark.operators.quality import head_rows
    from tidyspark.operators.rows import cast_columns, drop_columns, select_columns

    df = spark.createDataFrame([("1", "Café", 2), ("2", "cafe", 2), ("3", "tea", 1)], "a string, `b c` string, n int")
    assert select_columns(df, ["b c", "a"]).columns == ["b c", "a"]
    assert drop_columns(df, ["n", "absent"]).columns == ["a", "b c"]
    assert dict(cast_columns(df, {"a": "int"}).dtypes)["a"] == "int"
    numbered = number_duplicates(df, ["b c", "n"])
    assert sorted(r["row_num"] for r in numbered.collect()) == [1, 1, 2]
    assert find_duplicates(df, ["b c", "n"]).count() == 1
    assert [r["a"] for r in head_rows(df, 2, [F.col("a").desc()]).collect()] == ["3", "2"]


def test_rows_that_only_look_alike_are_no_duplicates(spark):
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 1)
    kind = "at timestamp, n double, x string, y string, z array<string>"
    rows = [(at, 0.0, "a", "b1:c", ["a", None]), (at, -0.0, "A", "b1:c", ["a", None]), (at + dt.timedelta(microseconds=1), 0.0, "a", "b1:c", ["a", None]),
            (at, 0.0, "a1:b", "c", ["a", None]), (at, 0.0, None, "b1:c", ["a", None]), (at, 0.0, "-", "b1:c", ["a", None]), (at, 0.0, "a", "b1:c", ["a-"]), (at, 0.0, "a", "b1:c", None)]
    df = spark.createDataFrame(rows, kind)
    assert dedupe_rows(df).count() == 7
    assert duplicate_count(df).first().duplicate_rows == 0
    assert duplicate_count(df, ["at", "n"]).first().duplicate_rows == 6


def test_sums_take_any_amount_and_metrics_any_name(spark):
    df = spark.createDataFrame([("p", "date", 1.0), ("p", "date", 2.0), ("p", "Fans", 1e37), ("q", "date", 0.1)], "date string, metric string, value double")
    wide = pivot_sum(df, ["date"], "metric", "value")
    assert wide.columns == ["date", "Fans", "date"]
    assert sorted(tuple(r) for r in wide.collect()) == [("p", 1e37, 3.0), ("q", 0.0, 0.1)]
    total = df.groupBy("date").agg(rounded_sum("value").alias("total")).orderBy("date").collect()
    assert [r.total for r in total] == [1e37, 0.1]
