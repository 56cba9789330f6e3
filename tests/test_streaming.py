"""Streaming jobs over tables split into several arriving files: after the
whole stream the sink equals the batch result, whatever the arrival order,
and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tidyspark.functions.collation import comparison_key
from tidyspark.plans import admissions, ledger, social
from tidyspark.sources.tables import read_named
from tidyspark.streaming import jobs

NOW = dt.datetime(2026, 1, 15, 8, 30, 0)


def land(df, folder, name, parts):
    """Write ``df`` as ``<folder>/<name>.parquet``, a folder of ``parts`` files."""
    path = os.path.join(folder, f"{name}.parquet")
    df.repartition(parts).write.mode("append").parquet(path)
    return path


def folded(df):
    types = {f.name: f.dataType for f in df.schema.fields}
    return Counter(tuple(r) for r in df.select(*[comparison_key(F.col(c), types[c]) for c in df.columns]).collect())


def test_admissions_dedupe_stream_equals_batch_and_restarts(spark, data_dir, scratch):
    raw = read_named(spark, os.path.join(data_dir, "sf0.001"), "admissions")
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "state")
    land(raw.filter(F.col("age") % 2 == 0), src, "admissions", 2)
    jobs.stream_admissions_dedupe(spark, src, root)
    land(raw.filter((F.col("age") % 2 != 0) | F.col("age").isNull()), src, "admissions", 2)
    got = jobs.stream_admissions_dedupe(spark, src, root)
    expected = admissions.clean_admissions(raw)
    assert got.count() == expected.count()
    assert folded(got) == folded(expected)
    again = jobs.stream_admissions_dedupe(spark, src, root)
    assert again.count() == expected.count()


def test_page_posts_stream_waits_for_late_listings(spark, data_dir, scratch):
    responses = read_named(spark, os.path.join(data_dir, "sf0.001"), "api_pages")
    src = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    land(responses.filter(F.col("endpoint") != "pages"), src, "api_pages", 3)
    assert jobs.stream_extract_page_posts(spark, src, state).count() == 0
    land(responses.filter(F.col("endpoint") == "pages"), src, "api_pages", 1)
    got = jobs.stream_extract_page_posts(spark, src, state)
    expected = social.extract_page_posts(responses)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())
    # Made up: a listed page gets a second name, which all its posts show as well.
    page = expected.first().page_id
    body = f'{{"data": [{{"id": "{page}", "name": "Second name"}}]}}'
    renamed = responses.filter(F.col("endpoint") == "pages").limit(1).withColumn("body", F.lit(body))
    land(renamed, src, "api_pages", 1)
    expected = Counter(tuple(r) for r in social.extract_page_posts(responses.unionByName(renamed)).collect())
    for _ in range(2):  # the second run is a restart without new files
        assert Counter(tuple(r) for r in jobs.stream_extract_page_posts(spark, src, state).collect()) == expected


def test_engagement_stream_equals_batch(spark, data_dir, scratch):
    posts = read_named(spark, os.path.join(data_dir, "sf0.001"), "page_posts")
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "state")
    land(posts, src, "page_posts", 3)
    got = jobs.stream_page_engagement_summary(spark, src, root)
    expected = social.page_engagement_summary(posts)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    again = jobs.stream_page_engagement_summary(spark, src, root)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in expected.collect())


def test_ledger_stream_is_successive_loads(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    raw = read_named(spark, folder, "ledger_raw")
    target = read_named(spark, folder, "ledger_target")
    src = os.path.join(scratch, "src")
    first = raw.filter(F.col("num").isNull() | (F.length("num") % 2 == 0))
    second = raw.subtract(first)
    land(first, src, "ledger_raw", 1)
    land(target, src, "ledger_target", 1)
    root = os.path.join(scratch, "state")
    jobs.stream_ledger_upserts(spark, src, now=NOW, root=root)
    land(second, src, "ledger_raw", 1)
    got = jobs.stream_ledger_upserts(spark, src, now=NOW, root=root)
    step = ledger.load(target, ledger.clean_ledger(first), NOW)
    expected = Counter(tuple(r) for r in ledger.load(step, ledger.clean_ledger(second), NOW).collect())
    assert Counter(tuple(r) for r in got.collect()) == expected
    rerun = jobs.stream_ledger_upserts(spark, src, now=NOW, root=root)
    assert Counter(tuple(r) for r in rerun.collect()) == expected


def test_lines_of_one_export_add_up_whenever_they_land(spark, scratch):
    # Made-up ledger lines: number 7 has lines in three files of one export, then a later export replaces it.
    columns = ("category", "transaction_date", "transaction_type", "num", "name", "territory", "class_full_name", "memo_description", "item_split_account", "amount", "balance")
    line = lambda num, amount: ("Income", "1/2/2024", "Invoice", num, "Jo", "west", "A", "memo", "4100 Revenue", amount, "1")
    raw = lambda *rows: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    amounts = lambda: sorted((r.num, r.amount) for r in jobs.stream_ledger_upserts(spark, src, now=NOW, root=state).collect())
    path = land(raw(line("7", "1"), line("8", "5")), src, "ledger_raw", 1)
    land(raw(line("7", "2")), src, "ledger_raw", 1)
    assert amounts() == [("7", 1.0), ("7", 2.0), ("8", 5.0)]
    land(raw(line("7", "3")), src, "ledger_raw", 1)
    assert amounts() == [("7", 1.0), ("7", 2.0), ("7", 3.0), ("8", 5.0)] == amounts()
    raw(line("7", "9")).write.parquet(f"{path}/later")
    assert amounts() == [("7", 9.0), ("8", 5.0)]
    land(raw(line("7", "4"), line("9", "6")), src, "ledger_raw", 1)
    assert amounts() == [("7", 9.0), ("8", 5.0), ("9", 6.0)]
