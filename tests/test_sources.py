"""Readers, writers and versioned tables round-trip through fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidyspark.sources import (
    VersionedTable,
    export_dataset,
    read_csv,
    read_csv_as_text,
    read_optional,
    read_written_csv,
    stage_table,
    write_csv,
)


def test_csv_round_trip_keeps_values(spark, scratch):
    rows = [
        ("multi\nline \"quoted\" text", "", 1.5, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (None, "  padded  ", 1e22, None, None),
        ("comma, inside", "x", -0.1, dt.date(1999, 12, 31), dt.datetime(2025, 12, 31, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c double, d date, t timestamp_ntz")
    path = write_csv(df, os.path.join(scratch, "out"))
    back = read_written_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_empty_input_still_writes_header(spark, scratch):
    df = spark.createDataFrame([], "post_id string, likes double")
    path = write_csv(df, os.path.join(scratch, "empty"))
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv")]
    assert any(t.startswith("post_id,likes") for t in texts)
    assert read_csv(spark, path, df.schema).count() == 0


def test_latin1_multiline_csv(spark, scratch):
    path = os.path.join(scratch, "latin.csv")
    with open(path, "wb") as fh:
        fh.write('Row ID,Customer Name,Note\n1,"Ren\xe9e",plain\n2,"Jos\xe9","two\nlines"\n'.encode("latin-1"))
    df = read_csv(spark, path, "`Row ID` long, `Customer Name` string, Note string", encoding="latin-1")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, "Renée", "plain"), (2, "José", "two\nlines")]


def test_text_read_masks_null_tokens(spark, scratch):
    path = os.path.join(scratch, "ledger.csv")
    with open(path, "w") as fh:
        fh.write("category,name\nN/A,Nan\n   ,nan\n Sales ,#N/A\n")
    got = [tuple(r) for r in read_csv_as_text(spark, path).collect()]
    assert got == [(None, "Nan"), (None, None), (" Sales ", None)]


def test_read_optional(spark, scratch):
    assert read_optional(spark, os.path.join(scratch, "missing.parquet"), "a int") is None
    header_only = os.path.join(scratch, "h.csv")
    with open(header_only, "w") as fh:
        fh.write("a,b\n")
    assert read_optional(spark, header_only, "a string, b string", fmt="csv").count() == 0


def test_versioned_table_publishes_and_survives_failure(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.read() is None
    table.publish(spark.range(3), "first")
    assert table.read().count() == 3
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        table.publish(bad, "second")
    assert table.read().count() == 3
    table.publish(spark.range(7), "third")
    assert table.read().count() == 7 and table.find("third") is not None and table.find("second") is None


def test_export_replaces_or_adds(spark, scratch):
    folder = os.path.join(scratch, "exports")
    export_dataset(spark.range(2), folder, "ledger")
    export_dataset(spark.range(3), folder, "ledger")
    assert spark.read.option("header", True).csv(os.path.join(folder, "ledger")).count() == 3
    path = export_dataset(spark.range(4), folder, "ledger", overwrite=False, run_id="r1")
    assert path.endswith("ledger-r1")
    assert sorted(os.listdir(folder)) == ["ledger", "ledger-r1"]


def test_stage_table_cuts_lineage(spark, scratch):
    staged = stage_table(spark.range(10).withColumn("x", F.col("id") * 2), os.path.join(scratch, "stage"))
    assert staged.count() == 10
    assert "Scan parquet" in staged._jdf.queryExecution().executedPlan().toString()


def test_read_table_with_and_without_query(spark, scratch):
    from tidyspark.sources import read_table

    path = os.path.join(scratch, "t.parquet")
    spark.range(10).withColumn("even", (F.col("id") % 2) == 0).write.parquet(path)
    assert read_table(spark, path).count() == 10
    got = read_table(spark, path, query="SELECT count(*) AS n FROM ledger WHERE even", view="ledger").first()["n"]
    assert got == 5
