"""Merging ledger loads, and the flow from a CSV export to the warehouse."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from tidyspark.jobs import ledger as jobs
from tidyspark.plans import ledger
from tidyspark.sources.tables import read_named
from tidyspark.sources.versioned import VersionedTable

NOW = dt.datetime(2026, 1, 15, 8, 30)


def lines_of(df):
    return Counter(tuple(r) for r in df.collect())


def batch(spark, *lines):
    rows = [("Income", dt.date(2024, 1, 1), "Bill", num, "A", None, None, memo, None, 1.0, None) for num, memo in lines]
    return spark.createDataFrame(rows, ledger.LEDGER_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_ledger_equals_the_replayed_one(spark, data_dir, scratch, scale):
    folder = os.path.join(data_dir, scale)
    merged = jobs.merge_ledger_loads(spark, folder, now=NOW, table_root=scratch)
    assert lines_of(merged) == lines_of(jobs.ledger_replay_by_month(spark, folder, now=NOW))
    versions = VersionedTable(spark, f"{scratch}/table").versions()
    snapshots = [i for i, v in enumerate(versions) if v.label == ledger.SNAPSHOT]
    assert len(snapshots) == 2 and snapshots[-1] == len(versions) - 1
    assert {f.split("/")[-2] for f in merged.inputFiles()} == {os.path.basename(versions[-1].path)}
    assert lines_of(jobs.merge_ledger_loads(spark, folder, now=NOW, table_root=scratch)) == lines_of(merged)
    assert len(VersionedTable(spark, f"{scratch}/table").versions()) == len(versions)


def test_reads_open_the_snapshot_and_later_loads_only(spark, scratch):
    table = VersionedTable(spark, scratch)
    seed = ledger.stamp_batch(batch(spark, ("0", "seed"), ("1", "seed")), NOW)
    for i in range(12):
        ledger.load_job(table, batch(spark, ("1", f"load {i}"), ("1", f"load {i}"), (None, f"load {i}")), NOW, seed, f"l{i}", report=False)
    report = ledger.merge_loads(table, seed)
    assert (report.loads, report.rows) == (12, 4)
    assert ledger.merge_loads(table, seed).loads == 0
    ledger.load_job(table, batch(spark, (None, "last")), NOW, seed, "last", report=False)
    found = ledger.loaded(table, None)  # the seed is not needed any more
    assert Counter((r.num, r.memo_description) for r in found.collect()) == {("0", "seed"): 1, ("1", "load 11"): 2, (None, "last"): 1}
    assert {f.split("/")[-2][:9] for f in found.inputFiles()} == {"v00000013", "v00000014"}
    earlier = ledger.loaded(table, seed, upto="l3")
    assert Counter((r.num, r.memo_description) for r in earlier.collect()) == {("0", "seed"): 1, ("1", "load 3"): 2, (None, "load 3"): 1}


def test_failed_merge_changes_nothing(spark, scratch, monkeypatch):
    table = VersionedTable(spark, scratch)
    ledger.load_job(table, batch(spark, ("1", "kept")), NOW, report=False)
    before = lines_of(ledger.loaded(table, None))
    broken = ledger.loaded(table, None).selectExpr("* except (amount)", "assert_true(false) is null as amount")
    monkeypatch.setattr(ledger, "loaded", lambda *a: broken)
    with pytest.raises(Exception):
        ledger.merge_loads(table, None)
    monkeypatch.undo()
    assert lines_of(ledger.loaded(table, None)) == before and len(table.versions()) == 1
    assert ledger.merge_loads(table, None).rows == 1


def test_csv_export_to_warehouse(spark, scratch):
    # The export is made up for the test.
    header = "Category,Transaction Date,Transaction Type,Num,Name,Territory,Class Full Name,Memo Description,Item Split Account,Amount,Balance"
    lines = ['none such,1/2/2024,bill,007,"  nan ",west,NA,"first line\nsecond, ""quoted""  line",4100 A:B,"(1,000.50)",-',
             "income,2024-01-05,,,Nan,,,,,5,", "income,2024-01-05,,,Nan,,,,,5,", ",1/2/2024,bill,008,,,,,,1,"]
    text = "\n".join([header, *lines, ""])
    path = os.path.join(scratch, "ledger_raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    report = jobs.run_csv_to_warehouse(spark, scratch, os.path.join(scratch, "out"), now=NOW)
    stamps = ("2024-01-02 to 2024-01-05", NOW)
    plain = ("Income", dt.date(2024, 1, 5), None, None, "Nan", None, None, None, None, 5.0, None, *stamps)
    assert lines_of(report.ledger) == {
        ("None Such", dt.date(2024, 1, 2), "Bill", "007", "Nan", "WEST", None, 'first line\nsecond, "quoted"  line', "4100 A:B", -1000.5, None, *stamps): 1, plain: 2}
    assert (report.load.update_rows, report.load.insert_rows, report.summary.first().total_rows) == (0, 3, 3)
    with open(path, encoding="utf-8") as f:
        assert f.read() == text
    assert {"cleaned", "ledger", "null_audit", "summary", "warehouse"} <= set(os.listdir(os.path.join(scratch, "out")))
    with pytest.raises(FileNotFoundError):
        jobs.run_csv_to_warehouse(spark, os.path.join(scratch, "none"), scratch)
