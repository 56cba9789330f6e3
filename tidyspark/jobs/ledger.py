"""Ledger jobs over ``ledger_raw.parquet`` (one raw export, all text) and
``ledger_target.parquet`` (the warehouse ledger).

Loads publish their lines under the shared folder named by
``spark.checkpoint.dir``; the given target table is what the first load starts
from and is never written to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidyspark.plans import ledger as plan
from tidyspark.session import work_path
from tidyspark.sources.files import path_exists, stage_table, write_csv
from tidyspark.sources.tables import FILE_ORDER, read_landed, read_named, read_named_ordered, table_path
from tidyspark.sources.versioned import VersionedTable


def load_time(now: dt.datetime | None = None) -> dt.datetime:
    """The given load time in UTC, or the current UTC time to the second."""
    if now is None:
        return dt.datetime.now(dt.UTC).replace(microsecond=0, tzinfo=None)
    return now.astimezone(dt.UTC).replace(tzinfo=None) if now.tzinfo else now


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "ledger_raw")


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "ledger_target")


def _existing(spark: SparkSession, folder: str) -> DataFrame | None:
    """The warehouse ledger, or None when it does not exist yet (a first
    load); any other read error propagates."""
    path = table_path(folder, "ledger_target")
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    return plan.clean_ledger(_raw(spark, folder))


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ledger export, every surviving line kept."""
    return _batch(spark, folder)


def clean_ledger_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned export with one line per number and a two-level account split."""
    return plan.clean_ledger_keyed(read_named_ordered(spark, folder, "ledger_raw"), FILE_ORDER)


def ledger_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the cleaned ledger that still hold nulls, most first."""
    return plan.null_audit_of(_batch(spark, folder))


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, date range, cent total and distinct counts of the cleaned ledger."""
    return plan.summary(_batch(spark, folder))


def ledger_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts around each cleaning step and unparsed dates."""
    return plan.cleaning_audit(_raw(spark, folder))


def approx_ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger summary with sketched distinct counts."""
    return plan.approx_summary(_batch(spark, folder))


def ledger_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ledger lines and cent totals per month, category and territory."""
    return plan.monthly_totals(_batch(spark, folder))


def ledger_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the cleaned batch splits into updates and inserts."""
    return plan.load_counts(_batch(spark, folder), _existing(spark, folder))


def ledger_rows_to_update(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned batch lines whose number already exists in the warehouse."""
    return plan.rows_to_update(_batch(spark, folder), _existing(spark, folder))


def ledger_rows_to_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned batch lines whose number is new to the warehouse."""
    return plan.rows_to_insert(_batch(spark, folder), _existing(spark, folder))


def load_ledger(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                table_root: str | None = None) -> DataFrame:
    """Clean the raw export, stamp it and upsert it into the warehouse ledger;
    return the ledger after the load. The target table is not written to: the
    load keeps its lines beside it."""
    table = VersionedTable(spark, table_root or work_path(spark, "ledger", "warehouse"))
    seed = _existing(spark, folder)
    batch = stage_table(_batch(spark, folder), work_path(spark, "ledger", "batch"))  # counting and stamping read it again
    plan.load_job(table, batch, load_time(now), seed=seed)
    out = plan.loaded(table, seed)
    return out if out is not None else spark.createDataFrame([], plan.WAREHOUSE_SCHEMA)


def export_ledger(spark: SparkSession, folder: str, export_folder: str | None = None, name: str = "ledger",
                  query: str | None = None, overwrite: bool = True) -> DataFrame:
    """Export the warehouse ledger (or a query over ``ledger_target``) as a
    named CSV dataset and return what the CSV reads back as."""
    dest = export_folder or work_path(spark, "exports")
    return plan.export_table(spark, _target(spark, folder), dest, name, query=query, overwrite=overwrite)


def ledger_replay_by_month(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                           table_root: str | None = None) -> DataFrame:
    """Replay the cleaned export month by month into the warehouse ledger;
    rerunning with the same ``table_root`` resumes after the last published
    month."""
    root = table_root or work_path(spark, "ledger", "replay")
    table = VersionedTable(spark, f"{root}/table")
    final = plan.replay_by_month(spark, _batch(spark, folder), table, load_time(now), _existing(spark, folder),
                                 f"{root}/batches")
    return final if final is not None else spark.createDataFrame([], plan.WAREHOUSE_SCHEMA)


def run_clean_ledger(spark: SparkSession, folder: str, out_dir: str, keyed: bool = False) -> dict[str, DataFrame]:
    """The cleaning job: clean the landed export (Parquet or headed CSV) and
    write the cleaned lines, their null audit and their summary as headed CSV.
    ``keyed`` keeps the first line of each number. A missing export fails."""
    raw = read_landed(spark, folder, "ledger_raw", ordered=keyed)
    if raw is None:
        raise FileNotFoundError(f"no ledger_raw export in {folder}")
    out = out_dir.rstrip("/")
    found = plan.clean_job(spark, raw, f"{out}/cleaned", keyed, FILE_ORDER)
    for name in ("null_audit", "summary"):
        write_csv(found[name], f"{out}/{name}")
    return found


def ledger_restated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose lines or total the new export would change, for review before loading it."""
    existing = _existing(spark, folder)
    return plan.restated_transactions(spark.createDataFrame([], plan.WAREHOUSE_SCHEMA) if existing is None else existing, _batch(spark, folder))


def merge_ledger_loads(spark: SparkSession, folder: str, now: dt.datetime | None = None, table_root: str | None = None) -> DataFrame:
    """Replay the cleaned export month by month and merge its loads into a
    snapshot halfway and at the end; return the ledger as read from the last."""
    root = table_root or work_path(spark, "ledger", "merged")
    final = plan.replay_by_month(spark, _batch(spark, folder), VersionedTable(spark, f"{root}/table"), load_time(now) if now else None,
                                 _existing(spark, folder), f"{root}/batches", merges=2)
    return final if final is not None else spark.createDataFrame([], plan.WAREHOUSE_SCHEMA)


def run_csv_to_warehouse(spark: SparkSession, folder: str, out_dir: str, export_folder: str | None = None, now: dt.datetime | None = None,
                         table_root: str | None = None) -> plan.FlowReport:
    """The whole ledger job: take the export ``ledger_raw.csv`` as it landed in
    ``export_folder`` (by default ``folder``), clean it, load it into the
    warehouse ledger of ``folder``, and export the result. Writes the cleaned
    stage, its null audit and summary, and the ledger as headed CSV."""
    landed = read_landed(spark, export_folder or folder, "ledger_raw")
    if landed is None:
        raise FileNotFoundError(f"no ledger_raw export in {export_folder or folder}")
    out = out_dir.rstrip("/")
    table = VersionedTable(spark, table_root or f"{out}/warehouse")
    report = plan.csv_to_warehouse(spark, landed, table, _existing(spark, folder), load_time(now), out)
    write_csv(report.null_audit, f"{out}/null_audit")
    write_csv(report.summary, f"{out}/summary")
    return report


def ledger_account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit and loss of the warehouse ledger with subtotals per account level and the year to date."""
    return plan.account_rollup(_target(spark, folder))
