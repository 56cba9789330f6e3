"""Accounting ledger: clean one raw export, audit it, and upsert it into the
warehouse ledger by transaction number.

Cleaning is row-local (one projection and two filters), so it streams
through the scan without a shuffle. Loading is group replacement: every
warehouse row whose ``num`` arrives in the batch is removed and every batch
row is appended, with null numbers forming one group. A load writes only its
own lines, as a new part that counts once its write commits. The ledger is the
starting table plus, for each number, the lines of its latest load. Merging
writes that ledger as a snapshot, which later reads start from instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.functions.dates import MONTH_FIRST_OR_ISO, parse_date
from tidyspark.functions.numeric import parse_accounting, rnd
from tidyspark.functions.text import blank_to_null, split_hierarchy, strip, title, upper_case
from tidyspark.operators.dedupe import dedupe_by_key
from tidyspark.operators.metrics import exact_sum, rounded_sum, running_sum
from tidyspark.operators.quality import null_audit
from tidyspark.operators.rows import normalized_name
from tidyspark.operators.upsert import append_rows, rows_with_existing_key, rows_with_new_key
from tidyspark.functions.text import mask_tokens_of
from tidyspark.sources.files import LEDGER_NULL_TOKENS, read_written_csv, write_csv
from tidyspark.sources.versioned import Version, VersionedTable

COLUMNS = [
    "category", "transaction_date", "transaction_type", "num", "name", "territory", "class_full_name",
    "memo_description", "item_split_account", "amount", "balance",
]
STAMPS = ["export_date", "pipeline_timestamp"]
KEYS = ["num"]
TITLED = ["category", "transaction_type", "class_full_name", "name"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("num", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("territory", T.StringType()),
    T.StructField("class_full_name", T.StringType()),
    T.StructField("memo_description", T.StringType()),
    T.StructField("item_split_account", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
])
WAREHOUSE_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("export_date", T.StringType()),
    T.StructField("pipeline_timestamp", T.TimestampNTZType()),
])


def _masked(raw: DataFrame, null_tokens=LEDGER_NULL_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized names; every ledger column as text with null tokens
    masked; ``keep`` columns pass through untouched."""
    tokens = list(null_tokens)
    data_cols = [c for c in raw.columns if c not in keep]
    names = [normalized_name(c) for c in data_cols]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return raw.select(
        *[mask_tokens_of(c, tokens).alias(n) for c, n in zip(data_cols, names)],
        *[F.col(f"`{k}`") for k in keep],
    )


def _typed(masked: DataFrame) -> DataFrame:
    """Dates and money parsed; the columns that decide row survival blanked."""
    return masked.withColumns({
        "__date_text": F.col("transaction_date"),
        "transaction_date": parse_date(strip("transaction_date"), MONTH_FIRST_OR_ISO),
        "amount": parse_accounting("amount"),
        "balance": parse_accounting("balance"),
        "transaction_type": blank_to_null("transaction_type"),
        "category": blank_to_null("category"),
    })


def _survives_date_or_type() -> Column:
    return F.col("transaction_date").isNotNull() | F.col("transaction_type").isNotNull()


def clean_ledger(raw: DataFrame, null_tokens=LEDGER_NULL_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned ledger stage.

    Null tokens (whole, unstripped cells) become null; dates are month-first
    or ISO (else null); accounting money is parsed and rounded half to even
    at 2; rows lacking both date and type go, then rows lacking category;
    category, type, class and name are stripped and title-cased, territory
    stripped and upper-cased, memo and account stripped; blank text is null.
    ``num`` stays as read. ``keep`` carries extra columns (such as a row
    order) through unchanged.
    """
    typed = _typed(_masked(raw, null_tokens, keep))
    kept = typed.filter(_survives_date_or_type()).filter(F.col("category").isNotNull())
    out = kept.withColumns({
        **{c: blank_to_null(title(strip(c))) for c in TITLED},
        "territory": blank_to_null(F.upper(strip("territory"))),
        "memo_description": blank_to_null("memo_description"),
        "item_split_account": blank_to_null("item_split_account"),
    })
    return out.select(*COLUMNS, *keep)


def cleaning_audit(raw: DataFrame, null_tokens=LEDGER_NULL_TOKENS) -> DataFrame:
    """Row counts around each cleaning step, in one pass over the input."""
    typed = _typed(_masked(raw, null_tokens))
    first = _survives_date_or_type()
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("__date_text").isNotNull() & F.col("transaction_date").isNull()).alias("dates_unparsed"),
        F.count_if(~first).alias("dropped_no_date_or_type"),
        F.count_if(first & F.col("category").isNull()).alias("dropped_no_category"),
        F.count_if(first & F.col("category").isNotNull()).alias("rows_written"),
    )


def clean_ledger_keyed(raw: DataFrame, order_col: str | None = None, null_tokens=LEDGER_NULL_TOKENS) -> DataFrame:
    """The documented options on: the first line (by ``order_col``, the
    stored row order) of each ``num``, null numbers forming one group, and the
    account split at its first colon into ``acct_level1`` and ``acct_level2``."""
    if order_col is None:
        raw = raw.withColumn("__ord", F.monotonically_increasing_id())
        order_col = "__ord"
    cleaned = clean_ledger(raw, null_tokens, keep=(order_col,))
    first = dedupe_by_key(cleaned, KEYS, order_col)
    level1, level2 = split_hierarchy("item_split_account", ":")
    cols = []
    for c in COLUMNS:
        cols.append(F.col(c))
        if c == "item_split_account":
            cols += [level1.alias("acct_level1"), level2.alias("acct_level2")]
    return first.select(*cols)


def null_audit_of(cleaned: DataFrame) -> DataFrame:
    return null_audit(cleaned.select(*COLUMNS))


def summary(cleaned: DataFrame) -> DataFrame:
    """Rows, date range, exact cent total and exact distinct counts."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.coalesce(rounded_sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("item_split_account").alias("accounts"),
        F.count_distinct("territory").alias("territories"),
    )


def approx_summary(cleaned: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As :func:`summary` with distinct counts from mergeable HyperLogLog
    sketches (about 0.8% standard error at the default size; small counts
    are held exactly in the sketch's list and set modes)."""

    def est(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return cleaned.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.coalesce(rounded_sum("amount"), F.lit(0.0)).alias("total_amount"),
        est("category").alias("categories_est"),
        est("item_split_account").alias("accounts_est"),
        est("territory").alias("territories_est"),
        est("name").alias("names_est"),
    )


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Lines and exact cent totals of the cleaned ledger per month of
    transaction date (undated lines form one null month), category and
    territory: the profit-and-loss view."""
    return cleaned.groupBy(
        F.trunc("transaction_date", "month").alias("month"), "category", "territory"
    ).agg(F.count(F.lit(1)).alias("lines"), F.coalesce(rounded_sum("amount"), F.lit(0.0)).alias("total_amount"))


# ---------------------------------------------------------------- loading

def _now_literal(now: dt.datetime) -> Column:
    if now.tzinfo is not None:
        now = now.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_batch(batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Add ``export_date`` = ``<earliest> to <latest>`` of the batch's dates
    (null if none) and ``pipeline_timestamp`` = ``now`` (UTC)."""
    span = batch.agg(F.min("transaction_date").alias("__lo"), F.max("transaction_date").alias("__hi"))
    export = F.concat(F.date_format("__lo", "yyyy-MM-dd"), F.lit(" to "), F.date_format("__hi", "yyyy-MM-dd"))
    return batch.crossJoin(F.broadcast(span)).select(
        *COLUMNS, export.alias("export_date"), _now_literal(now).alias("pipeline_timestamp")
    )


def load(existing: DataFrame | None, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """The warehouse ledger after loading ``batch``: existing rows whose
    ``num`` is not in the batch keep their old stamps; every batch row is
    added with the new stamps. No existing table means a first load."""
    batch = batch.select(*COLUMNS)
    stamped = stamp_batch(batch, now)
    if existing is None:
        return stamped
    # Group replacement (see operators.upsert.upsert), with the key set taken
    # from the unstamped batch so it does not wait for the stamp's aggregate.
    kept = rows_with_new_key(existing.select(*WAREHOUSE_SCHEMA.names), batch, KEYS)
    return append_rows(kept, stamped)


def rows_to_update(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    return rows_with_existing_key(batch, existing, KEYS)


def rows_to_insert(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    return rows_with_new_key(batch, existing, KEYS)


def restated_transactions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Transactions that loading ``batch`` would restate: numbers on both sides
    whose count of lines or total amount differs.

    Lines without a number form one transaction. Both tables go through one
    grouping that keeps only counts, sums and dates per number, so neither a
    large transaction nor the ledger itself has to meet in one task. Missing
    amounts add nothing. The dates span both sides."""
    cents = rnd("amount")
    old = existing.select("num", "transaction_date", cents.alias("amount"), F.lit(False).alias("new"))
    lines = old.unionByName(batch.select("num", "transaction_date", cents.alias("amount"), F.lit(True).alias("new")))

    def total(amount: Column) -> Column:
        return F.coalesce(rounded_sum(amount), F.lit(0.0))

    found = lines.groupBy("num").agg(
        F.count_if(~F.col("new")).alias("old_lines"), F.count_if("new").alias("new_lines"),
        total(F.when(~F.col("new"), F.col("amount"))).alias("old_amount"), total(F.when(F.col("new"), F.col("amount"))).alias("new_amount"),
        total(F.when(F.col("new"), F.col("amount")).otherwise(-F.col("amount"))).alias("amount_change"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
    return found.where("old_lines > 0 and new_lines > 0 and (old_lines != new_lines or amount_change != 0)")


def load_counts(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """How a batch splits into updates and inserts, in one row.

    Each side is scanned once and reduced to rows per key (partial
    aggregation collapses hot keys); the two key tables are joined
    null-safely with a full outer join and summed.
    """
    b = batch.groupBy(F.col(KEYS[0]).alias("__kb")).agg(F.count(F.lit(1)).alias("__nb"))
    if existing is None:
        return b.agg(F.coalesce(F.sum("__nb"), F.lit(0)).cast("long").alias("batch_rows")).select(
            "batch_rows", F.lit(0).cast("long").alias("update_rows"), F.col("batch_rows").alias("insert_rows"),
            F.lit(0).cast("long").alias("replaced_rows"), F.col("batch_rows").alias("final_rows"),
        )
    e = existing.groupBy(F.col(KEYS[0]).alias("__ke")).agg(F.count(F.lit(1)).alias("__ne"))
    both = b.join(e, b["__kb"].eqNullSafe(e["__ke"]), "full_outer")
    sums = both.agg(
        F.coalesce(F.sum("__nb"), F.lit(0)).cast("long").alias("batch_rows"),
        F.coalesce(F.sum(F.when(F.col("__ne").isNotNull(), F.col("__nb"))), F.lit(0)).cast("long").alias("update_rows"),
        F.coalesce(F.sum(F.when(F.col("__nb").isNotNull(), F.col("__ne"))), F.lit(0)).cast("long").alias("replaced_rows"),
        F.coalesce(F.sum("__ne"), F.lit(0)).cast("long").alias("__target_rows"),
    )
    return sums.select(
        "batch_rows", "update_rows", (F.col("batch_rows") - F.col("update_rows")).alias("insert_rows"),
        "replaced_rows", (F.col("__target_rows") - F.col("replaced_rows") + F.col("batch_rows")).alias("final_rows"),
    )


def with_latest(seed: DataFrame | None, lines: DataFrame, order_col: str) -> DataFrame:
    """The ledger after all ``lines`` have arrived: each number keeps those
    with its greatest ``order_col``, and rows of ``seed`` only if none arrived."""
    latest = lines.groupBy(F.col(KEYS[0]).alias("__num")).agg(F.max(order_col).alias("__latest"))
    same = F.col(KEYS[0]).eqNullSafe(F.col("__num")) & (F.col(order_col) == F.col("__latest"))
    newest = lines.join(latest, same, "left_semi").select(*WAREHOUSE_SCHEMA.names)
    if seed is None:
        return newest
    return append_rows(rows_with_new_key(seed.select(*WAREHOUSE_SCHEMA.names), lines, KEYS), newest)


SNAPSHOT = "snapshot"


def _since_snapshot(parts: list[Version]) -> tuple[Version | None, list[Version]]:
    """The newest snapshot among the parts of a ledger, and the loads after it."""
    merged = [i for i, v in enumerate(parts) if v.label == SNAPSHOT]
    return (parts[merged[-1]], parts[merged[-1] + 1 :]) if merged else (None, parts)


def loaded(table: VersionedTable, seed: DataFrame | None, upto: str | None = None) -> DataFrame | None:
    """The warehouse ledger after all published loads, or after the one
    labelled ``upto``. It is read from the newest snapshot (see
    :func:`merge_loads`) and the loads after it. Before any snapshot it starts
    from ``seed``, the table that the first load started from; that table must
    stay as it was until then."""
    parts = table.versions()
    if upto is not None:
        last = table.find(upto)
        if last is None:
            raise ValueError(f"no load is labelled {upto}")
        parts = [v for v in parts if v.number <= last.number]
    snapshot, parts = _since_snapshot(parts)
    if snapshot is not None:
        seed = table.spark.read.schema(WAREHOUSE_SCHEMA).parquet(snapshot.path)
    if not parts:
        return seed
    number = F.regexp_extract("_metadata.file_path", r"/v(\d{8})[^/]*/[^/]*$", 1).cast("int")
    lines = table.spark.read.schema(WAREHOUSE_SCHEMA).parquet(*[v.path for v in parts]).withColumn("load", number)
    return with_latest(seed, lines, "load")


@dataclass
class MergeReport:
    version: str
    loads: int
    rows: int


def merge_loads(table: VersionedTable, seed: DataFrame | None) -> MergeReport:
    """Merge the newest snapshot and all loads after it into a new snapshot, and
    report how many loads went into it and how many lines it holds.

    Values and stamps stay as they are. Until its write commits, readers go on
    with the snapshot before. Without new loads nothing is written. Older parts
    stay in place, so the ledger after any earlier load can still be read."""
    snapshot, loads = _since_snapshot(table.versions())
    if not loads:
        return MergeReport(snapshot.path if snapshot else "", 0, 0)
    merged = table.publish(loaded(table, seed), SNAPSHOT)
    return MergeReport(merged.path, len(loads), table.spark.read.parquet(merged.path).count())


@dataclass
class LoadReport:
    version: str
    update_rows: int
    insert_rows: int


def load_job(table: VersionedTable, batch: DataFrame, now: dt.datetime, seed: DataFrame | None = None,
             label: str | None = None, report: bool = True) -> LoadReport:
    """Load ``batch`` into the warehouse ledger by publishing its stamped lines
    as the next part (see :func:`loaded`); a failed write changes nothing. The
    batch is read more than once, so pass a stored one. An empty batch publishes
    nothing. Reports update and insert row counts; with ``report`` off the
    counting pass is skipped (for batches known to be non-empty) and the
    counts are -1."""
    updates = inserts = -1
    if report:
        counts = load_counts(batch, loaded(table, seed)).first()
        updates, inserts = counts["update_rows"], counts["insert_rows"]
        if counts["batch_rows"] == 0:
            current = table.current()
            return LoadReport(current.path if current else "", 0, 0)
    return LoadReport(table.publish(stamp_batch(batch, now), label).path, updates, inserts)


def export_table(spark: SparkSession, table: DataFrame, folder: str, name: str, query: str | None = None,
                 overwrite: bool = True, view: str = "ledger_target", run_id: str | None = None) -> DataFrame:
    """Export the table, or the caller's SQL over it (naming it ``view``), as
    a headed CSV dataset; return what the written CSV reads back as."""
    from tidyspark.sources.files import export_dataset

    if query is not None:
        table.createOrReplaceTempView(view)
        table = spark.sql(query)
    path = export_dataset(table, folder, name, overwrite=overwrite, run_id=run_id)
    return read_written_csv(spark, path, table.schema)


# ---------------------------------------------------------------- replay

UNDATED = "undated"


def _batch_key() -> Column:
    return F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit(UNDATED))


def replay_by_month(spark: SparkSession, cleaned: DataFrame, table: VersionedTable, now: dt.datetime | None,
                    seed: DataFrame | None, stage_path: str, merges: int = 0) -> DataFrame:
    """Apply the cleaned export month by month (ascending, then the undated
    rows) as successive loads. Each writes its own lines only, and the ledger
    after any of them stays readable by its label (see :func:`loaded`).

    The cleaned rows are staged once, partitioned by batch, so each batch
    reads only its own partition. Loads are labelled by batch; a rerun
    skips every batch already published and resumes after the last one.
    Without ``now``, each load is stamped with the time it begins. ``merges``
    snapshots are made on the way, evenly spread, the last one at the end (see
    :func:`merge_loads`). Returns the final table.
    """
    staged_writer = cleaned.select(*COLUMNS).withColumn("batch", _batch_key())
    staged_writer.write.mode("overwrite").partitionBy("batch").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    keys = sorted(r["batch"] for r in staged.select("batch").distinct().collect())
    order = [k for k in keys if k != UNDATED] + ([UNDATED] if UNDATED in keys else [])
    done = {v.label for v in table.versions()}
    merge_after = {-(-len(order) * i // merges) for i in range(1, merges + 1)}
    for i, key in enumerate(order, 1):
        label = f"batch-{key}"
        if label not in done:
            batch = staged.filter(F.col("batch") == F.lit(key)).select(*COLUMNS)
            load_job(table, batch, now or dt.datetime.now(dt.UTC).replace(microsecond=0), seed=seed, label=label, report=False)
        if i in merge_after:
            merge_loads(table, seed)
    return loaded(table, seed)


def clean_job(spark: SparkSession, raw: DataFrame, out_path: str, keyed: bool = False,
              order_col: str | None = None) -> dict[str, DataFrame]:
    """Clean an export, write the cleaned stage as headed CSV (the raw input
    is untouched) and return it with its null audit and summary."""
    cleaned = clean_ledger_keyed(raw, order_col) if keyed else clean_ledger(raw)
    write_csv(cleaned, out_path)
    written = read_written_csv(spark, out_path, cleaned.schema)
    return {"cleaned": written, "null_audit": null_audit_of(written), "summary": summary(written)}


@dataclass
class FlowReport:
    """What a run from export to warehouse did: the ledger as exported, the
    checks of the cleaned batch, and how the batch split."""

    ledger: DataFrame
    null_audit: DataFrame
    summary: DataFrame
    load: LoadReport


def csv_to_warehouse(spark: SparkSession, landed: DataFrame, table: VersionedTable, seed: DataFrame | None, now: dt.datetime, out: str) -> FlowReport:
    """The whole flow of one export: clean it into a CSV stage, load the stage
    into the warehouse ledger, and export that ledger as CSV.

    ``landed`` is the export as read, every column text. The stage and the
    ledger are written to ``cleaned`` and ``ledger`` in the folder ``out``. Both
    keep nulls apart from text such as ``None``, so each step sees the values
    that the one before it wrote."""
    # One task reads a CSV file whose cells hold line breaks; its rows are dealt out for the work after that.
    cleaned = clean_job(spark, landed.repartition(spark.sparkContext.defaultParallelism), f"{out}/cleaned")
    report = load_job(table, cleaned["cleaned"], now, seed=seed)
    ledger = loaded(table, seed)
    if ledger is None:
        ledger = spark.createDataFrame([], WAREHOUSE_SCHEMA)
    exported = export_table(spark, ledger, out, "ledger")
    return FlowReport(exported, cleaned["null_audit"], cleaned["summary"], report)


def account_rollup(ledger: DataFrame) -> DataFrame:
    """Lines, amount and year to date per month, category and account, with a
    subtotal for every account above: ``A:B`` also counts in ``A``.

    Level 0, without an account, is the whole category. Lines are added up per
    account first, and only those sums are repeated for the levels above, so the
    report shuffles no line more than once."""
    month, category = F.trunc("transaction_date", "month").alias("month"), upper_case("category", strip_edges=True).alias("category")
    cents = F.coalesce(rnd("amount", 2), F.lit(0.0))
    measures = [F.sum("lines").alias("lines"), exact_sum("amount").alias("amount")]
    accounts = (
        ledger.where("transaction_date is not null and category is not null")
        .select(month, category, F.col("item_split_account").alias("path"), F.lit(1).alias("lines"), cents.alias("amount"))
        .groupBy("month", "category", "path").agg(*measures)
    )
    parts = F.split("path", ":")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.struct(F.array_join(F.slice(parts, 1, i), ":").alias("account"), i.alias("level")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("account"), F.lit(0).alias("level")))
    levels = F.when(F.col("path").isNull(), whole).otherwise(F.concat(whole, above))
    totals = accounts.select("month", "category", F.inline(levels), "lines", "amount").groupBy("month", "category", "account", "level").agg(*measures)
    year = Window.partitionBy(F.year("month"), "category", "account", "level").orderBy("month")  # at most twelve rows
    return totals.withColumn("year_to_date", running_sum("amount", year))
