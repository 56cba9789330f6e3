"""Continuous forms of the batch jobs, on Structured Streaming.

Each job reads its source table as a file stream (new files are new data),
keeps its progress in a checkpoint under the shared folder, and is written so
that a restart after a stop replays at most the unfinished micro-batch with
the same result:

* admissions dedupe: ``dropDuplicates`` on the case- and accent-folded keys,
  held in the state store, appending new groups to a Parquet sink;
* page posts: each micro-batch joins new posts with all known pages and
  earlier posts with new pages, so nothing waits in memory;
* engagement summary: a streaming aggregation in complete mode, published as
  a new table version per micro-batch;
* ledger upserts: each micro-batch publishes its cleaned lines, labelled by the
  batch id and skipped if already published; reading picks the latest export.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.functions.numeric import rnd
from tidyspark.operators.dedupe import group_digest
from tidyspark.operators.nested import NAMED_ITEM, POST_ITEM, flatten_named, flatten_posts, response_items
from tidyspark.plans import admissions as admissions_plan
from tidyspark.plans import ledger as ledger_plan
from tidyspark.plans import social as social_plan
from tidyspark.session import work_path
from tidyspark.sources.files import path_exists
from tidyspark.sources.tables import read_named, table_path
from tidyspark.sources.versioned import VersionedTable


def _run_until_done(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet file stream over a folder (or one file) of arriving data. All
    files that wait form one micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if path.endswith(".parquet"):
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"  # a glob matching exactly that file
    return reader.parquet(path)


# ---------------------------------------------------------------- admissions

def dedupe_admissions_stream(admissions: DataFrame) -> DataFrame:
    """Cleaned admissions, one row per group of records equal in all 15
    columns (text compared case- and accent-folded, nulls equal), over a
    stream. A digest of the folded keys lives in the state store, so a record
    equal to one seen in any earlier micro-batch adds nothing; the first copy
    seen is the one kept."""
    cols = admissions_plan.COLUMNS
    keyed = admissions.select(*cols, group_digest(admissions, cols).alias("__group"))
    return clean_admission_rows(keyed.dropDuplicates(["__group"]).select(*cols))


def clean_admission_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"name": F.upper("name"), "billing_amount": F.abs(rnd("billing_amount", 2))})


def stream_admissions_dedupe(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Deduplicate and clean admissions as files arrive, appending only new
    groups to a Parquet sink (exactly once through the checkpoint); returns
    the sink."""
    root = root or work_path(spark, "stream", "admissions")
    schema = read_named(spark, folder, "admissions").schema
    stream = _file_stream(spark, table_path(folder, "admissions"), schema)
    q = (dedupe_admissions_stream(stream).writeStream.format("parquet").outputMode("append")
         .option("path", f"{root}/sink").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run_until_done(q)
    return spark.read.schema(schema).parquet(f"{root}/sink")


# ---------------------------------------------------------------- page posts

def _parts(table: VersionedTable, schema: T.StructType, since: str = "", before: str = "~") -> DataFrame:
    """The parts of a table that micro-batches added, from the label ``since`` on and before the label ``before``."""
    paths = [v.path for v in table.versions() if since <= v.label < before]
    return table.spark.read.schema(schema).parquet(*paths) if paths else table.spark.createDataFrame([], schema)


def _named(posts: DataFrame, pages: DataFrame) -> DataFrame:
    return posts.join(pages, posts["page_id"] == pages["id"]).select(
        F.col("name").alias("page_name"), "page_id", "post_id", "message", "created_time", *social_plan.POST_COUNTS)


def stream_extract_page_posts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Page posts flattened continuously as responses land; posts wait for their page.

    Posts and page listings are kept in tables, one part per micro-batch. Each
    micro-batch joins its posts with all pages known by then, and the posts of
    earlier ones with the pages it lists for the first time. A part that exists
    is not written again, so a restart adds nothing."""
    root = root or work_path(spark, "stream", "page_posts")
    posts, pages, found = (VersionedTable(spark, f"{root}/{name}") for name in ("posts", "pages", "found"))
    responses = read_named(spark, folder, "api_pages")

    def flat(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
        items = response_items(landed, "page_posts", POST_ITEM).withColumnRenamed("parent_id", "page_id")
        listed = flatten_named(response_items(landed, "pages", NAMED_ITEM, keep=())).select("id", "name").distinct()
        return flatten_posts(items, keep=["page_id"]), listed

    post_schema, page_schema = (df.schema for df in flat(responses))

    def land(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:08d}"
        if found.find(label):
            return
        new_posts, listed = flat(batch)
        if not posts.find(label):
            posts.publish(new_posts, label)
        if not pages.find(label):
            known = _parts(pages, page_schema).select(F.col("id").alias("__id"), F.col("name").alias("__name"))
            pages.publish(listed.join(known, F.col("id").eqNullSafe(F.col("__id")) & F.col("name").eqNullSafe(F.col("__name")), "left_anti"), label)
        fresh = _named(_parts(posts, post_schema, since=label), _parts(pages, page_schema))
        earlier = _parts(posts, post_schema, before=label)
        found.publish(fresh.unionByName(_named(earlier, _parts(pages, page_schema, since=label))), label)

    arriving = _file_stream(spark, table_path(folder, "api_pages"), responses.schema)
    q = (arriving.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run_until_done(q)
    return _parts(found, _named(*flat(responses)).schema)


# ---------------------------------------------------------------- engagement

def stream_page_engagement_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain the per-page summary as flat posts arrive; each micro-batch
    publishes the complete summary as a new version, so a restart resumes
    from the checkpointed state without counting a batch twice."""
    root = root or work_path(spark, "stream", "engagement")
    table = VersionedTable(spark, f"{root}/summary")
    schema = read_named(spark, folder, "page_posts").schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:08d}"
        if table.find(label) is None:
            table.publish(batch, label)

    totals = social_plan.page_engagement_summary(_file_stream(spark, table_path(folder, "page_posts"), schema))
    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run_until_done(q)
    out = table.read()
    if out is None:
        return social_plan.page_engagement_summary(spark.read.schema(schema).parquet(table_path(folder, "page_posts")).limit(0))
    return out


# ---------------------------------------------------------------- ledger

def stream_ledger_upserts(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                          root: str | None = None) -> DataFrame:
    """Upsert raw ledger export lines into the warehouse ledger as they arrive.
    The files of one folder are one export (a subfolder is a later one, in order
    of name): its lines add up, and they replace those of earlier exports with
    the same number, whatever order they land in. A micro-batch writes only its
    own lines, labelled by the batch id; a replayed one that exists is skipped."""
    from tidyspark.jobs.ledger import load_time

    root = root or work_path(spark, "stream", "ledger")
    table = VersionedTable(spark, f"{root}/warehouse")
    target_path = table_path(folder, "ledger_target")
    if path_exists(spark, target_path):
        seed = spark.read.parquet(target_path).select(ledger_plan.WAREHOUSE_SCHEMA.names)
    else:
        seed = spark.createDataFrame([], ledger_plan.WAREHOUSE_SCHEMA)
    schema = read_named(spark, folder, "ledger_raw").schema
    stamp = load_time(now)
    export = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)

    def load(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:08d}"
        if table.find(label) is None:
            exports = [r[0] for r in batch.select("export").distinct().collect()]  # folders that arrived since the last run
            lines = [ledger_plan.stamp_batch(ledger_plan.clean_ledger(batch.where(F.col("export") == e)), stamp).withColumn("export", F.lit(e))
                     for e in exports]
            if lines:
                table.publish(reduce(DataFrame.unionByName, lines), label)

    arriving = _file_stream(spark, table_path(folder, "ledger_raw"), schema).withColumn("export", export)
    q = (arriving.writeStream.foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run_until_done(q)
    landed = T.StructType([*ledger_plan.WAREHOUSE_SCHEMA.fields, T.StructField("export", T.StringType())])
    return ledger_plan.with_latest(seed, _parts(table, landed), "export")
