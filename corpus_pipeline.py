"""Prepare a text corpus for training: a chain of stages over ``documents``.

Each stage takes what the one before it kept, writes its result to the shared
work folder and hands it on. Stages that filter or edit return the columns of
``documents``; the last returns the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import benchmark_overlap, curve_packing, near_duplicates, outliers, personal_data
from tidyspark.llm.staging import small_batches, written
from tidyspark.sources.tables import read_named

ROW = "__row"  # names a document by its content, also where ids repeat or are null


def keep_sound_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    keyed = docs.withColumn(ROW, near_duplicates.row_key("doc_id", "text"))
    rejected = outliers.judge(keyed, id_column=ROW).where("not kept").select(F.col("doc_id").alias(ROW)).distinct()
    return keyed.join(rejected, ROW, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates,
    and all documents without words."""
    groups = near_duplicates.near_duplicates(docs)
    first = groups.where("component is not null").groupBy("component").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    stays = first.select(F.col("row").alias(ROW)).unionByName(groups.where("component is null").select(F.col("row").alias(ROW)).distinct())
    kept = docs.withColumn(ROW, near_duplicates.row_key("doc_id", "text")).join(stays, ROW, "left_semi")
    return kept.dropDuplicates([ROW]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    small_batches(spark)
    found = benchmark_overlap.with_overlap(docs, read_named(spark, folder, "benchmark"), into=ROW)
    return found.where(F.size(F.col(ROW).matches) == 0).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    small_batches(spark)
    return docs.withColumn("text", personal_data.redacted("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of up to 2048 tokens."""
    small_batches(spark)
    return curve_packing.pack(docs, "byte_bpe_50k.json", end_id=1, length=2048)


STAGES = [
    ("quality rules", keep_sound_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_named(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
