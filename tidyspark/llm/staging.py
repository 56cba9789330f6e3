"""Intermediate tables in the shared work folder, and the size of what goes to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.session import work_path

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BYTES = str(4 << 20)


def small_batches(spark: SparkSession) -> None:
    """From now on, this session hands rows to Python in batches of about 4 MB.
    Spark's default is 10,000 rows or 64 MB, and an executor holds each batch several
    times over: in Spark, on the way, and in the Python worker of every task."""
    spark.conf.set(BATCH_BYTES, MOST_BYTES)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared work folder and read it back. Later steps
    then start from files that survive the loss of any executor, instead of
    computing the table again. The shuffle files of the write go at once; else they
    fill the disks until the driver happens to collect its garbage. Rows go to
    Python in small batches."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    before = {k: spark.conf.get(k) for k in (CLEAN_UP, BATCH_BYTES)}
    spark.conf.set(CLEAN_UP, "true")
    small_batches(spark)
    try:
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return spark.read.schema(df.schema).parquet(path)
