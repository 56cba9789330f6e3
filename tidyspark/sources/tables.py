"""Named tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.sources.files import path_exists, read_csv_as_text

# Column holding a row's stored position: (file path, row index in file).
FILE_ORDER = "_file_order"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_order``, the row's position in storage, straight after a
    Parquet scan. Unlike ``monotonically_increasing_id`` it does not depend on
    which task reads which file, so "first in table order" is stable."""
    return df.withColumn(FILE_ORDER, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def read_named_ordered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_file_order(spark.read.parquet(table_path(folder, name)))


def read_landed(spark: SparkSession, folder: str, name: str, ordered: bool = False) -> DataFrame | None:
    """A raw extract as it landed: ``<name>.parquet``, or else ``<name>.csv``
    with every column as text; None if there is neither. ``ordered`` adds
    ``_file_order``."""
    if path_exists(spark, table_path(folder, name)):
        return read_named_ordered(spark, folder, name) if ordered else read_named(spark, folder, name)
    path = f"{folder.rstrip('/')}/{name}.csv"
    if not path_exists(spark, path):
        return None
    text = read_csv_as_text(spark, path, null_tokens=())
    # A CSV file with multi-line fields is read by one task, from top to bottom.
    return text.withColumn(FILE_ORDER, F.struct(F.input_file_name(), F.monotonically_increasing_id())) if ordered else text
