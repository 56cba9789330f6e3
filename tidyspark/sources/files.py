"""File sources and sinks: CSV in the dialect business exports use, Parquet
tables, landed JSON responses, and named exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidyspark.functions.text import mask_tokens_of

# Cells that count as missing when a ledger export is read as text: the
# export's own tokens, then the tokens pandas treats as missing by default.
LEDGER_NULL_TOKENS = (
    "", " ", "  ", "   ", "N/A", "n/a", "NA", "NULL", "null", "None", "none", "-",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "NaN", "nan",
)

_ENCODINGS = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8", "utf-8": "UTF-8"}

# Write options that read back to the same values: quotes are escaped by
# doubling, empty strings are written quoted, and edge spaces are kept.
_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = True,
) -> DataFrame:
    """Headed CSV with quoted multi-line fields, in UTF-8 or Latin-1.

    A multi-line file cannot be split across tasks; pass ``multi_line=False``
    for large single-line exports, and convert to Parquet early.
    """
    reader = spark.read.options(
        header="true",
        multiLine=str(multi_line).lower(),
        escape='"',
        encoding=_ENCODINGS.get(encoding.lower(), encoding),
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_as_text(
    spark: SparkSession, path: str, null_tokens: Iterable[str] = LEDGER_NULL_TOKENS, encoding: str = "UTF-8",
) -> DataFrame:
    """Every column as text; cells equal (whole, unstripped) to a null token
    become null."""
    df = spark.read.options(
        header="true", multiLine="true", escape='"', inferSchema="false",
        encoding=_ENCODINGS.get(encoding.lower(), encoding),
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
    return mask_null_tokens(df, null_tokens)


def mask_null_tokens(df: DataFrame, null_tokens: Iterable[str] = LEDGER_NULL_TOKENS) -> DataFrame:
    tokens = list(null_tokens)
    return df.select(*[mask_tokens_of(c, tokens).alias(c) for c in df.columns]) if tokens else df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_optional(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when it does not exist (its job is
    then skipped). Other read errors propagate. A header-only CSV reads as
    an empty table of the given schema."""
    if not path_exists(spark, path):
        return None
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema)
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def read_table(spark: SparkSession, source: str, query: str | None = None, view: str | None = None) -> DataFrame:
    """A catalog table or Parquet path, or the result of caller SQL over it
    (the SQL names the table as ``view``)."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    if query is None:
        return df
    name = view or "source"
    df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headed CSV that reads back to the same values; an empty input still
    writes a header. Multi-line text is quoted."""
    df.write.mode(mode).options(**_CSV_WRITE).csv(path)
    return path


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` back with its schema.

    Only an unquoted empty field is null; a quoted empty field (``""``) is
    the empty string. The parser hands unquoted empty fields over as the
    ``nullValue`` marker, so a marker that text never holds keeps the two
    apart.
    """
    return spark.read.schema(schema).options(
        nullValue="\u0000", emptyValue="",
        header="true", multiLine="true", escape='"', ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", dateFormat="yyyy-MM-dd",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", mode="FAILFAST",
    ).csv(path)


def export_dataset(df: DataFrame, folder: str, name: str, overwrite: bool = True, run_id: str | None = None) -> str:
    """Write ``df`` as the CSV export ``name`` in ``folder``.

    With ``overwrite`` the export of that name is replaced; otherwise a new
    run-named export is added and fails rather than touch an existing one.
    Returns the written path.
    """
    if overwrite:
        path = f"{folder.rstrip('/')}/{name}"
        return write_csv(df, path, "overwrite")
    path = f"{folder.rstrip('/')}/{name}-{run_id or uuid.uuid4().hex[:12]}"
    return write_csv(df, path, "errorifexists")


def stage_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Persist ``df`` (optionally conformed to ``schema``) as a Parquet stage
    and return the stage read back, which also cuts the lineage."""
    out = df.to(schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
