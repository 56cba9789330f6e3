"""Duplicate detection and removal.

Removal is an aggregation, not a window: rows are grouped by their comparison
keys and one representative is kept with ``min`` over a struct of the row.
Partial aggregation collapses copies before the shuffle, so even a group of
copies holding a third of the table leaves each map task as one row and no
reducer receives the whole group. The representative is deterministic (the
smallest row in binary order, nulls first), so reruns and repartitioning give
the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.functions.collation import comparison_key

ROW = "__row"


def _keys(df: DataFrame, cols: Sequence[str] | None, ignore_case_accents: bool) -> list[Column]:
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return [comparison_key(F.col(f"`{c}`"), types[c], ignore_case_accents) for c in cols]


def exact_text(c: Column, kind: T.DataType) -> Column:
    """A value as text that no other value of its type has. Null has its own,
    other texts begin with their length, and -0.0 reads as 0.0, its equal."""
    if isinstance(kind, T.ArrayType):
        plain = F.array_join(F.transform(c, lambda x: exact_text(x, kind.elementType)), "")
    elif isinstance(kind, T.StructType):
        plain = F.when(c.isNotNull(), F.concat(F.lit(""), *[exact_text(c[f.name], f.dataType) for f in kind.fields]))
    elif isinstance(kind, T.MapType):  # entries in any order are equal
        entries = F.transform(F.map_entries(c), lambda e: F.concat(exact_text(e["key"], kind.keyType), exact_text(e["value"], kind.valueType)))
        plain = F.array_join(F.array_sort(entries), "")
    elif isinstance(kind, T.BinaryType):
        plain = F.hex(c)
    elif isinstance(kind, T.TimestampType):
        plain = F.unix_micros(c).cast("string")
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        plain = (c + F.lit(0.0).cast(kind)).cast("string")
    else:
        plain = c.cast("string")
    return F.coalesce(F.concat(F.length(plain).cast("string"), F.lit(":"), plain), F.lit("-"))


def group_digest(df: DataFrame, cols: Sequence[str] | None = None, ignore_case_accents: bool = True) -> Column:
    """One short key for rows that are equal in ``cols``."""
    cols = list(cols or df.columns)
    values = [exact_text(k, df.schema[c].dataType) for k, c in zip(_keys(df, cols, ignore_case_accents), cols)]
    return F.sha2(F.concat(*values), 256)


def dedupe_rows(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    ignore_case_accents: bool = True,
    copies_col: str | None = None,
) -> DataFrame:
    """One row per group of rows equal in ``cols`` (all columns by default).

    Text compares ignoring case and accents (not padding) unless
    ``ignore_case_accents`` is off; nulls equal each other. With
    ``copies_col`` the group size is kept as a helper column.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    aggs = [F.min(row).alias(ROW)]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    grouped = df.groupBy(group_digest(df, cols, ignore_case_accents).alias("__group")).agg(*aggs)
    out = [F.col(f"{ROW}.`{c}`").alias(c) for c in df.columns]
    if copies_col:
        out.append(F.col(copies_col))
    return grouped.select(*out)


def duplicate_summary(df: DataFrame, cols: Sequence[str] | None = None, ignore_case_accents: bool = True) -> DataFrame:
    """One row: ``total_rows``, ``groups``, ``duplicate_groups`` (groups with
    more than one row) and ``surplus_rows`` (rows beyond the first of each)."""
    sizes = df.groupBy(group_digest(df, cols, ignore_case_accents).alias("__group")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row, ``duplicate_rows``: rows beyond the first of each group of
    exactly equal rows (case and spacing matter, nulls equal)."""
    return duplicate_summary(df, cols, ignore_case_accents=False).select(
        F.col("surplus_rows").alias("duplicate_rows")
    )


def number_duplicates(df: DataFrame, cols: Sequence[str] | None = None, ignore_case_accents: bool = True, name: str = "row_num") -> DataFrame:
    """Number the rows of each duplicate group 1, 2, ... for inspection.

    Exact copies are counted first and written out again at the end, so a group
    of copies reaches a task as one row per spelling, whatever its size."""
    counted = df.withColumn("__group", group_digest(df, cols, ignore_case_accents)).groupBy("__group", *[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__group").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    step = 10_000  # keeps the arrays that are written out small
    parts = placed.withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__n") - 1, F.lit(step).cast("long"))))
    rows = parts.withColumn("__k", F.explode(F.sequence(F.col("__from") + 1, F.least(F.col("__from") + step, F.col("__n")))))
    return rows.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__before") + F.col("__k")).cast("int").alias(name))


def find_duplicates(df: DataFrame, cols: Sequence[str] | None = None, ignore_case_accents: bool = True) -> DataFrame:
    """The surplus copies: rows numbered above 1 in their group."""
    return number_duplicates(df, cols, ignore_case_accents).filter(F.col("row_num") > 1)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of each key; case-sensitive.

    Like :func:`dedupe_rows` this is an aggregation with map-side combining,
    so a hot key never lands whole on one reducer. ``order_col`` is dropped.
    """
    others = [c for c in df.columns if c != order_col]
    row = F.struct(F.col(order_col).alias("__ord"), *[F.col(f"`{c}`") for c in others])
    grouped = df.groupBy(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.min(row).alias(ROW))
    return grouped.select(*[F.col(f"{ROW}.`{c}`").alias(c) for c in others])
