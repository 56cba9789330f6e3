"""Profiling and validation operators that return DataFrames, not prints.

Column-wise measures are computed in one aggregation over the table and then
unpivoted, so a profile of N columns costs one scan, not N.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions._cols import as_col
from tidyspark.functions.numeric import pct_half_even
from tidyspark.operators.dedupe import duplicate_count


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``position`` (1-based),
    ``data_type``, ``null_count``, and ``row_count`` (the same on every row)."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.columns.index(c) + 1).alias("position"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"__n{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(entries), F.col("__rows").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Shape, types, nulls per column and repeated rows of a raw table.

    One row per stored column: ``column_name``, ``position``, ``data_type``,
    ``null_count``, ``row_count`` and ``duplicate_rows`` (rows beyond the first
    in each group of exactly equal rows). The two one-row aggregates are
    joined as a broadcast cross join of single rows.
    """
    per_col = null_counts(df)
    dups = duplicate_count(df)
    return per_col.crossJoin(F.broadcast(dups)).select(
        "column_name", "position", "data_type", "null_count", "row_count", "duplicate_rows"
    )


def null_audit(df: DataFrame, scale: int = 2) -> DataFrame:
    """Columns that still hold nulls, most first: ``column_name``,
    ``null_count`` and ``null_pct`` (rounded half to even)."""
    counts = null_counts(df)
    return (
        counts.filter(F.col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            pct_half_even("null_count", "row_count", scale).alias("null_pct"),
        )
        .orderBy(F.col("null_count").desc(), F.col("column_name"))
    )


def date_range(df: DataFrame, col) -> DataFrame:
    c = as_col(col)
    return df.agg(F.min(c).alias("first_date"), F.max(c).alias("last_date"))


def check_date_order(df: DataFrame, start, end) -> DataFrame:
    """Rows that end strictly before they start; equal dates and nulls pass."""
    return df.filter(as_col(end) < as_col(start))


def check_ranges(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Rows for which any rule (a predicate that flags a bad value) is true;
    a rule that is null on a row does not flag it."""
    return df.filter(reduce(or_, rules))  # a plain OR can be pushed into the scan


def head_rows(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A sample of the first ``n`` rows, in a stated order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def step_audit(before: DataFrame, after: DataFrame, step: str) -> DataFrame:
    """One row: ``step``, ``rows_before``, ``rows_after`` and ``rows_removed``
    around a filtering step; both counts are one-row aggregates."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).select(
        F.lit(step).alias("step"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The number of rows of each table, counted in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in tables.items()]
    return {r["name"]: r["rows"] for r in reduce(DataFrame.unionByName, counts).collect()} if counts else {}
