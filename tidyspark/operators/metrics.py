"""Aggregations, shares, ranks and pivots.

Whole-table totals are one-row aggregates joined back with a broadcast cross
join (a single row is a proven size bound); an empty ``Window.partitionBy()``
would move every row into one partition instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidyspark.functions._cols import as_col
from tidyspark.functions.numeric import rnd, share_pct

# Values below ORDINARY are added as decimals, exactly and in any order. What a
# decimal cannot hold (larger values, digits after the twelfth place) is added
# as doubles, so no number stops a query or is left out.
EXACT = "decimal(38,12)"
ORDINARY = 1e15


def _split(c) -> tuple[Column, Column]:
    x = as_col(c).cast("double")
    ordinary = F.abs(x) < F.lit(ORDINARY)
    exact = F.when(ordinary, x.try_cast(EXACT))
    return exact, F.when(ordinary, x - exact.cast("double")).otherwise(x)


def exact_sum(c) -> Column:
    """Sum of doubles that does not depend on the order rows meet in, as a double."""
    exact, rest = _split(c)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def running_sum(c, window: WindowSpec) -> Column:
    """:func:`exact_sum` over the rows of a window frame."""
    exact, rest = _split(c)
    return F.coalesce(F.sum(exact).over(window).cast("double"), F.lit(0.0)) + F.sum(rest).over(window)


def _exactly(c, whole: Column, otherwise: Column) -> Column:
    """``whole`` if decimals hold every value, else ``otherwise``."""
    return F.when(F.max(F.abs(_split(c)[1])) == 0, whole).otherwise(otherwise)


def exact_avg(c) -> Column:
    return _exactly(c, F.avg(_split(c)[0]).cast("double"), exact_sum(c) / F.count(as_col(c)))


def rounded_avg(c, scale: int = 2) -> Column:
    """Mean of decimal-valued doubles (cents, rounded rates, parsed counts)
    computed exactly and rounded half to even at ``scale``: a mean of exactly
    19994.135 gives 19994.14, where rounding its nearest double would not."""
    return _exactly(c, F.bround(F.avg(_split(c)[0]), scale).cast("double"), rnd(exact_sum(c) / F.count(as_col(c)), scale))


def rounded_sum(c, scale: int = 2) -> Column:
    """Exact sum rounded half to even at ``scale``, as a double."""
    return _exactly(c, F.bround(F.sum(_split(c)[0]), scale).cast("double"), rnd(exact_sum(c), scale))


def share_of_total(df: DataFrame, col: str, out: str, scale: int = 4) -> DataFrame:
    """Add ``out`` = the row's percentage of the column total over all rows,
    rounded half to even at ``scale`` (divide first, then times 100); null
    when the total is 0."""
    total = df.agg(exact_sum(col).alias("__total"))
    ratio = F.try_divide(F.col(col), F.when(F.col("__total") != 0, F.col("__total")))
    return df.crossJoin(F.broadcast(total)).withColumn(out, rnd(ratio * F.lit(100.0), scale)).drop("__total")


def group_share(df: DataFrame, key: str, count_name: str = "total_patients", pct_name: str = "share_pct") -> DataFrame:
    """Rows per ``key`` and each group's share of all rows in percent (two
    places, half up), largest group first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("__all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(key, count_name, share_pct(F.col(count_name), F.col("__all")).alias(pct_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_first())
    )


def share_within_group(
    df: DataFrame, outer: str, inner: str, count_name: str = "total", pct_name: str = "pct_within_condition"
) -> DataFrame:
    """Rows per ``(outer, inner)`` pair and the pair's percentage of its
    ``outer`` group. The window runs on the aggregated pairs only."""
    pairs = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(outer)
    return (
        pairs.withColumn(pct_name, share_pct(F.col(count_name), F.sum(count_name).over(w)))
        .orderBy(F.col(outer).asc_nulls_first(), F.col(inner).asc_nulls_first())
    )


def rank_groups(df: DataFrame, key: str, count_name: str = "total_patients", rank_name: str = "rank") -> DataFrame:
    """Rows per ``key`` and a competition rank (1 + groups with strictly more
    rows; ties share a rank and the next rank skips).

    The rank depends only on the count, so it is computed over the histogram
    of distinct counts, which has at most sqrt(2 * rows) entries, and joined
    back on the count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    hist = counts.groupBy(count_name).agg(F.count(F.lit(1)).alias("__groups"))
    w = Window.orderBy(F.col(count_name).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_name, (F.coalesce(F.sum("__groups").over(w), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    return counts.join(ranks, count_name).select(key, count_name, rank_name)


def top_k(df: DataFrame, key: str, measures: dict[str, Column], order_col: str, k: int, rank_name: str) -> DataFrame:
    """Aggregate ``measures`` per ``key`` and keep the ``k`` best groups by
    ``order_col`` descending, ties by ``key`` ascending, numbered 1..k.

    ``orderBy(...).limit(k)`` plans a distributed top-k (each partition keeps
    its own k), so only k rows per partition reach the final step.
    """
    agg = df.groupBy(key).agg(*[c.alias(n) for n, c in measures.items()])
    top = agg.orderBy(F.col(order_col).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(order_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias(rank_name), key, *measures.keys())


def pivot_sum(
    df: DataFrame, index: Sequence[str], name: str, value: str, values: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``index`` tuple and one summed column per value of
    ``name`` in ascending order; missing combinations are 0. Passing
    ``values`` skips the job that discovers them. A value may be named like
    an index column; both columns are then in the result."""
    grouped = df.groupBy(*index)
    pivoted = (grouped.pivot(name, list(values)) if values is not None else grouped.pivot(name)).agg(
        F.sum(value)
    )
    names = pivoted.columns[len(index):]
    placed = pivoted.toDF(*[f"c{i}" for i in range(len(pivoted.columns))])  # told apart by position
    metrics = sorted(range(len(names)), key=names.__getitem__)
    return placed.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(index)],
                         *[F.coalesce(F.col(f"c{len(index) + i}"), F.lit(0.0)).alias(names[i]) for i in metrics])


def count_by(df: DataFrame, dims: Sequence[str], name: str = "total") -> DataFrame:
    """Rows per combination of ``dims`` present (nulls are their own value)."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str, ignore_case_accents: bool = False, count_name: str = "rows") -> DataFrame:
    """Distinct values of ``col`` with their row counts, ascending, null
    first. Ignoring case and accents, values that fold alike form one value,
    shown as its binary-smallest spelling."""
    from tidyspark.functions.collation import fold

    key = fold(col) if ignore_case_accents else F.col(col)
    return (
        df.groupBy(key.alias("__k"))
        .agg(F.min(col).alias(col), F.count(F.lit(1)).alias(count_name))
        .select(col, count_name)
        .orderBy(F.col(col).asc_nulls_first())
    )
