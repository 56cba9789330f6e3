"""Row and column operators: ``DataFrame -> DataFrame``, chained with
``df.transform``. All are narrow (no shuffle) and keep filters and
projections visible to Catalyst, so they push into the scan where possible."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions._cols import as_col
from tidyspark.functions.collation import fold, fold_text
from tidyspark.functions.dates import timestamp_bound


def normalized_name(name: str) -> str:
    """``" Boxes Shipped "`` gives ``boxes_shipped``; hyphens stay."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and underscore every column name; collisions fail."""
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns; absent ones are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def filter_date_range(df: DataFrame, col, lo, hi) -> DataFrame:
    """Keep ``lo <= col <= hi``; a date bound means midnight; nulls go."""
    c = as_col(col)
    return df.filter(c.between(timestamp_bound(lo), timestamp_bound(hi)))


def filter_in(df: DataFrame, col, values: Iterable) -> DataFrame:
    """Case-sensitive membership."""
    return df.filter(as_col(col).isin(list(values)))


def filter_text(df: DataFrame, col, value: str, prefix: bool = False) -> DataFrame:
    """Equality or prefix match ignoring case and accents."""
    key, v = fold(col), F.lit(fold_text(value))
    return df.filter(F.startswith(key, v) if prefix else key == v)


def filter_null_or_blank(df: DataFrame, col) -> DataFrame:
    """Rows whose text is null or exactly ``''``."""
    return df.filter(F.coalesce(as_col(col), F.lit("")) == F.lit(""))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any listed column is null."""
    return df.dropna(how="any", subset=list(cols))


def drop_when_all_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every listed column is null."""
    return df.dropna(how="all", subset=list(cols))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """SQL ``DELETE``: remove rows where the predicate is true; rows where it
    is null stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Change column types with ANSI casts, failing on bad values."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def drop_incomplete_rows(df: DataFrame, all_of: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Drop rows missing every column of ``all_of``, then rows missing any
    column of ``required`` (blank text should already be null)."""
    return drop_missing(drop_when_all_missing(df, all_of), required)


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False, nulls_last: bool = True,
              tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort with explicit null placement (nulls last, as dataframe tools do;
    pass ``nulls_last=False`` for SQL's ascending nulls-first) and optional
    tie-breaking columns so the order is total."""
    def order(c):
        col = F.col(c)
        if descending:
            return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
        return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()

    return df.orderBy(*[order(k) for k in keys], *[F.col(t) for t in tie_breakers])
