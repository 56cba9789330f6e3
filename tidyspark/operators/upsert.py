"""Key-set operations for loading batches into a keyed table.

Keys compare null-safely (``<=>``), so null keys form one group and a re-load
is idempotent. Catalyst turns ``<=>`` into ordinary equi-join keys, so these
plan as hash or sort-merge semi/anti joins; the key side is reduced to its
distinct keys first (partial aggregation collapses hot keys map-side), and
adaptive execution splits a skewed probe side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{k}`").alias(f"__key_{i}") for i, k in enumerate(keys)]).distinct()


def _null_safe_on(left: DataFrame, keyset: DataFrame, keys: Sequence[str]):
    conds = [left[f"`{k}`"].eqNullSafe(keyset[f"__key_{i}"]) for i, k in enumerate(keys)]
    return reduce(lambda a, b: a & b, conds)


def rows_with_existing_key(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key occurs in ``existing`` (each once, however many
    existing rows match)."""
    if existing is None:
        return incoming.limit(0)
    ks = _key_set(existing, keys)
    return incoming.join(ks, _null_safe_on(incoming, ks, keys), "left_semi")


def rows_with_new_key(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is absent from ``existing``; all rows when
    there is no existing table yet."""
    if existing is None:
        return incoming
    ks = _key_set(existing, keys)
    return incoming.join(ks, _null_safe_on(incoming, ks, keys), "left_anti")


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Bag union aligned by name; columns absent on one side are null."""
    return df.unionByName(other, allowMissingColumns=True)


def upsert(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group replacement: drop every existing row whose key arrives, then
    append every incoming row (incoming duplicates all survive)."""
    if existing is None:
        return incoming
    kept = rows_with_new_key(existing, incoming, keys)
    return append_rows(kept, incoming).select(*existing.columns)
