"""Embedding vectors as rows of whole numbers, packed into binary columns.

Whole numbers make sums and distances exact, so results do not depend on the
order in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GREATEST = 2.0**40  # of a component on its grid


def usable(vector: str) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    v = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return v.isNotNull() & (F.size(v) > 0) & finite


def on_grid(vector: str, scale: int, shift: int = 0) -> Column:
    """``floor(scale * c) + shift`` of each component c, packed."""

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            whole = np.floor(batch.flatten().to_numpy(zero_copy_only=False) * scale)
            if len(whole) and np.abs(whole).max() >= GREATEST:
                raise ValueError(f"a component is too large: {np.abs(whole).max() / scale}")
            ends = np.cumsum(pc.list_value_length(batch).to_numpy(zero_copy_only=False))
            yield packed(np.split(whole.astype("<i8") + shift, ends[:-1])) if len(batch) else pa.array([], pa.binary())

    return F.arrow_udf(convert, "binary")(F.col(f"`{vector}`").cast("array<double>"))


def packed(vectors) -> pa.Array:
    return pa.array([v.tobytes() for v in vectors], pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    """A matrix with a row per vector. Vectors must all have the same length."""
    if len(pc.unique(pc.binary_length(column))) > 1:
        raise ValueError("vectors differ in length")
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1 if len(column) else 0)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row``, unique also where rows repeat. Write the result before using it twice."""
    return rows.withColumn("row", F.monotonically_increasing_id())
