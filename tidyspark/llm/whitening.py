"""Whitened embeddings: principal components scaled to equal variance.

Vectors are put on a grid of whole numbers, and equal ones are grouped. The
covariance and the projection are then computed once per distinct vector, and
joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.staging import written
from tidyspark.llm.vectors import on_grid, unpacked, usable

NO_VARIANCE = 1e-12  # of the largest; what a component has by rounding alone


def _sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """Total weight, and the exact weighted sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, x = batch.column("weight").to_numpy(), unpacked(batch.column("x")).astype(object)
            totals = [int(w.sum()), *(w.astype(object) @ x)]
            yield pa.record_batch([pa.array(range(len(totals)), pa.int32()), pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))], ["i", "total"])

    added = distinct.select("weight", "x").mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    return (int(added[0].total), [int(r.total) for r in added[1:]]) if added else (0, [])


def _covariance(rows: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], size: int, n: int) -> np.ndarray:
    """Weighted covariance of ``size`` dimensions. Each task multiplies its own
    rows; the products are then added row by row of the matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = centred(batch)
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    def add(partial: pa.Table) -> pa.Table:
        products = np.sum([p.as_py() for p in partial.column("products")], axis=0)
        return pa.table({"i": partial.column("i").slice(0, 1), "products": pa.array([products], pa.list_(pa.float64()))})

    kind = "i int, products array<double>"
    found = rows.mapInArrow(multiply, kind).groupBy("i").applyInArrow(add, kind).orderBy("i").collect()
    return np.array([r.products for r in found]) / n


def whiten(rows: DataFrame, components: int = 16, weigh_copies: bool = False, scale: int = 64, shift: int = 1_000_000,
           vector_column: str = "embedding") -> tuple[DataFrame, dict]:
    """Whitened vectors, and figures of the fit.

    Each component c of a vector becomes ``floor(scale * c) + shift``. The fit
    counts every distinct vector once or, with ``weigh_copies``, as often as it
    occurs. The table has the columns of ``rows`` but for the vector, in a struct
    ``about``, with ``whitened``, up to ``components`` values by falling
    variance, and ``deviation``, the exact squared distance of n times the vector
    from the sum of all. The figures are ``n``, ``explained`` (each component's
    share of the variance) and ``identity_error`` (largest difference between the
    covariance of what is whitened and the identity).

    Null and empty vectors and those with null or non-finite components are left
    out; other rows stay one by one, repeated or not. Components without any
    variance have null values and are left out of the error. Vectors of different
    lengths raise an error. An empty table stays empty, with n 0."""
    about = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector_column])
    kept = written(rows.where(usable(vector_column)).select(about.alias("about"), on_grid(vector_column, scale, shift).alias("x")), "grid_vectors")
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = written(kept.groupBy("x").agg(weight.alias("weight")), "distinct_vectors")
    n, sums = _sums(distinct)
    d = len(sums)
    k = min(components, d)

    def apart(batch: pa.RecordBatch) -> np.ndarray:
        """n times the vectors minus the sums, exactly."""
        x = unpacked(batch.column("x"))
        fits = n * int(np.abs(x).max(initial=0)) < 2**62 and max(map(abs, sums)) < 2**62
        return n * x - np.array(sums) if fits else n * x.astype(object) - np.array(sums, object)

    variances, axes = np.linalg.eigh(_covariance(distinct, lambda batch: apart(batch).astype(float) / n, d, n)) if n else (np.zeros(0), np.zeros((0, 0)))
    variances, axes = np.maximum(variances[::-1], 0), axes[:, ::-1]
    varied = int(np.count_nonzero(variances[:k] > NO_VARIANCE * variances.max(initial=0)))
    scaled = axes[:, :varied] / np.sqrt(variances[:varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = apart(batch)
            exact = x.astype(object) if np.abs(x).max(initial=0) ** 2 >= 2**62 / d else x
            values = [[*v, *[None] * (k - varied)] for v in ((x.astype(float) / n) @ scaled).tolist()]
            yield pa.record_batch([batch.column("x"), batch.column("weight"), pa.array(values, pa.list_(pa.float64())),
                                   pa.array([Decimal(int(s)) for s in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))],
                                  ["x", "weight", "whitened", "deviation"])

    projected = written(distinct.select("x", "weight").mapInArrow(project, "x binary, weight bigint, whitened array<double>, deviation decimal(38,0)"), "whitened_vectors")
    error = 0.0
    if varied:
        means = projected.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(varied)]).first()
        found = _covariance(projected, lambda batch: np.array([v[:varied] for v in batch.column("whitened").to_pylist()]) - np.array(means), varied, n)
        error = float(np.abs(found - np.eye(varied)).max())
    joined = kept.join(projected.select("x", "whitened", "deviation"), "x").select("about", "whitened", "deviation")
    total = variances.sum() or 1.0
    return joined, {"n": n, "explained": (variances[:k] / total).tolist(), "identity_error": error}
