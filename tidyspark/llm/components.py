"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.staging import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the least node among them: the
    larger neighbours (``both_ways``) or the smaller ones and the node itself."""
    if both_ways:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that can be reached, for every
    node of the edges ``a``, ``b`` (whole numbers) that has another neighbour.

    Alternates the two steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), which end in one star per component after a
    number of rounds that grows with the logarithm of its size. Each round is
    written to the shared work folder. Null ends and loops are ignored."""
    edges = written(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = _state(edges)
    while True:
        edges = written(_to_least(_to_least(edges, True), False), "edges")
        before, state = state, _state(edges)
        if state == before:
            stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
