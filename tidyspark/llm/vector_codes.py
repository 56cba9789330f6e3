"""Short codes for embedding vectors, by product quantisation.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry of its position's codebook. Lloyd's algorithm learns the
codebooks. The parts of an entry live together: they are stored by position,
entry and a salt that splits large entries over tasks. Each round adds up the
parts where they are, and only those that have found another entry move there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.staging import written
from tidyspark.llm.vectors import numbered, on_grid, packed, unpacked, usable

MEMBER = "row bigint, position int, entry int, moved boolean, distance bigint, part binary"


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lower one of equals) and the squared distance."""
    reach = int(max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)))
    most = parts.shape[1] * (2 * reach) ** 2
    if most >= 2**63:
        raise ValueError("components are too large for exact distances")
    kind = np.float64 if most < 2**53 else np.int64  # both exact; floating point is faster
    x, c = parts.astype(kind), book.astype(kind)
    apart = (c * c).sum(axis=1) - 2 * (x @ c.T)
    entry = apart.argmin(axis=1)
    return entry, (apart[np.arange(len(x)), entry] + (x * x).sum(axis=1)).astype(np.int64)


def _cut(vectors: DataFrame, parts: int) -> DataFrame:
    """A row per vector and position, not yet assigned."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unpacked(batch.column("x"))
            if x.shape[1] % parts:
                raise ValueError(f"vectors of length {x.shape[1]} have no {parts} equal parts")
            n = len(x) * parts
            yield pa.record_batch([pa.array(np.repeat(batch.column("row").to_numpy(), parts)), pa.array(np.tile(np.arange(parts, dtype=np.int32), len(x))),
                                   pa.array(np.full(n, -1, np.int32)), pa.array(np.ones(n, bool)), pa.array(np.zeros(n, np.int64)),
                                   packed(x.reshape(n, -1))], ["row", "position", "entry", "moved", "distance", "part"])

    return vectors.select("row", "x").mapInArrow(cut, MEMBER)


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Each part's nearest entry, and whether that is another one than before."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, position, before = unpacked(batch.column("part")), batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            entry, distance = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], distance[at] = nearest(x[at], books[p])
            yield pa.record_batch([batch.column("row"), batch.column("position"), pa.array(entry), pa.array(entry != before),
                                   pa.array(distance), batch.column("part")], ["row", "position", "entry", "moved", "distance", "part"])

    return members.mapInArrow(assign, MEMBER)


def _to_owners(assigned: DataFrame) -> DataFrame:
    """The parts that changed entry, brought to the tasks that own their new
    one. An entry has as many owners as its share of all parts calls for."""
    tasks = int(assigned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = assigned.groupBy("position", "entry").agg(F.count("*").alias("size"))  # at most a row per codebook entry
    total = sizes.agg(F.sum("size").alias("total"))
    owners = sizes.crossJoin(F.broadcast(total)).select("position", "entry", F.ceil(F.col("size") * tasks / F.col("total")).alias("owners"))
    moved = assigned.where("moved").join(F.broadcast(owners), ["position", "entry"])
    return moved.withColumn("salt", F.pmod(F.xxhash64("row"), "owners")).repartition("position", "entry", "salt").select(assigned.columns)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the floored mean of its parts; entries without parts stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            place = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            np.add.at(sums, place, unpacked(batch.column("part")))
            np.add.at(sizes, place, 1)
        position, entry = np.nonzero(sizes)
        yield pa.record_batch([pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(sizes[position, entry]),
                               pa.array(list(sums[position, entry]), pa.list_(pa.int64()))], ["position", "entry", "size", "sums"])

    partial = members.select("position", "entry", "part").mapInArrow(add, "position int, entry int, size bigint, sums array<bigint>")
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(books.shape[2])]
    books = books.copy()
    for found in partial.groupBy("position", "entry").agg(F.sum("size").alias("size"), F.array(*sums).alias("sums")).collect():
        books[found.position, found.entry] = [int(s) // found.size for s in found.sums]
    return books


def encode(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
           id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (position, entry, component).

    Components become whole numbers, ``floor(scale * c)``. Codebooks start as
    the parts of the ``entries`` vectors with the least ids (ties by content)
    and are improved in ``rounds`` rounds. The table has the columns of ``rows``
    but for the vector, in a struct ``about``, with ``codes``, an entry per
    position, and ``error``, the squared distance between vector and entries.

    Null and empty vectors and those with null or non-finite components are left
    out. Repeated rows and ids are coded row by row. Null ids come last. Vectors
    of different lengths, or too large for exact distances, raise an error. An
    empty table gives no codes and empty codebooks."""
    about = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector_column])
    kept = rows.where(usable(vector_column)).select(F.col(f"`{id_column}`").alias("id"), about.alias("about"), on_grid(vector_column, scale).alias("x"))
    vectors = written(numbered(kept), "vectors")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).collect()
    start = unpacked(pa.array([r.x for r in first], pa.binary())) if first else np.zeros((0, parts), np.int64)
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1) if first else np.zeros((parts, 0, 0), np.int64)

    assigned = written(_assigned(_cut(vectors, parts), books), "vector_parts")
    for _ in range(rounds if first else 0):
        arrived = written(_to_owners(assigned), "moved_parts")
        members = assigned.where("not moved").unionByName(arrived)
        books = _updated(members, books)
        assigned = written(_assigned(members, books), "vector_parts")
    codes = assigned.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("codes"), F.sum("distance").alias("error"))
    return vectors.select("row", "about").join(codes, "row").select("about", F.col("codes.entry").alias("codes"), "error"), books
