"""Packing of documents into training sequences along a space-filling curve.

Documents with similar words get nearby positions on a Hilbert curve, so a
sequence holds neighbours in content. The documents are sorted by position
across the cluster and each partition is cut into full sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.tokens import id_encoder, parts
from tidyspark.llm.words import LOWER, slices, words_of

DIMENSIONS, BITS = 4, 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below
    ``2**bits`` (Skilling, "Programming the Hilbert curve", 2004)."""
    x = [c.astype(np.int64) for c in points.T]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0]) ^ swap
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[-1] & (1 << level)) != 0, turn ^ ((1 << level) - 1), turn)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ turn) >> level) & 1)
    return index


def content_position(text: str | Column) -> Column:
    """Position of a text on the curve. Each word adds +1 or -1 to every
    dimension, by its hash; the mean over the words is the document's point.
    Texts without words share the middle of the space."""

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for some in slices(pa.record_batch({"text": batch})):
                words = words_of(some.column("text"), LOWER)
                point = np.empty((some.num_rows, DIMENSIONS))
                for d in range(DIMENSIONS):
                    signs = ((words.hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
                    point[:, d] = np.diff(np.concatenate([[0], np.cumsum(signs)])[words.first])
                point /= np.maximum(words.counts, 1)[:, None]
                found.append(hilbert_index(((np.arctan(6 * point) / np.pi + 0.5) * ((1 << BITS) - 1)).astype(np.int64), BITS))
            yield pa.array(np.concatenate(found))

    return F.arrow_udf(place, "bigint")(text)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the tokens of all documents, each followed by ``end_id``, into
    sequences of ``length`` tokens.

    Returns one row per piece: the id, ``start`` (tokens of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` in its sequence.
    The tokens left at the end of a partition form sequences whose lengths are
    powers of two, so nothing is padded. A null text is an empty document, which
    still has its end token; repeated ids are separate documents. Other columns
    are not read."""
    # The range sort samples its input first, so positions are computed twice; writing the texts once more costs more memory than that.
    ordered = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
               .withColumn("position", content_position("text"))
               .repartitionByRange("position", "doc_id")
               .sortWithinPartitions("position", "doc_id", "text"))
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    closing = np.array([end_id], "<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        waiting: deque = deque()  # documents, or their rests, that no sequence holds yet
        tokens = 0
        rows: list[tuple] = []

        def take(size: int) -> None:
            nonlocal sequence, tokens
            offset = 0
            while offset < size:
                doc, start, ids, total = waiting.popleft()
                n = min(size - offset, len(ids) // 4)
                rows.append((doc, start, n, ids[: 4 * n], total, sequence, offset))
                if 4 * n < len(ids):
                    waiting.appendleft((doc, start + n, memoryview(ids)[4 * n :], total))
                offset += n
            sequence += 1
            tokens -= size

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema]
            rows.clear()
            return pa.record_batch(columns, schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64()),
                                          ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for some in slices(batch, most=1 << 20):
                texts = [list(parts(t or "")) for t in some.column("text").to_pylist()]
                encoded = iter(encode([p for t in texts for p in t]))
                for doc, text in zip(some.column("doc_id").to_pylist(), texts):
                    ids = b"".join([piece for _ in text for piece in next(encoded)]) + closing
                    waiting.append((doc, 0, ids, len(ids) // 4))
                    tokens += len(ids) // 4
                    while tokens >= length:
                        take(length)
                yield flush(schema)
        while tokens:
            take(1 << (tokens.bit_length() - 1))
        if rows:
            yield flush(schema)

    return ordered.select("doc_id", "text").mapInArrow(
        fill, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
