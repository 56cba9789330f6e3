"""Questions of document blocks about keys of the whole corpus.

Some operators need, for nearly every word of every document, a fact about the
whole corpus: how often a pair of words occurs, or whether a passage stands
elsewhere. A row per word would move many times the input. Here a block of
documents sends each shard of the key range its distinct keys as one sorted,
packed array, and gets back one value per key, in the same order.

Documents fall into blocks by a hash of their content, so no source, language
or group of copies can fill one; keys are distinct per block, so a frequent key
costs a shard one entry per block. A block only writes to shards it has keys
for, so messages never outnumber keys, however many blocks and shards there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
QUESTION = "block bigint, shard bigint, keys binary, facts binary"
ANSWER = "block bigint, shard bigint, facts binary"


def pack(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight together: the high ones are
    mostly zero, and Spark's compression removes them."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys, as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "u8"), dtype=np.uint64)


def in_blocks(docs: DataFrame, text_column: str = "text") -> tuple[DataFrame, int]:
    """Add ``block``, and say how many blocks there are: as many as keep a
    block's text near eight million bytes, and enough to keep all tasks busy."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES + 1)
    return docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(n).cast("long"))), n


def questions(block: int, shards: int, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    """One row for each shard that some of the sorted ``keys`` fall in, with
    those keys and their ``facts``; a block without keys writes one empty row."""
    half = np.uint64(32)
    shard, first = np.unique((keys >> half) * np.uint64(shards) >> half, return_index=True) if len(keys) else ([0], [0])
    parts = list(zip(first, [*first[1:], len(keys)]))
    return pa.table({"block": pa.array([block] * len(parts), pa.int64()), "shard": pa.array(np.asarray(shard, np.int64)),
                     "keys": pa.array([pack_keys(keys[a:b]) for a, b in parts], pa.binary()),
                     "facts": pa.array([pack(facts[a:b]) for a, b in parts], pa.binary())})


def answered(asked: DataFrame, fact_type: str, answer: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
             summary: Callable[[np.ndarray, np.ndarray, np.ndarray], list[int]] | None = None) -> DataFrame:
    """Answer all questions, shard by shard.

    ``answer`` gets the number of distinct keys and, for each entry, the index
    of its key and its fact. It returns a value per entry; a block that gets
    true or false receives the keys that are true. ``summary`` gets the distinct
    keys, too, and gives whole numbers about the shard. They go to its first
    block, and zeros to the others, so the sums over all blocks are those over
    all shards."""

    def reply(shard: pa.Table) -> pa.Table:
        keys = [unpack_keys(k.as_py()) for k in shard.column("keys")]
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        facts = np.concatenate([unpack(f.as_py(), fact_type) for f in shard.column("facts")])
        values = answer(len(distinct), index, facts)
        told = np.array(summary(distinct, index, facts) if summary else [], "<i8")
        first = int(np.argmin(shard.column("block").to_numpy()))  # the same one if the task runs again
        ends = np.cumsum([len(k) for k in keys])
        parts = [values[e - len(k) : e] for k, e in zip(keys, ends)]
        replies = [(told * (i == first)).tobytes() + (pack_keys(k[v]) if v.dtype == bool else pack(v)) for i, (k, v) in enumerate(zip(keys, parts))]
        return pa.table({"block": shard.column("block"), "shard": shard.column("shard"), "facts": pa.array(replies, pa.binary())})

    return asked.groupBy("shard").applyInArrow(reply, ANSWER)


def read_keys(replies: pa.Table) -> np.ndarray:
    """The keys of a block that were answered with true, sorted."""
    return np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(r) for r in replies.sort_by("shard").column("facts").to_pylist())])


def contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values if len(keys) else np.zeros(len(values), bool)


def read_answers(replies: pa.Table, value_type: str, n_summary: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The values for a block's keys in the order asked, and the shards' summaries added up."""
    ordered = replies.sort_by("shard").column("facts").to_pylist()
    values = np.concatenate([unpack(r[8 * n_summary :], value_type) for r in ordered])
    return values, np.sum([np.frombuffer(r, "<i8", n_summary) for r in ordered], axis=0)
