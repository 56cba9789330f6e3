"""Removal of passages that stand word for word in an earlier document.

Fixed, non-overlapping blocks of every document form the index. Every rolling
window of the same length probes it. A passage of two block lengths always holds
a whole block, so only passages around a hit are compared in full; overlapping
ones join into the longest exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.shards import QUESTION, answered, contains, in_blocks, questions, read_keys
from tidyspark.llm.words import PLAIN, Words, words_of

PASSAGE = 50
LAST = np.iinfo(np.int64).max  # documents without an id come after all others


def _anchor_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the window of ``size`` words at each word, and whether it fits
    in the document. 48 bits are enough to choose candidates."""
    hashes, fits = words.runs(size)
    return (hashes >> np.uint64(16)) << np.uint64(16), fits


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rolling windows, and for each whether a fixed block
    has it (1) and whether two documents here have it (2)."""
    hashes, fits = _anchor_keys(words, size)
    at = np.flatnonzero(fits)
    owner = words.owner()[at]
    keys, index = np.unique(hashes[at], return_inverse=True)
    facts = np.zeros(len(keys), np.uint8)
    facts[index[(at - words.first[owner]) % size == 0]] = 1
    least, most = np.full(len(keys), len(words.first)), np.full(len(keys), -1)
    np.minimum.at(least, index, owner)
    np.maximum.at(most, index, owner)
    facts[least < most] |= 2
    return keys, facts


def _shared(n: int, index: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """Whether a fixed block has the key, and at least two documents do."""
    fixed = np.bincount(index[(facts & 1) > 0], minlength=n) > 0
    several = (np.bincount(index, minlength=n) > 1) | (np.bincount(index[(facts & 2) > 0], minlength=n) > 0)
    return (fixed & several)[index]


def _stands_earlier(n: int, index: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether another block has the passage in a document with a smaller id."""
    everywhere = np.full(n, LAST)
    np.minimum.at(everywhere, index, least)
    return everywhere[index] < least


def _spread(marks: np.ndarray, back: int, ahead: int) -> np.ndarray:
    """Marks all places from ``back`` before to ``ahead`` after a marked one."""
    at = np.flatnonzero(marks)
    change = np.zeros(len(marks) + 1, np.int64)
    np.add.at(change, np.maximum(at - back, 0), 1)
    np.add.at(change, np.minimum(at + ahead + 1, len(marks)), -1)
    return np.cumsum(change)[:-1] > 0


def _passages(words: Words, ids: np.ndarray, size: int, where: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of passages, their distinct hashes, the index of each place's
    hash, and the least id here of a document with it."""
    hashes, fits = words.runs(size)
    at = np.flatnonzero(fits if where is None else fits & where)
    keys, index = np.unique(hashes[at], return_inverse=True)
    least = np.full(len(keys), LAST)
    np.minimum.at(least, index, ids[words.owner()[at]])
    return at, keys, index, least


def without_repeats(docs: DataFrame, passage: int = PASSAGE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``passage`` words (an even number)
    which also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Passages are judged on the input, not on what
    is left. Ids are whole numbers; documents without one come last and count as
    one document, as do rows with equal ids. A null text has no words. Other
    columns are not read."""
    half = passage // 2
    blocks, n = in_blocks(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")))

    def read(block: pa.Table) -> tuple[Words, np.ndarray]:
        return words_of(block.column("text"), PLAIN), block.column("doc_id").fill_null(LAST).to_numpy()

    def probe(block: pa.Table) -> pa.Table:
        return questions(block.column("block")[0].as_py(), n, *_anchors(read(block)[0], half))

    def extend(block: pa.Table, replies: pa.Table) -> pa.Table:
        words, ids = read(block)
        hashes, fits = _anchor_keys(words, half)
        hit = fits & contains(read_keys(replies), hashes)
        _, keys, _, least = _passages(words, ids, passage, _spread(hit, half - 1, 0))
        return questions(block.column("block")[0].as_py(), n, keys, least)

    def remove(block: pa.Table, replies: pa.Table) -> pa.Table:
        words, ids = read(block)
        at, keys, index, least = _passages(words, ids, passage)
        earlier = contains(read_keys(replies), keys)[index] | (least[index] < ids[words.owner()[at]])
        gone = np.zeros(len(words.hashes), bool)
        gone[at[earlier]] = True
        return _kept(block, words, _spread(gone, 0, passage - 1))

    anchors = answered(blocks.groupBy("block").applyInArrow(probe, QUESTION), "u1", _shared)
    passages = blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(extend, QUESTION)
    earlier = answered(passages, "<i8", _stands_earlier)
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def _kept(block: pa.Table, words: Words, gone: np.ndarray) -> pa.Table:
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    kept = []
    for text, a, b, n in zip(block.column("text"), words.first.tolist(), words.first[1:].tolist(), removed.tolist()):
        parts = (text.as_py() or "").encode().split()  # at ASCII white space
        kept.append(b" ".join(compress(parts, ~gone[a:b]) if n else parts).decode())
    return pa.table({"doc_id": block.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})
