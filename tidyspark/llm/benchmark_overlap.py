"""Passages of benchmark items inside training documents.

Every run of documents gets a suffix array: the places where a benchmark match
could begin, sorted by the words that follow. Each suffix of each item is then
found by binary search, which gives all its verbatim occurrences; neighbouring
ones join into the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.words import ALPHANUMERIC, slices, words_of

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text that one scan column carries to the executors
MATCHES = "n_words bigint, matches array<struct<item:string,item_word:bigint,doc_word:bigint,words:bigint>>"
_MATCH = pa.struct([("item", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())])


@dataclass
class Suffixes:
    """Windows of a block of items, as sortable rows of word numbers."""

    items: list[str | None]
    vocabulary: np.ndarray
    owner: np.ndarray  # item of each window
    place: np.ndarray  # its first word there
    length: np.ndarray
    low: np.ndarray  # bounds of the documents' suffixes that begin with the window
    high: np.ndarray
    starts: np.ndarray  # sorted hashes of the first words of all windows
    start_words: int
    window: int


def _rows(numbers: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def _suffixes(items: list[tuple[str | None, str]], window: int) -> Suffixes | None:
    words = words_of(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
    if not len(words.hashes):
        return None
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    owner, counts = words.owner(), words.counts
    place = np.arange(len(numbers)) - words.first[owner]
    length = np.minimum(window, counts[owner])
    first = np.flatnonzero(place + length <= counts[owner])
    padded = np.concatenate([numbers + 1, np.zeros(window, np.int64)])
    rows = padded[first[:, None] + np.arange(window)]
    beyond = np.arange(window) >= length[first][:, None]
    k = int(min(3, length.min()))
    return Suffixes([i for i, _ in items], vocabulary, owner[first], place[first], length[first],
                    _rows(np.where(beyond, 0, rows)), _rows(np.where(beyond, 0xFFFFFFFF, rows)),
                    np.unique(words.runs(k)[0][first]), k, window)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _matches(texts: pa.Array, test: Suffixes) -> pa.StructArray:
    """Number of words of each text, and its longest matches."""
    words = words_of(texts, ALPHANUMERIC)
    heads, fits = words.runs(test.start_words)
    places = np.flatnonzero(fits & _among(heads, test.starts)[1]) if len(heads) else np.zeros(0, np.int64)
    owner = np.searchsorted(words.first, places, "right") - 1
    at = places[:, None] + np.arange(test.window)
    inside = at < words.first[owner + 1][:, None]
    number, known = _among(words.hashes[np.where(inside, at, 0)], test.vocabulary) if len(places) else (at, inside)
    rows = _rows(np.where(inside, np.where(known, number + 1, 0xFFFFFFFE), 0))
    order = np.argsort(rows, kind="stable")  # the suffix array
    low, high = np.searchsorted(rows[order], test.low), np.searchsorted(rows[order], test.high, "right")
    hits = high - low
    window = np.repeat(np.arange(len(hits)), hits)
    found = order[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
    doc, start = owner[found], places[found]
    item, item_word = test.owner[window], test.place[window]
    by = np.lexsort((start, start - item_word, item, doc))
    doc, start, item, item_word, size = doc[by], start[by], item[by], item_word[by], test.length[window][by]
    new = np.ones(len(by) + 1, bool)  # a window that does not continue the one before it, one word on
    new[1:-1] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(start) != 1) | (np.diff(item_word) != 1)
    a, b = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    columns = [pa.array([test.items[i] for i in item[a]], pa.string()), pa.array(item_word[a], pa.int64()),
               pa.array(start[a] - words.first[doc[a]], pa.int64()), pa.array(start[b] + size[b] - start[a], pa.int64())]
    offsets = np.searchsorted(doc[a], np.arange(len(texts) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(_MATCH)))
    return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), lists], ["n_words", "matches"])


def _scan(text: Column, items: list[tuple[str | None, str]], window: int) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        test = _suffixes(items, window)
        for batch in batches:
            if test is None:
                none = pa.ListArray.from_arrays(pa.array(np.zeros(len(batch) + 1, np.int32)), pa.array([], _MATCH))
                yield pa.StructArray.from_arrays([pa.array(words_of(batch, ALPHANUMERIC).counts, pa.int64()), none], ["n_words", "matches"])
            elif len(batch):
                yield pa.concat_arrays([_matches(s.column("text"), test) for s in slices(pa.record_batch({"text": batch}))])
            else:
                yield pa.array([], pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH))]))

    return F.arrow_udf(scan, MATCHES)(text)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def with_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", into: str = "overlap") -> DataFrame:
    """Add a struct column with ``n_words`` of the text and its ``matches``:
    runs of at least ``window`` words (whole items, if shorter) that stand
    verbatim in an item, with both places and the length in words. Letter case
    of A-Z and everything but letters and digits are ignored.

    The benchmark is the query set: it goes to the executors in blocks of
    bounded size, and the documents are neither shuffled nor read twice. Null or
    empty texts have no words and match nothing; an item without an id matches
    with a null ``item``. A column already named ``into`` is replaced."""
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).where(F.col(item_text_column).isNotNull())
    text = F.col(text_column)
    names = []
    for k, block in enumerate(_blocks(items)):
        names.append(f"__overlap_{k}")
        docs = docs.withColumn(names[-1], _scan(text, block, window))
    both = F.struct(F.col(names[0]).n_words.alias("n_words"), F.concat(*[F.col(n).matches for n in names]).alias("matches"))
    return docs.withColumn(into, both).drop(*names)


def words_covered(matches: str | Column) -> Column:
    """How many words of the document its matches cover, overlaps counted once."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.words).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, m: Column) -> Column:
        return F.struct(F.greatest(seen.to, m.b).alias("to"), (seen.n + F.greatest(m.b - F.greatest(m.a, seen.to), F.lit(0))).alias("n"))

    return F.aggregate(ordered, start, add, lambda seen: seen.n)
