"""Scores of texts under a word-pair language model with deleted interpolation.

The probability of a word mixes its relative frequency after the previous word
with its frequency anywhere. How much the first counts depends on how often the
previous word was seen; the weights are learned by expectation-maximisation on
held-out counts: each training document in turn is predicted from the counts of
all others, so scores do not depend on how documents are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.shards import QUESTION, answered, in_blocks, questions, read_answers
from tidyspark.llm.staging import written
from tidyspark.llm.words import LOWER, mix, words_of

END = np.uint64(0x5851F42D4C957F2D)  # closes every text and comes before its first word
BUCKETS = 48  # of contexts, by powers of two of their frequency
PRECISION = 1000  # ratios are kept to a thousandth of a power of ten
UNSEEN = np.iinfo(np.int16).min
ROUNDS = 50
_ONE = np.uint64(1)
_CELLS = pa.list_(pa.struct([("cell", pa.int64()), ("times", pa.int64())]))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and ends, keys of each with its predecessor, and where
    each text begins. Word keys are odd, pair keys even."""
    words = words_of(texts, LOWER)
    tokens = np.insert(words.hashes, words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    before = np.roll(tokens, 1)
    before[first[:-1]] = END
    return tokens | _ONE, mix(before * np.uint64(3) + tokens) & ~_ONE, first


def _counted(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their training counts here, the index of each token's word
    and of its pair, and where each text begins."""
    words, pairs, first = _tokens(block.column("text"))
    keys, index = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    trains = np.repeat(block.column("trains").to_numpy(), np.diff(first))
    own = np.bincount(index, np.concatenate([trains, trains]), len(keys)).astype("<u4")
    return keys, own, index[: len(words)], index[len(words) :], first


def _in_text(index: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in the token's own text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, place, times = np.unique(text * (index.max(initial=0) + 1) + index, return_inverse=True, return_counts=True)
    return times[place]


def _previous(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value of the token before; the first of a text follows its end."""
    before = np.roll(values, 1)
    before[first[:-1]] = values[first[1:] - 1]
    return before


def _ratios(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The context's bucket, and the rounded logarithm of the pair's frequency
    after the context over the word's count. Times the size of the corpus, that
    is how much likelier the word is after its predecessor than anywhere."""
    bucket = np.ceil(np.log2(context + 1.0)).astype(np.uint8)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log10(pair / context / (word + 1.0)) * PRECISION
    return bucket, np.where(pair > 0, np.rint(ratio), UNSEEN).astype("<i2")


def _zstd(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), "zstd", asbytes=True)


def _read(column: pa.Array, sizes: pa.Array, kind: str) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    return [np.frombuffer(pa.decompress(b, n * width, "zstd", asbytes=True), kind) for b, n in zip(column.to_pylist(), sizes.to_pylist())]


def _likelier(ratios: np.ndarray, scale: float) -> np.ndarray:
    return np.where(ratios == UNSEEN, 0.0, scale * 10.0 ** (ratios / PRECISION))


def learn_weights(buckets: np.ndarray, likelier: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each bucket of contexts, the weight of the pair frequency that makes
    the held-out tokens likeliest."""
    weights = np.full(BUCKETS, 0.5)
    total = np.bincount(buckets, times, BUCKETS)
    for _ in range(ROUNDS):
        part = weights[buckets] * likelier
        share = part / (part + 1 - weights[buckets])
        # One pseudo-token for each side keeps weights off 0 and 1, where texts could become impossible.
        weights = (np.bincount(buckets, times * share, BUCKETS) + 0.5) / (total + 1)
    weights[0] = 0.0  # a context that was never seen says nothing
    return weights


def score(docs: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all documents with a model learned from those where ``trains`` holds.

    Tokens are words between ASCII white space, A-Z in lower case, and an end
    per text. Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word
    frequency alone, add-one smoothed) and ``score`` (by the mixed model). A null
    text is an empty one; a null ``trains`` counts as false. Repeated ids are
    separate documents. Other columns are not read."""
    given = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_column).alias("text"))
    id_type = given.schema["doc_id"].dataType.simpleString()
    blocks, n = in_blocks(given)

    def ask(block: pa.Table) -> pa.Table:
        keys, own, *_ = _counted(block)
        return questions(block.column("block")[0].as_py(), n, keys, own)

    def totals(n_keys: int, index: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.bincount(index, own, n_keys).astype("<u8")[index]

    def size(keys: np.ndarray, index: np.ndarray, own: np.ndarray) -> list[int]:
        """Training tokens and distinct ones."""
        counts = np.bincount(index, own, len(keys))[(keys & _ONE) > 0]
        return [int(counts.sum()), int(np.count_nonzero(counts))]

    def predict(block: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, word, pair, first = _counted(block)
        total, sizes = read_answers(replies, "<u8", 2)
        total = total.astype(np.int64)
        bucket, ratio = _ratios(total[pair], total[_previous(word, first)], total[word])
        trains = np.repeat(block.column("trains").to_numpy(), np.diff(first))
        other_words = total[word] - _in_text(word, first)
        held = _ratios((total[pair] - _in_text(pair, first))[trains], _previous(other_words, first)[trains], other_words[trains])
        cells, times = np.unique(held[0].astype(np.int64) << 16 | (held[1].astype(np.int64) - UNSEEN), return_counts=True)
        per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
        m = block.num_rows
        columns = {
            "doc_id": block.column("doc_id").combine_chunks(), "trains": block.column("trains").combine_chunks(), "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(per_text(total[word] > 0), pa.int64()), "sizes": pa.array([sizes.tolist()] + [None] * (m - 1), pa.list_(pa.int64())),
            "word_counts": pa.array([float(np.sum(np.log10(total[word[a:b]] + 1.0))) for a, b in zip(first, first[1:])], pa.float64()),
            "buckets": pa.array([_zstd(bucket[a:b]) for a, b in zip(first, first[1:])], pa.binary()),
            "ratios": pa.array([_zstd(ratio[a:b]) for a, b in zip(first, first[1:])], pa.binary()),
            "held_out": pa.array([[{"cell": c, "times": t} for c, t in zip(cells.tolist(), times.tolist())]] + [None] * (m - 1), _CELLS)}
        return pa.table(columns)

    counts = answered(blocks.groupBy("block").applyInArrow(ask, QUESTION), "<u4", totals, size)
    told = written(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        predict, f"doc_id {id_type}, trains boolean, n_tokens bigint, n_known bigint, sizes array<bigint>, word_counts double, "
                 "buckets binary, ratios binary, held_out array<struct<cell:bigint,times:bigint>>"), "predictions")
    train_tokens, distinct = (n or 0 for n in told.agg(F.sum(F.col("sizes")[0]), F.sum(F.col("sizes")[1])).first())
    scale = float(train_tokens + distinct + 1)
    # At most 48 buckets times the rounded ratios, whatever the size of the corpus.
    cells = np.array(told.select(F.explode("held_out").alias("c")).groupBy("c.cell").agg(F.sum("c.times")).orderBy("cell").collect(), np.int64).reshape(-1, 2)
    weights = learn_weights(cells[:, 0] >> 16, _likelier((cells[:, 0] & 0xFFFF) + UNSEEN, scale), cells[:, 1])

    def add(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for sizes, buckets, ratios in batches:
            gains = []
            for b, r in zip(_read(buckets, sizes, "u1"), _read(ratios, sizes, "<i2")):
                gains.append(float(np.sum(np.log10(weights[b] * _likelier(r, scale) + 1 - weights[b]))))
            yield pa.array(gains, pa.float64())

    gain = F.arrow_udf(add, "double")("n_tokens", "buckets", "ratios")
    base = F.col("word_counts") - F.col("n_tokens") * F.lit(math.log10(scale))
    return (told.select("*", F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain).alias("score"))
            .select("doc_id", "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
