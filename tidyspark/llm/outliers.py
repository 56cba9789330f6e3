"""Quality rules: simple per-text limits, and robust multivariate outliers.

Each text gives a few counts. Their transformed rates are compared with the
usual rates of the text's language and source, estimated from the most
concentrated half of the group (minimum covariance determinant), so junk does
not widen the limits that should reject it. Texts with nearly equal rates are
added up first; what is left of a group is small whatever its size, and the half
is sought there, from several starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.staging import written
from tidyspark.llm.words import PLAIN, mix, slices, words_of

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
RATES = ("symbols", "capitals", "repeats", "repeated_lines", "word_length")
# Spread that every rate is granted, however alike a group's texts are.
LEAST_SPREAD = (0.05, 0.05, 0.05, 0.08, 0.12)
CORE_SHARE = 0.5  # of a group's texts, those that its centre and covariance come from
CORE_SPREAD = 1.92  # variance of normal data with five rates over that of its inner half
QUARTILES = (0.25, 0.5, 0.75)
MOST_PLACES = 40  # cells along a rate; what lies beyond shares the last one
SETTLED = 1e-6  # fall of the log determinant in a step that is too small to go on
BORROWED = 100.0  # texts' worth of weight of the parent group (language, then all) in a group's estimates
GREATEST_DISTANCE = 4.25  # of normal data with five rates, 0.3% lie farther out


def _repeated_words(hashes: np.ndarray, fits: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks words inside a run that occurs twice or more in the same text."""
    at = np.flatnonzero(fits)
    keys = mix(hashes[at] + mix(owner[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at) + 1, bool)
    twice[:-1][1:] = same
    twice[:-1][:-1] |= same
    starts = at[order[twice[:-1]]]
    change = np.zeros(len(fits) + WINDOW + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return np.cumsum(change)[: len(fits)] > 0


def _lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def text_counts(text: str | Column) -> Column:
    """Struct of counts of a text (all 0 for null): words between ASCII white
    space, their characters, symbols such as # and |, lines equal to an earlier
    line, words in five-word runs that the text repeats, lines, and capitals."""

    in_symbols = np.isin(np.arange(256), list(SYMBOLS))
    in_capitals = (np.arange(256) >= 65) & (np.arange(256) <= 90)
    in_words = (PLAIN != 0) & ((np.arange(256) & 0xC0) != 0x80)  # a character's first byte

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((len(COUNTS), 0), np.int64)]
            for some in slices(pa.record_batch({"text": batch})):
                texts = some.column("text")
                words = words_of(texts, PLAIN)

                def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[bounds])

                repeated = _repeated_words(*words.runs(WINDOW), words.owner())
                lines = np.array([_lines(t) if t else (0, 0) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
                parts.append(np.stack([words.counts, per_text(in_words[words.data], words.text_start),
                                       per_text(in_symbols[words.data], words.text_start), lines[:, 1],
                                       per_text(repeated, words.first), lines[:, 0],
                                       per_text(in_capitals[words.data], words.text_start)]))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], list(COUNTS))

    return F.arrow_udf(count, ", ".join(f"{c} bigint" for c in COUNTS))(text)


def fails_limits(counts: str) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated runs."""
    c = F.col(counts)
    return (c.n_words < 10) | (100 * c.n_repeat_words > 20 * c.n_words)


def _rates(counts: str) -> Column:
    """Rates that do not depend on a text's length; short texts lean towards
    the usual value, since a few words say little."""
    c = F.col(counts)
    n = c.n_words + F.lit(50.0)
    return F.array(c.n_symbols / n, c.n_capitals / (c.word_chars + F.lit(250.0)), c.n_repeat_words / n,
                   c.n_dup_lines / (c.n_lines + F.lit(10.0)), F.log((c.word_chars + F.lit(275.0)) / n))


_PAIRS = [(i, j) for i in range(len(RATES)) for j in range(i, len(RATES))]
N_MOMENTS = len(RATES) + len(_PAIRS)  # means of the rates and of their products


def _cells(sound: DataFrame) -> DataFrame:
    """Texts of a language and source with nearly equal rates, added up: how many
    there are, and the sums of their rates and products. Cells are as wide as the
    least spread, so a group has at most about two million, mostly hundreds, however
    many texts it holds."""
    x = [F.col("rates")[i] for i in range(len(RATES))]
    place = [F.least(F.floor(v / F.lit(step)), F.lit(MOST_PLACES)).alias(f"c{i}") for i, (v, step) in enumerate(zip(x, LEAST_SPREAD))]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in _PAIRS]
    return sound.groupBy("lang", "source", *place).agg(F.count("*").cast("double").alias("n"), F.array(*sums).alias("sums")).select("lang", "source", "n", "sums")


def shape(means: np.ndarray, widened: float = CORE_SPREAD) -> tuple[np.ndarray, np.ndarray, float]:
    """Centre, inverse covariance and the covariance's log determinant."""
    d = len(RATES)
    cov = np.zeros((d, d))
    for (i, j), m in zip(_PAIRS, means[d:]):
        cov[i, j] = cov[j, i] = m - means[i] * means[j]
    cov = widened * cov + np.diag(np.square(LEAST_SPREAD))
    return means[:d], np.linalg.inv(cov), float(np.linalg.slogdet(cov)[1])


def _reach(values: np.ndarray, n: np.ndarray, share: float) -> float:
    """The value that a share of all texts does not exceed."""
    order = np.argsort(values)
    return float(values[order][np.searchsorted(np.cumsum(n[order]), share * n.sum())])


def _starts(n: np.ndarray, centres: np.ndarray, sums: np.ndarray) -> Iterator[np.ndarray]:
    """Moments to start from: those of all texts, and those of uncorrelated
    rates around each quartile, as wide as the quartiles are apart."""
    yield sums.sum(axis=0) / n.sum()
    quartiles = np.array([[_reach(c, n, q) for c in centres.T] for q in QUARTILES])
    spread = (quartiles[2] - quartiles[0]) / 1.349
    for x in quartiles:
        yield np.array([*x, *(x[i] * x[j] + (spread[i] ** 2 if i == j else 0.0) for i, j in _PAIRS)])


def concentrated(n: np.ndarray, sums: np.ndarray, borrowed: float = 0.0, usual: np.ndarray | float = 0.0, usual_edge: float = 0.0
                 ) -> tuple[float, np.ndarray, float]:
    """The most concentrated half of a group (minimum covariance determinant):
    its number of texts, the sums of their moments, and how far it reaches.

    From each start, the nearest half gives the next estimate until the
    determinant falls no more; the least one wins. A group of few texts leans
    towards the moments and the reach of a larger one, which count as
    ``borrowed`` texts, or a single text would always be a core of its own."""
    centres, best = sums[:, : len(RATES)] / n[:, None], None
    for means in _starts(n, centres, sums):
        (centre, inverse, _), before = shape(means, 1.0), np.inf
        while True:
            gap = centres - centre
            distance = np.sqrt(np.maximum(((gap @ inverse) * gap).sum(axis=1), 0))
            edge = _reach(distance, n, CORE_SHARE)
            if borrowed:  # else rounding could put the edge before the texts it reaches and leave the core empty
                edge = (n.sum() * edge + borrowed * usual_edge) / (n.sum() + borrowed)
            core = distance <= edge
            size, total = float(n[core].sum()), sums[core].sum(axis=0)
            centre, inverse, log_det = shape((total + borrowed * usual) / (size + borrowed))
            if best is None or log_det < best[0]:
                best = log_det, size, total, edge
            if log_det > before - SETTLED:
                break
            before = log_det
    return best[1:]


def _columns(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return cells.column("n").to_numpy(), np.array(cells.column("sums").to_pylist())


def _usual(sound: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the rates of each language and source."""
    cells = written(_cells(sound), "rate_cells")

    def of_language(group: pa.Table) -> pa.Table:
        size, total, edge = concentrated(*_columns(group))
        return pa.table({"lang": group.column("lang").slice(0, 1), "size": [size], "total": pa.array([total], pa.list_(pa.float64())), "edge": [edge]})

    # The same rates in several sources of a language stay cells of their own; that changes no sum.
    languages = written(cells.groupBy("lang").applyInArrow(of_language, "lang string, size double, total array<double>, edge double"), "language_rates")
    moments = [F.col("total")[i] for i in range(N_MOMENTS)]
    everything = languages.agg(F.array(*[F.sum(m) / F.sum("size") for m in moments]).alias("of_all"))  # one row
    leaning = F.zip_with("total", "of_all", lambda own, all_: (own + BORROWED * all_) / (F.col("size") + BORROWED))
    parents = languages.crossJoin(F.broadcast(everything)).select("lang", leaning.alias("usual"), "edge")

    def of_source(group: pa.Table) -> pa.Table:
        usual, edge = np.array(group.column("usual")[0].as_py()), group.column("edge")[0].as_py()
        size, total, _ = concentrated(*_columns(group), BORROWED, usual, edge)
        centre, inverse, _ = shape((total + BORROWED * usual) / (size + BORROWED))
        kind = pa.list_(pa.float64())
        return pa.table({"lang": group.column("lang").slice(0, 1), "source": group.column("source").slice(0, 1),
                         "centre": pa.array([centre], kind), "inverse": pa.array([inverse.ravel()], kind)})

    estimates = cells.join(parents, "lang").groupBy("lang", "source").applyInArrow(of_source, "lang string, source string, centre array<double>, inverse array<double>")
    return written(estimates, "text_rates")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each text's distance from its language and source."""
    gap = [F.col("rates")[i] - F.col("centre")[i] for i in range(len(RATES))]
    square = sum((gap[i] * gap[j] * F.col("inverse")[i * len(RATES) + j] * (1 if i == j else 2) for i, j in _PAIRS), F.lit(0.0))
    return rows.join(estimates, ["lang", "source"]).withColumn("distance", F.sqrt(F.greatest(square, F.lit(0.0)))).drop("centre", "inverse")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document: its id, ``counts``, ``fails_limits``, the
    Mahalanobis ``distance`` from its language and source, and ``kept``.

    A null text counts as empty and fails the limits; null languages and
    sources form groups of their own. Repeated ids are judged row by row. Only
    the four named columns are read."""
    counted = written(docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
                                  F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                                  text_counts(F.col(text_column)).alias("counts")), "text_counts")
    rows = counted.withColumn("fails_limits", fails_limits("counts")).withColumn("rates", _rates("counts"))
    sound = rows.where(~F.col("fails_limits"))
    far = _with_distance(sound, _usual(sound)).withColumn("kept", F.col("distance") <= GREATEST_DISTANCE)
    failed = rows.where("fails_limits").withColumn("distance", F.lit(None).cast("double")).withColumn("kept", F.lit(False))
    return far.unionByName(failed).select("doc_id", "counts", "fails_limits", "distance", "kept")
