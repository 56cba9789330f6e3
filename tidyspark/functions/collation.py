"""Comparison keys that ignore case and accents but not padding.

SQL cleaning scripts ran on accent- and case-insensitive collations, so two
layoff events ``Café`` and ``cafe`` are the same row there. Here the
comparison key of a text is its case- and accent-folded form: lower case,
accented letters replaced by their base letter, combining marks removed.
The key is a plain string, so grouping, joining and deduplicating on it use
Spark's ordinary hashing and stay inside generated code; keys are only used
for comparison and the returned columns keep their original values. (Spark's
ICU collation ``UNICODE_CI_AI`` groups the same way on Latin text but
recomputes a collation key at every hash and comparison.)
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidyspark.functions._cols import as_col
from tidyspark.functions.text import strip


def _accent_table() -> tuple[str, str]:
    """Lower-case letters whose canonical decomposition is a base letter plus
    combining marks, mapped to that base letter; then the combining marks
    themselves (U+0300..U+036F), which have no counterpart and are removed.
    Built from the Unicode database for the Latin, Greek and Cyrillic blocks."""
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and not unicodedata.combining(parts[0]) and all(unicodedata.combining(p) for p in parts[1:]):
            low = ch.lower()
            if len(low) == 1 and low not in src and low != parts[0].lower():
                src.append(low)
                dst.append(parts[0].lower())
    marks = "".join(chr(cp) for cp in range(0x0300, 0x0370))
    return "".join(src) + marks, "".join(dst)


_FOLD_FROM, _FOLD_TO = _accent_table()


def fold(c) -> Column:
    """Case- and accent-folded text: ``Café`` and ``CAFE`` both give ``cafe``;
    spaces and other characters are kept.

    Text whose character count equals its UTF-8 byte count is pure ASCII and
    needs only ``lower``; the accent table is applied to the rest.
    """
    low = F.lower(as_col(c))
    return F.when(F.length(low) == F.octet_length(low), low).otherwise(F.translate(low, _FOLD_FROM, _FOLD_TO))


def plain_upper(c) -> Column:
    """A name in its plainest spelling: no white space at the ends, no accents,
    upper case."""
    return F.upper(fold(strip(c)))


def fold_text(value: str) -> str:
    """The same folding for a Python string (a literal compared with keys)."""
    return "".join(
        ch for ch in unicodedata.normalize("NFD", value.lower()) if not ("\u0300" <= ch < "\u0370")
    )


def comparison_key(c, data_type: DataType, ignore_case_accents: bool = True) -> Column:
    """The column itself, or its folded form for text."""
    col = as_col(c)
    if ignore_case_accents and isinstance(data_type, StringType):
        return fold(col)
    return col


def equals_ci(c, value: str) -> Column:
    return fold(c) == F.lit(fold_text(value))


def starts_with_ci(c, prefix: str) -> Column:
    return F.startswith(fold(c), F.lit(fold_text(prefix)))


def canonicalize_prefix(c, rules: list[tuple[str, str]]) -> Column:
    """Replace values that begin with a prefix (ignoring case and accents) by
    the canonical text: ``[("crypto", "Crypto")]`` maps ``CryptoCurrency`` and
    ``crypto currency`` to ``Crypto``. The first matching rule wins."""
    col = as_col(c)
    out = None
    for prefix, value in rules:
        cond = starts_with_ci(col, prefix)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return col if out is None else out.otherwise(col)


def override_by_key(key, target, mapping: dict[str, str]) -> Column:
    """``target`` replaced by ``mapping[key]`` where the key matches (ignoring
    case and accents), whether or not the target was blank."""
    tgt = as_col(target)
    out = None
    for k, v in mapping.items():
        cond = equals_ci(key, k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return tgt if out is None else out.otherwise(tgt)
