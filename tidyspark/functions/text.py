"""Text cleaning expressions: ``Column -> Column``, all evaluated inside the JVM.

The cleaners reproduce Python string semantics where business scripts relied on
them (``str.strip``, ``str.title``) and SQL semantics where SQL cleaning did
(``TRIM``, ``INITCAP``, ``UPPER``). Spark's look-alikes differ in small ways:
``trim`` only removes spaces and ``initcap`` only starts words after a space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyspark.functions._cols import as_col

# Every code point Python's str.isspace() accepts; str.strip() removes these.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# The same set as a Java regex character class, for collapsing runs.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"

# Python starts a new word after any uncased character, so title case works
# on maximal runs of cased characters (upper, lower or title case letters).
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_CASED_RUNS = f"[{_CASED}]+|[^{_CASED}]+"

_LETTERS_AND_SPACES = "^[A-Za-z ]*$"
# A private-use character that business text does not contain, used as a
# temporary word marker by title().
_MARK = "\ue000"

_MAX_LEN = 2147483647


def strip(c) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space.

    U+200E and other format marks are not white space and stay.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def trim_spaces(c) -> Column:
    """SQL ``TRIM``: remove leading and trailing spaces only (tabs stay)."""
    return F.trim(as_col(c))


def trim_text(c, fill: str | None = "", spaces_only: bool = False) -> Column:
    """Fill nulls with ``fill`` (unless None), then strip the edges.

    ``spaces_only`` switches to SQL ``TRIM`` semantics, which keep tabs.
    """
    col = as_col(c)
    if fill is not None:
        col = F.coalesce(col, F.lit(fill))
    return trim_spaces(col) if spaces_only else strip(col)


def title(c) -> Column:
    """Python ``str.title()``.

    A cased letter is title case when it starts a run of cased characters and
    lower case otherwise, so ``o'neil 3m sub-cat`` becomes ``O'Neil 3M Sub-Cat``.

    ``initcap`` starts words only after spaces, so a marker and a space are
    put after every uncased character, ``initcap`` runs, and the markers go
    again. ``initcap`` applies the Unicode title-case mapping to the first
    letter (``ǆ`` gives ``ǅ``). Text of ASCII letters and spaces needs only
    ``initcap``; text that already holds the marker character takes a
    slower route that capitalizes each run separately.
    """
    col = as_col(c)
    spaced = F.regexp_replace(col, F.lit(f"([^{_CASED}])"), F.lit("$1" + _MARK + " "))
    marked = F.regexp_replace(F.initcap(spaced), F.lit(_MARK + " "), F.lit(""))
    parts = F.regexp_extract_all(col, F.lit(_CASED_RUNS), 0)
    per_run = F.array_join(F.transform(
        parts,
        lambda p: F.concat(F.initcap(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, _MAX_LEN))),
    ), "")
    return (
        F.when(col.rlike(_LETTERS_AND_SPACES), F.initcap(col))
        .when(F.instr(col, _MARK) == 0, marked)
        .otherwise(per_run)
    )


def collapse_whitespace(c) -> Column:
    """Replace each run of Unicode white space by one space."""
    return F.regexp_replace(as_col(c), F.lit(_WS_CLASS + "+"), F.lit(" "))


def normalize_text(c) -> Column:
    """Strip, title case, then collapse inner white space runs to one space."""
    return collapse_whitespace(title(strip(c)))


def strip_title(c) -> Column:
    """Strip, then title case; inner spacing stays."""
    return title(strip(c))


def upper_case(c, strip_edges: bool = False) -> Column:
    col = as_col(c)
    return F.upper(strip(col) if strip_edges else col)


def capitalize_first(c) -> Column:
    """Upper-case the first character and leave the rest as it is."""
    col = as_col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, _MAX_LEN))


def initcap_trim(c) -> Column:
    """SQL ``TRIM(INITCAP(c))``: each space-separated word capitalized, the
    rest lower case, then edge spaces removed (a trailing tab stays)."""
    return F.trim(F.initcap(as_col(c)))


def blank_to_null(c, tokens: Iterable[str] = ()) -> Column:
    """Strip; blank text and any of ``tokens`` become null."""
    stripped = strip(c)
    out = F.nullif(stripped, F.lit(""))
    tokens = list(tokens)
    if tokens:
        out = F.when(~stripped.isin(tokens), out)
    return out


def mask_tokens(c, tokens: Iterable[str]) -> Column:
    """Null when the whole, unstripped cell equals one of ``tokens``."""
    col = as_col(c)
    return F.when(~col.isin(list(tokens)), col)


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def mask_tokens_of(name: str, tokens: Iterable[str]) -> Column:
    """:func:`mask_tokens` of column ``name`` read as text, written as one
    SQL expression (one call to build instead of one per token)."""
    quoted = "`" + name.replace("`", "``") + "`"
    listed = ", ".join(sql_string(t) for t in tokens)
    return F.expr(f"CASE WHEN CAST({quoted} AS STRING) IN ({listed}) THEN NULL ELSE CAST({quoted} AS STRING) END")


def split_person_name(c) -> tuple[Column, Column]:
    """First and last white-space separated token; one token fills both, an
    empty name gives two nulls. Middle tokens are ignored."""
    tokens = F.regexp_extract_all(as_col(c), F.lit(f"[^{_WS_CLASS[1:-1]}]+"), 0)
    return F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(-1))


def has_text(c) -> Column:
    return F.length(as_col(c)) > 0


def split_hierarchy(c, sep: str = ":") -> tuple[Column, Column]:
    """Split at the first separator: ``A:B:C`` gives ``A`` and ``B:C``.

    Without a separator the second level is null; null gives two nulls.
    """
    parts = F.split(as_col(c), F.lit(_regex_quote(sep)), 2)
    return F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))


def normalize_postal_code(c) -> Column:
    """Null becomes ``"0"``; otherwise the whole number as text, so
    ``5401.0`` gives ``5401`` (leading zeros of text input are lost)."""
    num = as_col(c).cast("string").try_cast("double")
    return F.coalesce(num, F.lit(0.0)).cast("long").cast("string")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
