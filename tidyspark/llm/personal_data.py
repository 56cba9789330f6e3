"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Identifiers are found as they stand, and again in a normalised reading of the
text that undoes common disguises: look-alike letters, invisible characters,
spelled digits ("double five" too), and "at" or "dot" in words, brackets or
character references. A bare "at" before a domain that is written out stays as
it is: "look at example.com" is no address. Every character of the
normalised reading remembers where it came from, so spans always refer to the
text as given (in code points, end exclusive).
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domains = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").finditer
# Possessive digits that start where a run of digits starts: linear in the text, same matches.
_ips = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_cards = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_not_digits = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_plain(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the identifiers that stand undisguised in a text,
    leftmost first and without overlaps within a kind."""
    found = []
    if "@" in text:
        free = 0
        for m in _domains(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, "email", m.end()))
                free = m.end()
    for m in _ips(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in _cards(text):
        if m.end() - m.start() >= 12:
            digits = _not_digits.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _phones(text):
            if 9 <= len(_not_digits.sub("", m[0])) <= 15:
                found.append((m.start(), "phone", m.end()))
    return found


# Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKS_LIKE = str.maketrans("авеікмнорсѕтухјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТХІЈЅοαν",
                            "abeikmhopcstyxjdhqwABEZHIKMNOPTYXABEKMHOPCTXIJSoav")
_LOOKS_LIKE |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms of ASCII
_LOOKS_LIKE |= {c: plain for c in range(0x1D400, 0x1D800) if (plain := unicodedata.normalize("NFKC", chr(c))).isascii()}  # mathematical letters and digits
_LOOKS_LIKE |= {ord(c): "." for c in "。｡․"} | {0xFE6B: "@"}
_INVISIBLE = "­​‌‍⁠﻿"
# The mathematical letters as one range: a set of single characters this far up is searched one by one.
_strange = re.compile(f"[{_INVISIBLE}{''.join(re.escape(chr(c)) for c in _LOOKS_LIKE if c < 0x10000)}\U0001D400-\U0001D7FF]").search
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_digit = "(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"
_TIMES = {"": 1, "double": 2, "triple": 3}
_some = f"(?:(?:double|triple) )?{_digit}"

# What one step of the transducer reads, by group: at, dot, digits in words, plus, a slash within a number, nothing.
# Spaces are only read from the start of a run, which keeps the search linear.
_disguises = re.compile(
    r"(?P<at>(?:(?<! ) ++)?[(\[{<] ?(?:at|@) ?[)\]}>] *|(?<=[a-z0-9]) (?:at|@) (?=[a-z0-9-]+(?: dot | ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?)[a-z0-9])"
    r"|(?<=[a-z0-9]) @ ?(?=[a-z0-9])|(?<=[a-z0-9])@ (?=[a-z0-9-]+(?:\.| dot )[a-z0-9])"
    r"|&(?:#64|#x40|commat);|(?<=[a-z0-9])_at_(?=[a-z0-9-]+_dot_[a-z0-9]))"
    r"|(?P<dot>(?:(?<! ) ++)?[(\[{<] ?(?:dot|\.) ?[)\]}>] *|(?<=[a-z0-9]) dot (?=[a-z0-9])"
    r"|&(?:#46|#x2e|period);|(?<=[a-z0-9])_dot_(?=[a-z0-9])|(?<=[a-z0-9]) \. (?=(?:com|org|net|edu|gov|info)(?![a-z0-9])))"
    rf"|(?P<digits>(?<![a-z0-9]){_some}(?:[ -]{_some}){{2,}}(?![a-z0-9])|(?<![a-z0-9])(?:double|triple) {_digit}(?![a-z0-9])|(?<![a-z0-9]){_digit}(?= dot )|(?<= dot ){_digit}(?![a-z0-9]))"
    rf"|(?P<plus>(?<![a-z0-9])plus (?={_digit}|[0-9]))"
    rf"|(?P<slash>(?<=[0-9]) ?/ ?(?=[0-9]))|(?P<nothing>[{_INVISIBLE}]+)", re.I | re.A)
# Something that every disguise in plain letters holds, except for a plus; quick to search, as it starts with few characters.
_hint = re.compile(rf"[@ (\[{{<&_-](?:(?<=&)(?:#|commat|period)|(?<=_)(?:at|dot)_|(?<= )\. |(?<=double |triple ){_digit}|(?<=@) |(?<= )@|(?<= )dot |(?<=[(\[{{<]) ?(?:at|dot|@|\.) ?[)\]}}>]|(?<=[ -]){_digit}[ -](?:double |triple )?{_digit})", re.I | re.A).search
_digit_word = re.compile(f"(?:(double|triple) )?({_digit})", re.I)


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text with disguises undone, and for each of its characters the start
    and end of the characters it stands for."""
    text = text.translate(_LOOKS_LIKE)  # one for one
    out, starts, ends, at = [], [], [], 0
    # A bracket may stand in a phone number only, so a slash read as one makes no card number of a date or path.
    slash = "(" if "+" in text or "plus " in text.lower() else None

    def put(characters: str, a: int, b: int) -> None:
        out.append(characters)
        starts.extend([a] * len(characters))
        ends.extend([b] * len(characters))

    def copy(a: int, b: int) -> None:
        out.append(text[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))

    for m in _disguises.finditer(text):
        copy(at, m.start())
        at = m.end()
        if m.lastgroup == "digits":
            for w in _digit_word.finditer(text, m.start(), m.end()):
                put(_DIGITS[w[2].lower()] * _TIMES[(w[1] or "").lower()], w.start(), w.end())
        elif m.lastgroup == "slash" and not slash:
            copy(m.start(), m.end())
        else:
            put({"slash": slash, "at": "@", "dot": ".", "plus": "+", "nothing": ""}[m.lastgroup], m.start(), m.end())
    copy(at, len(text))
    return "".join(out), starts, ends


def may_be_disguised(text: str) -> bool:
    """False only if the normalised reading is the text itself."""
    return bool((not text.isascii() and _strange(text)) or "plus " in text.lower() or ("+" in text and "/" in text) or _hint(text))


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text as (kind, start, end, plain), by start and
    then kind; ``plain`` tells those that needed no normalising. A disguised
    one is left out if a plain one of its kind already covers it. None for a
    null or empty text."""
    if not text:
        return []
    plain = find_plain(text)
    found = {(s, k, e): True for s, k, e in plain}
    if may_be_disguised(text):
        reading, starts, ends = normalise(text)
        for s, kind, e in find_plain(reading):
            a, b = starts[s], ends[e - 1]
            if not any(k == kind and x <= a and b <= y for x, k, y in plain):
                found[a, kind, b] = False
    return [(k, s, e, found[s, k, e]) for s, k, e in sorted(found, key=lambda f: (f[0], KINDS.index(f[1]), f[2]))]


def personal_data(text: str | Column) -> Column:
    """Array of the spans ``find_spans`` gives for a text; empty for null."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "plain"), s)) for s in find_spans(t.as_py())] for t in batch], _SPAN_TYPE)

    return F.arrow_udf(find, SPANS)(text)


def redacted(text: str | Column) -> Column:
    """The text with each span replaced by its kind, such as ``<EMAIL>``.
    Overlapping spans become one. A null text stays null."""

    def hide(text: str | None) -> str | None:
        spans = sorted((s, e, k) for k, s, e, _ in find_spans(text))
        if not spans:
            return text
        out, at = [], 0
        for s, e, kind in spans:
            if s >= at:
                out += [text[at:s], f"<{kind.upper()}>"]
            at = max(at, e)
        return "".join([*out, text[at:]])

    def hide_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([hide(t.as_py()) for t in batch], pa.string())

    return F.arrow_udf(hide_all, "string")(text)
