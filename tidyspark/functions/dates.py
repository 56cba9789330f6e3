"""Date and timestamp parsing with explicit, ordered format lists.

Formats are tried in order and the first that parses wins, so results never
depend on which rows a partition happens to hold (format inference would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyspark.functions._cols import as_col
from tidyspark.functions.text import strip

# Day-first shapes of the retail exports: 5/3/2023, 05/03/2023, 05-03-2023.
DAY_FIRST = ("d/M/yyyy", "d-M-yyyy")
# Month-first text, as SQL STR_TO_DATE(c, '%m/%d/%Y') reads it.
MONTH_FIRST = ("M/d/yyyy",)
# The ledger accepts month-first text, then ISO dates.
MONTH_FIRST_OR_ISO = ("M/d/yyyy", "yyyy-MM-dd")
# ISO 8601 date-times with a zone offset, as the social API writes them.
OFFSET_TIMESTAMPS = ("yyyy-MM-dd'T'HH:mm:ssZ", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSZ")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_date(c, formats: Sequence[str] = MONTH_FIRST) -> Column:
    """The first format that parses the text gives the date; else null."""
    col = as_col(c)
    parsed = [F.try_to_date(col, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_date_strict(c, formats: Sequence[str] = DAY_FIRST, what: str = "date") -> Column:
    """As :func:`parse_date` on stripped text, but text that no format parses,
    blank text included, fails the query. Null stays null."""
    text = strip(c)
    parsed = parse_date(text, formats)
    bad = parsed.isNull() & text.isNotNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))).otherwise(parsed)


def parse_date_dayfirst(c, what: str = "date") -> Column:
    return parse_date_strict(c, DAY_FIRST + ("yyyy-MM-dd",), what)


def parse_timestamp_utc(c, formats: Sequence[str] = OFFSET_TIMESTAMPS) -> Column:
    """Offset text to the UTC wall-clock time as ``timestamp_ntz``; junk is null.

    The instant is converted through microseconds since the epoch, so the
    result does not depend on the session time zone.
    """
    col = strip(c)
    parsed = [F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats]
    instant = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def date_parts(c) -> dict[str, Column]:
    col = as_col(c)
    return {"year": F.year(col), "month": F.month(col), "quarter": F.quarter(col)}


def days_between(start, end) -> Column:
    """``end - start`` in days; negative when ``end`` comes first."""
    return F.datediff(as_col(end), as_col(start))


def timestamp_bound(value) -> Column:
    """A date or date-time bound as ``timestamp_ntz``; a date means midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def ntz_micros(c) -> Column:
    """Microseconds from the epoch to a ``timestamp_ntz``, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), as_col(c))
