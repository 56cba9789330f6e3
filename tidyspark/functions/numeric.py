"""Numeric parsing and arithmetic expressions.

Rounding of doubles is half to even on the scaled value (``rint(x * 10^d) /
10^d``), the rule that makes 3.90625 round to 3.9062 and 1.015 to 1.01. Spark's
``round`` (half up) and ``bround`` (exact decimal half even) both give other
answers on such values. Exact decimal counts use half-up ``round`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyspark.functions._cols import as_col
from tidyspark.functions.text import strip

# A plain decimal number: optional sign, digits with an optional point.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# The same, with an optional exponent (``1e3``).
DECIMAL_WITH_EXPONENT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def rnd(c, scale: int = 2) -> Column:
    """Round a double half to even at ``scale`` places, scaling first."""
    factor = float(10**scale)
    return F.rint(as_col(c) * F.lit(factor)) / F.lit(factor)


def parse_number(c, pattern: str = DECIMAL_WITH_EXPONENT) -> Column:
    """Text to double when the stripped text matches ``pattern``, else null.

    Guards the cast so that ``NaN``, ``12d`` or ``1.#IND`` never become numbers.
    """
    text = strip(as_col(c).cast("string"))
    return F.when(text.rlike(pattern), text.try_cast("double"))


def coerce_numeric(c, fill: float = 0.0) -> Column:
    """A decimal number (exponent allowed) as a double; anything else ``fill``."""
    return F.coalesce(parse_number(c), F.lit(float(fill)))


def parse_currency(c, scale: int = 2) -> Column:
    """Money text such as `` $5,320.00 `` to a double rounded at ``scale``.

    Strict: text that is not a plain decimal number fails the query. Null stays null.
    """
    cleaned = F.translate(strip(c), "$,", "")
    bad = cleaned.isNotNull() & ~cleaned.rlike(PLAIN_DECIMAL)
    return rnd(F.when(bad, F.raise_error(F.concat(F.lit("unparseable amount: "), cleaned))).otherwise(cleaned.try_cast("double")), scale)


def parse_accounting(c, scale: int = 2) -> Column:
    """Accounting money: ``(1,000.50)`` and ``$(5)`` are negative; junk is null.

    ``$`` and ``,`` go, ``(`` becomes ``-`` and ``)`` goes; the rest must be a
    plain decimal number, so ``(-5)`` (``--5``) and ``12d`` give null.
    """
    cleaned = F.translate(strip(c), "(,)$", "-")
    return rnd(F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double")), scale)


def truncate_to_int(c, fail_on_null: bool = True, what: str = "value") -> Column:
    """Truncate toward zero to a long; a null fails the query unless allowed."""
    col = as_col(c)
    out = col.cast("double").cast("long")
    if fail_on_null:
        out = F.when(col.isNull(), F.raise_error(F.lit(f"null {what} cannot become a whole number"))).otherwise(out)
    return out


def safe_ratio(num, den, factor: float = 1.0, scale: int = 4) -> Column:
    """``num / den * factor`` rounded half to even; 0 when ``den`` is 0 or null.

    Divides before multiplying, so the rounding sees the same double as a
    script that computes ``num / den * factor``.
    """
    ratio = F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))
    if factor != 1.0:
        ratio = ratio * F.lit(float(factor))
    return F.coalesce(rnd(ratio, scale), F.lit(0.0))


def share_pct(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` of two counts, rounded half up at ``scale``.

    Counts are integers, so the rounding is done exactly in integer arithmetic
    (``floor((2 * part * 100 * 10^scale + whole) / (2 * whole))``) and only the
    final quotient becomes a double. Null when ``whole`` is 0.
    """
    unit = 100 * 10**scale
    p = as_col(part).cast("long")
    w = as_col(whole).cast("long")
    x = p * F.lit(2 * unit) + w
    y = w * F.lit(2)
    quotient = (x - F.pmod(x, y)) / y
    return F.when(w > 0, quotient / F.lit(float(10**scale)))


def pct_half_even(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` of two counts in decimal arithmetic, rounded
    half to even at ``scale``; null when ``whole`` is 0."""
    exact = F.try_divide(as_col(part).cast("decimal(20,0)") * F.lit(100), as_col(whole).cast("decimal(20,0)"))
    return F.bround(exact, scale).cast("double")


def weighted_sum(cols: Sequence, weights: Sequence[float]) -> Column:
    """``sum(w_i * c_i)``; weights of 1 add the column unchanged."""
    terms = []
    for c, w in zip(cols, weights, strict=True):
        col = as_col(c)
        terms.append(col if w == 1 else col * F.lit(w))
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


# Inclusive age bands of the admissions dashboard; everything else is "80+".
AGE_BRACKETS = [(1, 20, "1-20"), (21, 30, "21-30"), (31, 40, "31-40"), (41, 50, "41-50"),
                (51, 60, "51-60"), (61, 70, "61-70"), (71, 80, "71-80")]
AGE_BRACKET_DEFAULT = "80+"


def bucketize(c, ranges=AGE_BRACKETS, default: str = AGE_BRACKET_DEFAULT) -> Column:
    """Label of the first inclusive ``(lo, hi, label)`` range holding the value;
    ``default`` for everything else, null included."""
    col = as_col(c)
    out = None
    for lo, hi, label in ranges:
        cond = col.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))
