"""Column functions against Python's own string methods and hand-worked
edge cases."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidyspark.functions import (
    bucketize,
    coerce_numeric,
    fold,
    initcap_trim,
    normalize_postal_code,
    normalize_text,
    parse_accounting,
    parse_currency,
    parse_date,
    parse_date_dayfirst,
    parse_timestamp_utc,
    rnd,
    safe_ratio,
    share_pct,
    split_hierarchy,
    split_person_name,
    strip,
    title,
)
from tidyspark.functions.dates import MONTH_FIRST_OR_ISO

TEXTS = [
    " \t\xa0o'neil   3m sub-cat‎ 　",
    "usb-c hub",
    "ÉCOLE élève\x1c",
    "mcDONALD's 2nd ave",
    "",
    "   ",
    "a b",
    "Ĳssel ǆungla",
    "made\ue000 up marker text",
]


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python(spark):
    assert one_col(spark, TEXTS, strip) == [t.strip() for t in TEXTS]


def test_title_matches_python(spark):
    assert one_col(spark, TEXTS, title) == [t.title() for t in TEXTS]


def test_normalize_text(spark):
    assert one_col(spark, [" o'neil   3m sub-cat "], normalize_text) == ["O'Neil 3M Sub-Cat"]


def test_initcap_trim_keeps_tabs_and_nbsp(spark):
    got = one_col(spark, ["nORMAL", "Female \t", "\xa0female ", "  Male"], initcap_trim)
    assert got == ["Normal", "Female \t", "\xa0female", "Male"]


def test_rnd_is_half_even_on_scaled_double(spark):
    got = one_col(spark, [1.015, 0.545, 3.90625, 2.34375, -2.5, None], lambda c: rnd(c, 2), "double")
    assert got[:2] == [1.01, 0.55]
    assert one_col(spark, [3.90625, 2.34375], lambda c: rnd(c, 4), "double") == [3.9062, 2.3438]
    assert got[4] == -2.5 and got[5] is None


def test_parse_accounting(spark):
    got = one_col(spark, ["($1,000.50)", "$(5)", "(-5)", "abc", "12d", " 1,234.567 ", None], parse_accounting)
    assert got == [-1000.5, -5.0, None, None, None, 1234.57, None]


def test_parse_currency_fails_on_junk(spark):
    assert one_col(spark, [" $5,320.00 ", "$2,691"], parse_currency) == [5320.0, 2691.0]
    with pytest.raises(Exception):
        one_col(spark, ["five dollars"], parse_currency)


def test_coerce_numeric(spark):
    got = one_col(spark, ["3.9", "12d", "NaN", None, "1e3", "", "n/a", "-", "7"], coerce_numeric)
    assert got == [3.9, 0.0, 0.0, 0.0, 1000.0, 0.0, 0.0, 0.0, 7.0]


def test_safe_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, 128.0), (1.0, 3.0)], "n double, d double")
    got = [r[0] for r in df.select(safe_ratio("n", "d", 100.0)).collect()]
    assert got == [0.0, 3.9062, 33.3333]


def test_share_pct_is_exact_half_up(spark):
    pairs = [(1, 8), (1, 3), (2, 3), (1, 6), (1234567, 9999999), (0, 5), (5, 0)]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(share_pct("p", "w")).collect()]
    for (p, w), g in zip(pairs, got):
        if w == 0:
            assert g is None
            continue
        exact = Fraction(100 * p, w)
        expected = float((exact * 100 + Fraction(1, 2)).__floor__()) / 100
        assert g == expected


def test_bucketize_age(spark):
    got = one_col(spark, [0, 20, 21, 80, 81, None, -3, 55], bucketize, "int")
    assert got == ["80+", "1-20", "21-30", "71-80", "80+", "80+", "80+", "51-60"]


def test_split_person_name(spark):
    df = spark.createDataFrame([("Ana B Cruz",), ("Ana",), ("",), ("Ana\tCruz",)], "n string")
    first, last = split_person_name("n")
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("Ana", "Cruz"), ("Ana", "Ana"), (None, None), ("Ana", "Cruz")]


def test_split_hierarchy(spark):
    df = spark.createDataFrame([("A:B:C",), ("A",), (None,)], "a string")
    l1, l2 = split_hierarchy("a")
    assert [tuple(r) for r in df.select(l1, l2).collect()] == [("A", "B:C"), ("A", None), (None, None)]


def test_normalize_postal_code(spark):
    assert one_col(spark, [None, 5401.0, 501.0], normalize_postal_code, "double") == ["0", "5401", "501"]
    assert one_col(spark, ["05401"], normalize_postal_code) == ["5401"]


def test_parse_timestamp_utc_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2025-01-01T03:00:00+0800", "not a date", "", None, "2025-06-01T08:00:00-0500"],
                      parse_timestamp_utc)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 12, 31, 19, 0), None, None, None, dt.datetime(2025, 6, 1, 13, 0)]


def test_month_first_and_day_first_dates(spark):
    assert one_col(spark, ["3/6/2023"], parse_date) == [dt.date(2023, 3, 6)]
    assert one_col(spark, ["3/6/2023", "05-03-2023", "31/12/2022"], parse_date_dayfirst) == [
        dt.date(2023, 6, 3), dt.date(2023, 3, 5), dt.date(2022, 12, 31)]
    got = one_col(spark, ["11/21/2023", "2024-09-03", "31/31/2023", None], lambda c: parse_date(c, MONTH_FIRST_OR_ISO))
    assert got == [dt.date(2023, 11, 21), dt.date(2024, 9, 3), None, None]


def test_day_first_fails_on_junk(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["31/31/2023"], parse_date_dayfirst)


def test_fold_ignores_case_and_accents_not_padding(spark):
    got = one_col(spark, ["Café", "cafe", " cafe", "CAFÉ", "Ærø"], fold)
    assert got[0] == got[1] == got[3] == "cafe"
    assert got[2] == " cafe"
