"""Reports over time: hand-made rows with answers worked out by hand, and plain
Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tidyspark.jobs import admissions as admission_jobs
from tidyspark.jobs import ledger as ledger_jobs
from tidyspark.jobs import retail as retail_jobs
from tidyspark.jobs import social as social_jobs
from tidyspark.plans import admissions, ledger, retail, social
from tidyspark.sources.tables import read_named

SCALES = ["sf0.001", "odd"]


def day(n, month=5):
    return dt.date(2024, month, n)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def cents(x):
    return Decimal(repr(x)) if x is not None else Decimal(0)


# ---------------------------------------------------------------- patients

def test_census_of_a_few_stays(spark):
    stays = spark.createDataFrame([
        (" Saint-Éloi", day(1), day(4)), ("saint-eloi ", day(3), day(5)), ("SAINT-ELOI", day(8), day(9)),
        ("Other", day(2), day(2)), ("Other", day(3), day(2)), ("Other", None, day(3)), ("Other", day(3), None), ("Other", day(4), day(5)), ("Other", day(5), day(6)),
    ], "hospital string, date_of_admission date, discharge_date date")
    assert rows_of(admissions.daily_census(stays)) == [
        ("OTHER", day(4), 1), ("OTHER", day(5), 1),
        ("SAINT-ELOI", day(1), 1), ("SAINT-ELOI", day(2), 1), ("SAINT-ELOI", day(3), 2), ("SAINT-ELOI", day(4), 1), ("SAINT-ELOI", day(8), 1)]
    assert rows_of(admissions.daily_census(stays.where("false"))) == []


@pytest.mark.parametrize("scale", SCALES)
def test_census_counts_each_day_of_each_stay(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = Counter()
    for r in admission_jobs.prepare_admissions(spark, folder).collect():
        for i in range((r.admission_days or 0) if r.date_of_admission else 0):
            plain = "".join(c for c in unicodedata.normalize("NFD", r.hospital) if not unicodedata.combining(c))
            expected[plain.strip().upper(), r.date_of_admission + dt.timedelta(i)] += 1
    assert {(r.hospital, r.date): r.patients for r in admission_jobs.hospital_daily_census(spark, folder).collect()} == expected


# ---------------------------------------------------------------- budgets

def test_pacing_of_a_few_days(spark):
    daily = spark.createDataFrame([("a", day(1), 0.1), ("a", day(3), 0.2), ("a", day(2), 0.0), ("b", day(1), 5.0), ("c", day(1), 1.0)],
                                  "campaign_id string, date date, spend double")
    listed = spark.createDataFrame([("a", " Spring ", "10", "1e2"), ("b", "", "n/a", "-5"), ("b", "", "n/a", "-5"), ("d", "unused", "1", "1")],
                                   "campaign_id string, campaign_name string, daily_budget string, lifetime_budget string")
    assert rows_of(social.campaign_budget_pacing(daily, listed)) == [
        ("a", day(1), "Spring", 0.1, 0.1, 0.1, 1.0, 1.0, 0.1), ("a", day(2), "Spring", 0.0, 0.1, 0.1, 1.0, 0.0, 0.1),
        ("a", day(3), "Spring", 0.2, 0.3, 0.1, 1.0, 2.0, 0.3), ("b", day(1), "", 5.0, 5.0, None, None, None, None),
        ("c", day(1), None, 1.0, 1.0, None, None, None, None)]


@pytest.mark.parametrize("scale", SCALES)
def test_spend_so_far_ends_at_the_total(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    spent, last = defaultdict(Decimal), {}
    for r in sorted(social_jobs.campaign_daily_spend(spark, folder).collect(), key=lambda r: r.date):
        spent[r.campaign_id] += cents(r.spend)
        last[r.campaign_id, r.date] = float(spent[r.campaign_id])
    assert {(r.campaign_id, r.date): r.spend_to_date for r in social_jobs.campaign_budget_pacing(spark, folder).collect()} == last


# ---------------------------------------------------------------- customers

def test_cohorts_of_a_few_customers(spark):
    orders = spark.createDataFrame([
        ("a", dt.date(2023, 12, 31), 1.1), ("a", dt.date(2023, 12, 1), 2.2), ("a", dt.date(2024, 2, 1), 5.0),
        ("A", dt.date(2023, 12, 5), 0.1), ("b", dt.date(2024, 2, 9), 7.0),
    ], "customer_id string, order_date date, sales double")
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    assert rows_of(retail.customer_retention(orders)) == [
        (december, 0, 2, 2, 1.0, 3.4), (december, 2, 2, 1, 0.5, 5.0), (february, 0, 1, 1, 1.0, 7.0)]


@pytest.mark.parametrize("scale", SCALES)
def test_cohorts_equal_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    orders = retail_jobs.clean_store_orders(spark, folder).collect()
    month = {id(r): 12 * r.order_date.year + r.order_date.month - 1 for r in orders}
    first = {}
    for r in orders:
        first[r.customer_id] = min(first.get(r.customer_id, 1e9), month[id(r)])
    active, sales, size = defaultdict(set), defaultdict(Decimal), Counter(first.values())
    for r in orders:
        key = first[r.customer_id], month[id(r)] - first[r.customer_id]
        active[key].add(r.customer_id)
        sales[key] += cents(r.sales)
    expected = {(dt.date(c // 12, c % 12 + 1, 1), m, size[c], len(who), len(who) / size[c], float(sales[c, m])) for (c, m), who in active.items()}
    assert {tuple(r) for r in retail_jobs.store_customer_retention(spark, folder).collect()} == expected


# ---------------------------------------------------------------- restated transactions

def test_restated_transactions_of_a_few_lines(spark):
    kind = "num string, transaction_date date, amount double, category string"
    old = spark.createDataFrame([
        ("1", day(1), 10.0, "x"), ("1", day(2), 5.0, "x"), ("2", day(1), 0.1, "x"), ("2", day(1), 0.2, "x"), ("3", day(1), 1.0, "x"),
        (None, day(9), None, "x"), ("5", None, None, "x"), ("6", day(1), 1.005, "x"), ("01", day(1), 4.0, "x"),
    ], kind)
    new = spark.createDataFrame([
        ("1", day(3), 15.0, "x"), ("2", day(4), 0.3, "x"), ("2", None, None, "y"), ("4", day(1), 1.0, "x"),
        (None, None, 2.5, "x"), (None, None, 2.5, "x"), ("5", None, 0.0, "y"), ("6", day(1), 1.0, "x"), ("1 ", day(1), 4.0, "x"),
    ], kind)
    # 2 keeps both figures, 5 and 6 change nothing in cents; 1 has one line less, and no number is a transaction of its own.
    assert rows_of(ledger.restated_transactions(old, new)) == [
        ("1", 2, 1, 15.0, 15.0, 0.0, day(1), day(3)), (None, 1, 2, 0.0, 5.0, 5.0, day(9), day(9))]


@pytest.mark.parametrize("scale", SCALES)
def test_restated_transactions_equal_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sides = [defaultdict(list), defaultdict(list)]
    for side, lines in zip(sides, (read_named(spark, folder, "ledger_target"), ledger_jobs.clean_ledger(spark, folder))):
        for r in lines.collect():
            side[r.num].append(r)
    expected = []
    for num in sides[0].keys() & sides[1].keys():
        old, new = sides[0][num], sides[1][num]
        a, b = (sum(cents(r.amount) for r in x) for x in (old, new))
        dates = [r.transaction_date for r in old + new if r.transaction_date]
        if len(old) != len(new) or a != b:
            expected.append((num, len(old), len(new), float(a), float(b), float(b - a), min(dates, default=None), max(dates, default=None)))
    assert rows_of(ledger_jobs.ledger_restated_transactions(spark, folder)) == sorted(expected, key=repr)
