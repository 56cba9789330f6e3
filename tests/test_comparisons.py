"""Reports that compare rows with their neighbours in time, with each other or
with the level above: hand-made rows with answers worked out by hand, and plain
Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tests.compare import assert_same_rows
from tidyspark.jobs import admissions as admission_jobs
from tidyspark.jobs import layoffs as layoff_jobs
from tidyspark.jobs import ledger as ledger_jobs
from tidyspark.jobs import retail as retail_jobs
from tidyspark.jobs import social as social_jobs
from tidyspark.plans import admissions, layoffs, ledger, retail, social
from tidyspark.sources.tables import read_named

SCALES = ["sf0.001", "odd"]


def day(n, month=5):
    return dt.date(2024, month, n)


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.strip()) if not unicodedata.combining(c)).upper()


def tuples(df):
    return [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------- readmissions

def test_readmissions_of_a_few_stays(spark):
    stays = spark.createDataFrame([
        ("Ana", "F", None, "Flu", day(1), day(3)), ("ANÁ", "F", None, "Burn", day(3), day(3)), ("ana", "F", None, None, day(2, 6), day(9, 6)),
        ("Ana", "M", None, "Flu", day(5), day(6)), ("Bo", "M", "A+", "Flu", day(1), day(2)), ("Bo", "M", "A+", "Flu", day(2, 6), day(1, 6)),
        ("Bo", "M", "A+", "Flu", day(3), None), ("Cy", "M", "A+", "Flu", day(1), day(2)), ("Cy", "M", "A+", "Flu", day(2, 6), day(2, 6)),
    ], "name string, gender string, blood_type string, medical_condition string, date_of_admission date, discharge_date date")
    # Ana is back after exactly 30 days, for both stays that ended on 3 May; Cy after 31.
    assert_same_rows(tuples(admissions.readmissions(stays)), [("Flu", 5, 1, 0.2), ("Burn", 1, 1, 1.0), (None, 1, 0, 0.0)])
    assert tuples(admissions.readmissions(stays.where("false"))) == []


@pytest.mark.parametrize("scale", SCALES)
def test_readmissions_equal_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    stays = [r for r in admission_jobs.prepare_admissions(spark, folder).collect()
             if r.date_of_admission and r.discharge_date and r.discharge_date >= r.date_of_admission]
    patient = lambda r: (plain(r.name + "|")[:-1], r.gender, r.blood_type)
    arrivals = defaultdict(list)
    for r in stays:
        arrivals[patient(r)].append(r.date_of_admission)
    count, back = Counter(), Counter()
    for r in stays:
        count[r.medical_condition] += 1
        back[r.medical_condition] += any(1 <= (a - r.discharge_date).days <= 30 for a in arrivals[patient(r)])
    assert_same_rows(tuples(admission_jobs.hospital_readmissions(spark, folder)), [(c, n, back[c], back[c] / n) for c, n in count.items()])


# ---------------------------------------------------------------- layoffs

def test_rounds_of_a_few_events(spark):
    events = spark.createDataFrame([
        (" Café ", day(1), None), ("CAFE", day(1), None), ("cafe", day(4), 5), ("cafe", day(9), None), ("cafe", None, 7), ("b", day(2), 1), ("b", day(2), 2),
    ], "company string, date date, total_laid_off int")
    assert_same_rows(tuples(layoffs.layoff_rounds(events)), [
        ("CAFE", day(1), 1, None, 2, None, None), ("CAFE", day(4), 2, 3, 1, 5, 5), ("CAFE", day(9), 3, 5, 1, None, 5), ("B", day(2), 1, None, 2, 3, 3)])


@pytest.mark.parametrize("scale", SCALES)
def test_rounds_equal_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rounds = defaultdict(lambda: defaultdict(list))
    for r in layoff_jobs.clean_layoffs(spark, folder).collect():
        if r.date:
            rounds[plain(r.company)][r.date].append(r.total_laid_off)
    expected = []
    for company, days in rounds.items():
        last = so_far = None
        for i, (date, counts) in enumerate(sorted(days.items()), 1):
            known = [c for c in counts if c is not None]
            if known:
                so_far = (so_far or 0) + sum(known)
            expected.append((company, date, i, (date - last).days if last else None, len(counts), sum(known) if known else None, so_far))
            last = date
    assert_same_rows(tuples(layoff_jobs.layoff_rounds(spark, folder)), expected)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_similar_names(spark):
    names = ["MIKA", "mira", "MIAK", "Acme Co", "ACME CO.", "ACME  CO", "AAB", "AB", "", "x", "y", "😀x", " MÍKA "]
    events = spark.createDataFrame([(n,) for n in names], "company string")
    count = Counter(map(plain, names))
    expected = [(a, b, count[a], count[b]) for a, b in itertools.combinations(sorted(count), 2) if one_edit(a, b)]
    assert ("MIKA", "MIRA", 2, 1) in expected and ("", "X", 1, 1) in expected
    assert_same_rows(tuples(layoffs.similar_companies(events)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_similar_names_equal_all_pairs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    count = Counter(plain(r.company) for r in layoff_jobs.clean_layoffs(spark, folder).collect())
    expected = [(a, b, count[a], count[b]) for a, b in itertools.combinations(sorted(count), 2) if one_edit(a, b)]
    assert_same_rows(tuples(layoff_jobs.layoff_company_spellings(spark, folder)), expected)


# ---------------------------------------------------------------- social media

def test_performance_of_a_few_posts(spark):
    at = lambda *t: dt.datetime(2024, *t)
    posts = spark.createDataFrame([
        ("p", "1", at(1, 1), 4.0), ("p", "2", at(1, 1), 0.0), ("p", "3", at(1, 31), 6.0), ("p", "4", at(1, 31, 0, 0, 1), 3.0), ("p", "4", at(1, 31, 0, 0, 1), 3.0),
        ("q", "5", at(1, 2), 0.0), ("q", "6", at(1, 3), 1.0),
    ], "page_id string, post_id string, created_time timestamp_ntz, total_interactions double")
    assert_same_rows(tuples(social.post_performance(posts)), [
        ("p", "1", at(1, 1), 4.0, 0, None, None), ("p", "2", at(1, 1), 0.0, 0, None, None), ("p", "3", at(1, 31), 6.0, 2, 2.0, 3.0),
        *[("p", "4", at(1, 31, 0, 0, 1), 3.0, 1, 6.0, 0.5)] * 2, ("q", "5", at(1, 2), 0.0, 0, None, None), ("q", "6", at(1, 3), 1.0, 1, 0.0, None)])


@pytest.mark.parametrize("scale", SCALES)
def test_performance_equals_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    posts = social.clean_page_posts(read_named(spark, folder, "page_posts")).collect()
    pages = defaultdict(list)
    for r in posts:
        pages[r.page_id].append(r)
    expected = []
    for r in posts:
        before = [p.total_interactions for p in pages[r.page_id] if dt.timedelta(0) < r.created_time - p.created_time <= dt.timedelta(30)]
        usual = sum(before) / len(before) if before else None
        expected.append((r.page_id, r.post_id, r.created_time, r.total_interactions, len(before), usual, r.total_interactions / usual if usual else None))
    assert_same_rows(tuples(social_jobs.page_post_performance(spark, folder)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_engagement_by_reach_keeps_days_of_either_side(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    days = defaultdict(lambda: [0, 0.0, 0.0])
    for r in social.clean_page_posts(read_named(spark, folder, "page_posts")).collect():
        days[r.page_id, r.created_time.date()][0] += 1
        days[r.page_id, r.created_time.date()][1] += r.total_interactions
    for r in social.clean_insights(read_named(spark, folder, "page_insights")).collect():
        if r.metric == "page_reach":
            days[r.page_id, r.date][2] += r.value
    expected = [(*key, n, done, reach, done / reach * 100 if reach else 0.0) for key, (n, done, reach) in days.items()]
    assert {bool(n) for *_, n, _, _, _ in expected} == {True, False}
    assert_same_rows(tuples(social_jobs.page_engagement_by_reach(spark, folder)), expected)


# ---------------------------------------------------------------- ledger

def test_rollup_of_a_few_lines(spark):
    lines = spark.createDataFrame([
        (day(1), " cost ", "A:B", 1.25), (day(2), "COST", "A", 0.1), (day(3), "Cost", None, None), (day(3, 6), "cost", "A:C", -2.0), (None, "cost", "A", 9.0), (day(1), None, "A", 9.0),
    ], "transaction_date date, category string, item_split_account string, amount double")
    may, june = day(1), day(1, 6)
    assert_same_rows(tuples(ledger.account_rollup(lines)), [
        (may, "COST", None, 0, 3, 1.35, 1.35), (may, "COST", "A", 1, 2, 1.35, 1.35), (may, "COST", "A:B", 2, 1, 1.25, 1.25),
        (june, "COST", None, 0, 1, -2.0, -0.65), (june, "COST", "A", 1, 1, -2.0, -0.65), (june, "COST", "A:C", 2, 1, -2.0, -2.0)])


@pytest.mark.parametrize("scale", SCALES)
def test_rollup_equals_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sums = defaultdict(lambda: [0, Decimal(0)])
    for r in read_named(spark, folder, "ledger_target").collect():
        if r.transaction_date and r.category is not None:
            parts = [] if r.item_split_account is None else r.item_split_account.split(":")
            for i in range(len(parts) + 1):
                total = sums[r.transaction_date.replace(day=1), r.category.strip().upper(), ":".join(parts[:i]) if i else None, i]
                total[0] += 1
                total[1] += Decimal(repr(r.amount or 0.0)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    expected = []
    for (month, *group), (n, amount) in sums.items():
        so_far = sum(sums[month.replace(month=m), *group][1] for m in range(1, month.month + 1) if (month.replace(month=m), *group) in sums)
        expected.append((month, *group, n, float(amount), float(so_far)))
    assert_same_rows(tuples(ledger_jobs.ledger_account_rollup(spark, folder)), expected)


# ---------------------------------------------------------------- baskets

def test_pairs_of_a_few_orders(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("1", None), ("2", "b"), ("2", "a"), ("3", "B"), ("3", "a"), ("4", "c"), ("5", None)],
                                  "order_id string, product_id string")
    assert_same_rows(tuples(retail.bought_together(retail.order_baskets(lines))), [("a", "b", 2, 3, 2, 4 / 3), ("B", "a", 1, 1, 3, 4 / 3)])


@pytest.mark.parametrize("scale", SCALES)
def test_pairs_equal_plain_version(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    orders = defaultdict(set)
    for r in retail_jobs.clean_store_orders(spark, folder).collect():
        if r.product_id is not None:
            orders[r.order_id].add(r.product_id)
    alone = Counter(p for basket in orders.values() for p in basket)
    both = Counter(pair for basket in orders.values() for pair in itertools.combinations(sorted(basket), 2))
    expected = [(a, b, n, alone[a], alone[b], n * len(orders) / (alone[a] * alone[b])) for (a, b), n in both.items()]
    assert_same_rows(tuples(retail_jobs.store_products_bought_together(spark, folder)), expected)
