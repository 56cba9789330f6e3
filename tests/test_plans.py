"""Pipelines checked against brute-force Python versions, exact round trips
or held-out accuracy, on rows built here and on the small test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyspark.jobs import ledger as ledger_jobs
from tidyspark.jobs import social as social_jobs
from tidyspark.plans import admissions, forecast, layoffs, ledger, retail, social
from tidyspark.sources.tables import FILE_ORDER, read_named, read_named_ordered
from tidyspark.sources.versioned import VersionedTable

NOW = dt.datetime(2026, 1, 15, 8, 30, 0)


def tables(data_dir, scale="sf0.001"):
    return os.path.join(data_dir, scale)


# ---------------------------------------------------------------- ledger

NUM, DATE = 3, 1


def _brute_load(target_rows, batch_rows, now):
    """Group replacement on num (nulls equal) with the batch's stamps."""
    target_rows, batch_rows = [tuple(r) for r in target_rows], [tuple(r) for r in batch_rows]
    nums = {r[NUM] for r in batch_rows}
    dates = [r[DATE] for r in batch_rows if r[DATE] is not None]
    export = f"{min(dates):%Y-%m-%d} to {max(dates):%Y-%m-%d}" if dates else None
    kept = [r for r in target_rows if r[NUM] not in nums]
    return Counter(kept + [r + (export, now) for r in batch_rows])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_ledger_matches_brute_force(spark, data_dir, scratch, scale):
    folder = tables(data_dir, scale)
    batch = ledger_jobs.clean_ledger(spark, folder).collect()
    target = read_named(spark, folder, "ledger_target").collect()
    got = ledger_jobs.load_ledger(spark, folder, now=NOW, table_root=os.path.join(scratch, "wh"))
    assert Counter(tuple(r) for r in got.collect()) == _brute_load(target, batch, NOW)
    again = ledger_jobs.load_ledger(spark, folder, now=NOW, table_root=os.path.join(scratch, "wh"))
    assert Counter(tuple(r) for r in again.collect()) == _brute_load(target, batch, NOW)


def test_empty_batch_leaves_target(spark, data_dir, scratch):
    folder = tables(data_dir)
    table = VersionedTable(spark, os.path.join(scratch, "wh"))
    target = read_named(spark, folder, "ledger_target")
    empty = ledger.clean_ledger(read_named(spark, folder, "ledger_raw")).limit(0)
    report = ledger.load_job(table, empty, NOW, seed=target)
    assert report.update_rows == 0 and table.read() is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_by_month_matches_brute_force_and_resumes(spark, data_dir, scratch, scale):
    folder = tables(data_dir, scale)
    batch = ledger_jobs.clean_ledger(spark, folder).collect()
    state = read_named(spark, folder, "ledger_target").collect()
    months = sorted({f"{r['transaction_date']:%Y-%m}" for r in batch if r["transaction_date"] is not None})
    groups = [[r for r in batch if r["transaction_date"] and f"{r['transaction_date']:%Y-%m}" == m] for m in months]
    groups.append([r for r in batch if r["transaction_date"] is None])
    expected = [tuple(r) for r in state]
    for g in groups:
        if g:
            expected = list(_brute_load(expected, g, NOW).elements())
    root = os.path.join(scratch, "replay")
    got = ledger_jobs.ledger_replay_by_month(spark, folder, now=NOW, table_root=root)
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)
    table = VersionedTable(spark, f"{root}/table")
    versions = table.versions()
    # A load writes its own lines only, and the ledger after it stays readable.
    assert sum(spark.read.parquet(v.path).count() for v in versions) == len(batch)
    first = Counter(tuple(r) for r in ledger.loaded(table, read_named(spark, folder, "ledger_target"), versions[0].label).collect())
    assert first == _brute_load(state, next(g for g in groups if g), NOW)
    resumed = ledger_jobs.ledger_replay_by_month(spark, folder, now=NOW, table_root=root)
    assert len(VersionedTable(spark, f"{root}/table").versions()) == len(versions)
    assert Counter(tuple(r) for r in resumed.collect()) == Counter(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keyed_ledger_keeps_first_line_per_number(spark, data_dir, scale):
    folder = tables(data_dir, scale)
    raw = read_named_ordered(spark, folder, "ledger_raw")
    cleaned = ledger.clean_ledger(raw, keep=(FILE_ORDER,)).collect()
    first = {}
    for r in sorted(cleaned, key=lambda r: (r[FILE_ORDER]["file_path"], r[FILE_ORDER]["row_index"])):
        first.setdefault(r["num"], r)
    keyed = {r["num"]: r for r in ledger.clean_ledger_keyed(raw, FILE_ORDER).collect()}
    assert keyed.keys() == first.keys()
    for num, r in keyed.items():
        acct = first[num]["item_split_account"]
        parts = acct.split(":", 1) if acct is not None else [None]
        assert r["amount"] == first[num]["amount"] and r["memo_description"] == first[num]["memo_description"]
        assert (r["acct_level1"], r["acct_level2"]) == (parts[0], parts[1] if len(parts) > 1 else None)


def test_ledger_cleaning_rules_on_made_up_rows(spark):
    # Made-up export lines covering the null tokens, money shapes and drop rules.
    rows = [
        ("Income ", "3/6/2024", "invoice", "7", "Nan", " north", "retail:online", " memo ", " 4100 Revenue ", "($1,000.50)", "12d"),
        ("N/A", "2024-01-02", "Bill", "8", "Nan", "west", None, None, None, "$(5)", "(-5)"),
        ("expenses", "31/31/2023", "   ", "9", "x", None, None, None, None, "1,234.555", "1"),
        ("misc", "", None, None, "y", None, None, None, None, "abc", "2"),
        ("   ", "1/1/2024", "Bill", "10", "z", None, None, None, None, "3", "4"),
    ]
    cols = ledger.COLUMNS
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = ledger.clean_ledger(raw).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["category"], r["transaction_type"], r["name"], r["territory"]) == ("Income", "Invoice", "Nan", "NORTH")
    assert (r["transaction_date"], r["amount"], r["balance"]) == (dt.date(2024, 3, 6), -1000.5, None)
    assert (r["memo_description"], r["item_split_account"], r["class_full_name"]) == ("memo", "4100 Revenue", "Retail:Online")
    audit = ledger.cleaning_audit(raw).first()
    assert tuple(audit) == (5, 1, 2, 2, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_ledger_summary_is_close(spark, data_dir, scale):
    cleaned = ledger.clean_ledger(read_named(spark, tables(data_dir, scale), "ledger_raw"))
    exact = cleaned.agg(*[F.count_distinct(c).alias(c) for c in ("category", "item_split_account", "territory", "name")]).first()
    est = ledger.approx_summary(cleaned).first()
    for c, e in zip(("category", "item_split_account", "territory", "name"),
                    ("categories_est", "accounts_est", "territories_est", "names_est")):
        if exact[c] < 100:
            assert est[e] == exact[c]
        else:
            assert abs(est[e] - exact[c]) <= 0.05 * exact[c]


# ---------------------------------------------------------------- admissions

@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_quantiles_rank_within_one_percent(spark, data_dir, scale):
    prepared = admissions.prepare_admissions(admissions.clean_admissions(read_named(spark, tables(data_dir, scale), "admissions")))
    bills = {}
    for r in prepared.filter(F.col("billing_amount").isNotNull()).select("medical_condition", "billing_amount").collect():
        bills.setdefault(r[0], []).append(r[1])
    for r in admissions.approx_billing_quantiles(prepared).collect():
        values = sorted(bills[r["medical_condition"]])
        n = len(values)
        assert r["bills"] == n
        for q, v in ((0.5, r["p50_billing"]), (0.9, r["p90_billing"])):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_sliced_measures_filter_every_list(spark, data_dir):
    prepared = admissions.prepare_admissions(admissions.clean_admissions(read_named(spark, tables(data_dir), "admissions")))
    sliced = admissions.sliced_measures(prepared, conditions=["Diabetes", "Asthma"], insurers=["Bluecairn"]).first()
    kept = prepared.filter(F.col("medical_condition").isin("Diabetes", "Asthma") & (F.col("insurance_provider") == "Bluecairn"))
    assert sliced["total_admissions"] == kept.count()
    none = admissions.sliced_measures(prepared, admission_types=[]).first()
    assert none["total_admissions"] == 0 and none["abnormal_rate"] == 0.0 and none["avg_billing"] is None


# ---------------------------------------------------------------- layoffs

def test_layoff_overrides_and_trim_order(spark):
    # Made-up events: twins differing only in accents, and one only in padding.
    rows = [("Café Co", "X", None, 1), ("cafe co", "X", None, 1), (" cafe co", "X", "", 1), ("Acme", "Y", "crypto currency", 2)]
    df = spark.createDataFrame(rows, "company string, location string, industry string, total_laid_off int")
    for c in ("percentage_laid_off", "date", "stage", "country"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("funds_raised_millions", F.lit(None).cast("int"))
    out = layoffs.clean_layoffs(df, industry_overrides={"CAFE CO": "Food"}).collect()
    assert len(out) == 3
    assert sorted(r["industry"] for r in out) == ["Crypto", "Food", "Food"]
    assert {r["company"] for r in out if r["location"] == "X"} <= {"Café Co", "cafe co"}


# ---------------------------------------------------------------- retail

def test_choco_cleaning_fails_on_bad_date(spark):
    # A made-up shipment with an impossible day-first date.
    df = spark.createDataFrame([("a", "b", "c", "45/13/2023", "$1", 1.0)],
                               "`Sales Person` string, Country string, Product string, Date string, Amount string, `Boxes Shipped` double")
    with pytest.raises(Exception):
        retail.clean_choco_shipments(df).collect()


def test_store_orders_from_latin1_csv(spark, scratch):
    path = os.path.join(scratch, "store.csv")
    header = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
              "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales\n")
    line = '{rid},O-1,5/3/2023,07-03-2023,second class,C-1,"ren\xe9e o\'neil",consumer,United States,x,y,{pc},east,P-1,furniture,chairs,"big\nchair",{s}\n'
    with open(path, "wb") as fh:
        fh.write((header + line.format(rid=1, pc="501", s="10.005") + line.format(rid=1, pc="501", s="10.005")
                  + line.format(rid=2, pc="", s="")).encode("latin-1"))
    raw = retail.read_store_orders_csv(spark, path).toDF(*[c for c in retail.STORE_SOURCE_SCHEMA.names])
    out = retail.clean_store_orders(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["customer_name"], r["postal_code"], r["order_date"], r["days_to_ship"]) == ("Renée O'Neil", "501", dt.date(2023, 3, 5), 2)
    assert (r["order_quarter"], r["ship_mode"], r["product_name"]) == (1, "Second Class", "Big\nChair")


def test_forecast_is_the_mean_month(spark):
    monthly = spark.createDataFrame([("a", 2023, 11, 30.0), ("a", 2024, 1, 60.0), ("b", 2024, 2, 5.0)],
                                    "category string, order_year int, order_month int, total_sales double")
    assert sorted(tuple(r) for r in forecast.forecast_monthly(monthly, 2).collect()) == [
        ("a", 2024, 2, 30.0), ("a", 2024, 3, 30.0), ("b", 2024, 3, 5.0), ("b", 2024, 4, 5.0)]


@pytest.mark.parametrize("amount, date, message", [("12d", "1/2/2023", "unparseable amount: 12d"), ("$1.5f", "1/2/2023", "unparseable amount: 1.5f"),
                                                   ("NaN", "1/2/2023", "unparseable amount: NaN"), ("$1", " ", "unparseable date")])
def test_choco_cleaning_names_what_it_cannot_read(spark, amount, date, message):
    # Made-up shipments with deliberately corrupted cells.
    df = spark.createDataFrame([("a", "b", "c", date, amount, 1.0)], "sales_person string, country string, product string, date string, amount string, boxes_shipped double")
    with pytest.raises(Exception, match=re.escape(message)):
        retail.clean_choco_shipments(df).collect()


# ---------------------------------------------------------------- social

def test_page_posts_twin_of_stored_example(spark):
    # 38 made-up posts: 33 inside the window with 48 likes, 5 comments and 75
    # shares; the rest from 2023, 2026 and the morning of the end date.
    rows = []
    likes = [2] * 15 + [1] * 18
    comments = [1] * 5 + [0] * 28
    shares = [3] * 20 + [2] * 7 + [1] + [0] * 5
    for i in range(33):
        rows.append(("Bakery ", "1", f"1_{i}", "hi", f"2024-12-{24 + i % 7:02d}T10:00:00+0000", str(likes[i]), str(comments[i]), str(shares[i])))
    outside = ["2026-01-02T00:00:00+0000", "2026-02-01T00:00:00+0000", "2025-12-31T10:50:26+0000",
               "2023-05-01T00:00:00+0000", "2023-06-01T00:00:00+0000"]
    rows += [("Bakery", "1", f"x{i}", None, t, "9", "9", "9") for i, t in enumerate(outside)]
    df = spark.createDataFrame(rows, "page_name string, page_id string, post_id string, message string, created_time string, likes string, comments string, shares string")
    summary = social.page_engagement_summary(df).collect()
    assert [tuple(r) for r in summary] == [("Bakery", 33, 48.0, 5.0, 75.0, 3.88)]
    assert social.transform_page_posts(df).count() == 33


def test_friends_keep_first_and_split(spark, data_dir):
    folder = tables(data_dir)
    got = social_jobs.transform_friends(spark, folder)
    raw = read_named(spark, folder, "friend_list")
    assert got.count() == social.friends_count(raw).first()["value"]
    assert got.select("friend_id").distinct().count() == got.count()


def test_social_jobs_write_headed_csv(spark, data_dir, scratch):
    folder = tables(data_dir)
    extracts = social_jobs.run_extract(spark, folder, os.path.join(scratch, "extract"))
    outputs = social_jobs.run_transform(spark, folder, os.path.join(scratch, "transform"))
    for name in ("page_posts", "my_posts", "friends"):
        assert os.path.isdir(os.path.join(scratch, "extract", name))
    detail = spark.read.option("header", True).csv(os.path.join(scratch, "transform", "page_posts_transformed"))
    assert detail.columns == ["post_id", "created_time", "likes", "comments", "shares", "total_interactions",
                              "engagement_rate"]
    assert detail.count() == outputs["page_posts_transformed"].count()
    audit = {r["step"]: r for r in outputs["audit"].collect()}
    posts = read_named(spark, folder, "page_posts").count()
    assert audit["page_posts date filter"]["rows_before"] == posts
    assert audit["friends duplicates"]["rows_after"] == social.friends_count(read_named(spark, folder, "friend_list")).first()["value"]
    assert extracts["friends"].count() > 0
    summary = spark.read.option("header", True).csv(os.path.join(scratch, "extract", "page_posts_summary"))
    assert summary.count() == social.page_engagement_from_responses(read_named(spark, folder, "api_pages")).count()


def test_empty_own_posts_still_write_headers(spark, data_dir, scratch):
    responses = read_named(spark, tables(data_dir), "api_pages").filter(F.col("endpoint") == "nothing")
    detail = social.transform_own_posts(social.extract_own_posts(responses))
    from tidyspark.sources.files import write_csv

    path = write_csv(social.own_posts_daily_summary(detail), os.path.join(scratch, "daily"))
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["date", "total_posts", "total_likes", "total_comments", "total_shares",
                            "avg_engagement_score"] and back.count() == 0


def test_retail_and_ledger_jobs_write_csv(spark, data_dir, scratch):
    from tidyspark.jobs import retail as retail_jobs

    folder = tables(data_dir)
    out = retail_jobs.run_clean_shipments(spark, folder, os.path.join(scratch, "choco"))
    back = spark.read.option("header", True).csv(os.path.join(scratch, "choco"))
    assert back.columns == ["sales_person", "country", "product", "date", "amount", "boxes_shipped"]
    assert back.count() == read_named(spark, folder, "choco_shipments").count() == out["cleaned"].count()
    assert out["date_range"].first()["first_date"] is not None
    result = ledger.clean_job(spark, read_named(spark, folder, "ledger_raw"), os.path.join(scratch, "ledger"))
    assert result["cleaned"].count() == ledger_jobs.clean_ledger(spark, folder).count()
    assert result["summary"].first()["total_rows"] == result["cleaned"].count()


def test_admissions_dashboard_job_matches_single_queries(spark, data_dir, scratch):
    from tidyspark.jobs import admissions as admissions_jobs

    folder = tables(data_dir)
    out = admissions_jobs.run_dashboard(spark, folder, os.path.join(scratch, "dash"))
    for name in ("insurer_share", "condition_rank", "admissions_kpis"):
        alone = getattr(admissions_jobs, name)(spark, folder)
        assert sorted(out[name].collect(), key=repr) == sorted(alone.collect(), key=repr)


def test_first_load_without_target(spark, data_dir, scratch):
    import shutil

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    shutil.copy(os.path.join(tables(data_dir), "ledger_raw.parquet"), os.path.join(src, "ledger_raw.parquet"))
    batch = ledger_jobs.clean_ledger(spark, src).count()
    assert ledger_jobs.ledger_rows_to_insert(spark, src).count() == batch
    assert ledger_jobs.ledger_rows_to_update(spark, src).count() == 0
    counts = ledger_jobs.ledger_load_counts(spark, src).first()
    assert (counts["update_rows"], counts["insert_rows"], counts["final_rows"]) == (0, batch, batch)
    loaded = ledger_jobs.load_ledger(spark, src, now=NOW, table_root=os.path.join(scratch, "wh"))
    assert loaded.count() == batch and loaded.filter(F.col("pipeline_timestamp") != F.lit(NOW)).count() == 0


def test_missing_page_posts_skip_the_job(spark, scratch):
    out = social_jobs.transform_page_posts(spark, scratch)
    assert out.count() == 0 and out.columns[-1] == "engagement_rate"


def test_command_line_runner(data_dir, scratch):
    import subprocess
    import sys

    out = os.path.join(scratch, "insurer")
    subprocess.run([sys.executable, "-m", "tidyspark", "admissions.insurer_share", tables(data_dir), out],
                   check=True, capture_output=True, timeout=600)
    import pyarrow.parquet as pq

    assert pq.read_table(out).num_rows > 0


def test_web_and_store_writer_jobs(spark, data_dir, scratch):
    from tidyspark.jobs import retail as retail_jobs

    folder = tables(data_dir)
    web = retail_jobs.run_clean_web_orders(spark, folder, os.path.join(scratch, "web"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "web")).count() == web["cleaned"].count()
    assert web["products"].count() > 0
    # Land the store table as a Latin-1 CSV export, then run the job from it.
    landed = os.path.join(scratch, "store_csv")
    raw = read_named(spark, folder, "store_orders")
    raw.write.options(header=True, encoding="ISO-8859-1", escape='"').csv(landed)
    out = retail_jobs.run_clean_store_orders(spark, landed, os.path.join(scratch, "store_out"))
    assert out["cleaned"].count() == retail_jobs.clean_store_orders(spark, folder).count()
    assert out["profile"].count() == 22


@pytest.mark.parametrize("cell, total", [("1e26", 1e26), ("1e30", 1e30), ("1e999", float("inf")), ("0.5", 2.5)])
def test_large_counts_are_added_up(spark, cell, total):
    # Made-up posts and metrics; one cell holds a very large number.
    posts = [("P", "1", f"{i}", None, "2024-12-24T10:00:00+0000", likes, "0", "0") for i, likes in enumerate(["2", cell])]
    posts = spark.createDataFrame(posts, "page_name string, page_id string, post_id string, message string, created_time string, likes string, comments string, shares string")
    (row,) = social.page_engagement_summary(posts).collect()
    assert row.total_likes == total and row.avg_interactions == pytest.approx(total / 2)
    assert social.transform_page_posts(posts).count() == 2
    values = spark.createDataFrame([("P", "1", "page.fans", v, "2024-12-24T10:00:00+0000") for v in ("2", cell)],
                                   "page_name string, page_id string, metric string, value string, end_time string")
    assert [r.total_value for r in social.insights_daily_totals(values).collect()] == [total]
    assert [r["page.fans"] for r in social.insights_wide_pivot(values).collect()] == [total]


def test_campaign_daily_spend_counts_the_last_record(spark):
    at = lambda h: dt.datetime(2024, 5, 2, h)
    rows = [(1, "c", "2024-05-01", "10", "1", "1.50", at(1)), (2, "c", "2024-05-01", "20", "n/a", "1e1", at(3)), (2, "c", "2024-05-01", "20", "n/a", "1e1", at(3)),
            (3, "c", "2024-05-01", "99", "9", "9", at(2)), (4, "c", "", "5", "5", "5", at(4)), (5, "d", "2024-05-01", "7", None, "NaN", at(1)),
            (6, "d", "2024-05-01", "8", "3", "0.25", at(1))]
    insights = spark.createDataFrame(rows, "insight_id long, campaign_id string, date string, impressions string, clicks string, spend string, fetched_at timestamp_ntz")
    day = dt.date(2024, 5, 1)
    assert sorted(tuple(r) for r in social.campaign_daily_spend(insights).collect()) == [("c", day, 10.0, 0.0, 20.0), ("d", day, 0.25, 3.0, 8.0)]
    assert social.undated_insights(insights).first()[0] == 1
