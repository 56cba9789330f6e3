"""Summaries of a few made-up rows, with the expected answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from tidyspark.plans import ledger, retail, social

DAY = dt.date(2024, 5, 2)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_campaign_summaries(spark):
    columns = ("account_name", "account_id", "campaign_id", "campaign_name", "status", "objective", "daily_budget", "lifetime_budget",
               "start_time", "stop_time", "impressions", "clicks", "spend", "reach", "ctr", "cpc")

    def campaign(account, number, status, objective, start, impressions, clicks, spend, reach):
        return (account, "1", number, "n", status, objective, "500", "", start, "", impressions, clicks, spend, reach, "", "")

    raw = spark.createDataFrame([
        campaign(" Acme ", "c1", "ACTIVE", " SALES", "2024-03-01T00:00:00+0200", "1000", "30", "12.5", "600"),
        campaign("Acme", "c2", "PAUSED", "SALES", "2024-04-01T00:00:00+0000", "0", "0", "3", "0"),
        campaign("Acme", "c3", "active", "SALES", "2024-04-01T00:00:00+0000", "9", "9", "9", "9"),  # not a live status
        campaign("Beta", "c4", "COMPLETED", "SALES", "2024-04-01T00:00:00+0000", "n/a", "4", "1e1", "8"),
        campaign("Beta", "c5", "ACTIVE", "REACH", "2025-12-31T00:00:00+0000", "800", "1", "0", "3"),  # at the window's end
        campaign("Beta", "c6", "ACTIVE", "REACH", "2025-12-31T00:00:01+0000", "9", "9", "9", "9"),  # a second too late
    ], ", ".join(f"{c} string" for c in columns))
    detail = social.transform_campaigns(raw)
    assert rows_of(detail.select("campaign_id", "start_time", "ctr_calculated", "cpc_calculated", "cpm", "conversion_efficiency")) == [
        ("c1", dt.datetime(2024, 2, 29, 22), 3.0, 0.4167, 12.5, 0.05),
        ("c2", dt.datetime(2024, 4, 1), 0.0, 0.0, 0.0, 0.0),
        ("c4", dt.datetime(2024, 4, 1), 0.0, 2.5, 0.0, 0.5),
        ("c5", dt.datetime(2025, 12, 31), 0.125, 0.0, 0.0, 0.3333)]
    # The mean rate of REACH is 0.125, a tie that rounds to the even 0.12.
    assert rows_of(social.campaigns_by_objective(detail)) == [
        ("REACH", 1, 0.0, 800.0, 1.0, 3.0, 0.12, 0.0, 0.0), ("SALES", 3, 25.5, 1000.0, 34.0, 608.0, 1.0, 0.97, 4.17)]
    assert rows_of(social.campaigns_by_account(detail)) == [("Acme", 2, 15.5, 1000.0, 30.0, 1.5), ("Beta", 2, 10.0, 800.0, 5.0, 0.0625)]


def test_insight_detail(spark):
    raw = spark.createDataFrame([
        ("P", "1", " fans", "7", "2024-05-01T23:30:00-0200"), ("P", "1", "fans", "12.5k", "2024-05-02T00:00:00+0000"),
        ("P", "1", "fans", "3", ""), ("P", "1", "reach", None, "2024-05-02T10:00:00+0000"),
    ], "page_name string, page_id string, metric string, value string, end_time string")
    assert rows_of(social.transform_insights(raw)) == [
        ("fans", 0.0, dt.datetime(2024, 5, 2), DAY), ("fans", 7.0, dt.datetime(2024, 5, 2, 1, 30), DAY), ("reach", 0.0, dt.datetime(2024, 5, 2, 10), DAY)]


def test_own_posts_per_day(spark):
    detail = spark.createDataFrame([(DAY, 2.0, 0.0, 0.0, 2.0), (DAY, 1.0, 1.0, 0.0, 3.0), (DAY, 0.0, 0.0, 0.0, 0.0), (dt.date(2024, 5, 3), 0.0, 0.0, 1.0, 3.0)],
                                   "date date, likes double, comments double, shares double, engagement_score double")
    assert rows_of(social.own_posts_daily_summary(detail)) == [(DAY, 3, 3.0, 1.0, 0.0, 1.67), (dt.date(2024, 5, 3), 1, 0.0, 0.0, 1.0, 3.0)]


def test_web_sales(spark):
    # 0.125 and 0.375 are exact ties: they round to the even cents 0.12 and 0.38.
    raw = spark.createDataFrame([
        ("5/1/2023", "pen", " office ", "  east", 2.0, 10.004, -1.5), ("31/01/2023", "Pen", "Office", "East", 1.0, 0.125, 0.375),
        ("1/2/2023", "cup", "office", "WEST", 4.0, 5.0, 0.0),
    ], "order_date string, product_name string, category string, region string, quantity double, sales double, profit double")
    cleaned = retail.clean_web_orders(raw)
    assert rows_of(retail.web_sales_trend_monthly(cleaned)) == [(dt.date(2023, 1, 1), 2, 3, 10.12, -1.12), (dt.date(2023, 2, 1), 1, 4, 5.0, 0.0)]
    assert rows_of(retail.web_sales_by_region_category(cleaned)) == [("East", "Office", 2, 3, 10.12, -1.12), ("West", "Office", 1, 4, 5.0, 0.0)]


def test_store_sales_per_month(spark):
    cleaned = spark.createDataFrame([(2023, 5, "Chairs", "A", 10.1, 2), (2023, 5, "Chairs", "A", 0.2, 4), (2023, 5, "Chairs", "B", 0.1, None), (2023, 6, "Chairs", "C", 1.0, -1)],
                                    "order_year int, order_month int, category string, order_id string, sales double, days_to_ship int")
    assert rows_of(retail.store_monthly_sales(cleaned)) == [(2023, 5, "Chairs", 3, 2, 10.4, 3.0), (2023, 6, "Chairs", 1, 1, 1.0, -1.0)]


def test_ledger_totals_per_month(spark):
    cleaned = spark.createDataFrame([(dt.date(2024, 3, 6), "Income", "WEST", 0.1), (dt.date(2024, 3, 31), "Income", "WEST", 0.2), (None, "Income", None, None)],
                                    "transaction_date date, category string, territory string, amount double")
    assert rows_of(ledger.monthly_totals(cleaned)) == [(None, "Income", None, 1, 0.0), (dt.date(2024, 3, 1), "Income", "WEST", 2, 0.3)]
