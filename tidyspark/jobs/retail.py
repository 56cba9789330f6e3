"""Retail jobs over ``choco_shipments``, ``web_orders`` and ``store_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.plans import forecast, retail
from tidyspark.session import work_path
from tidyspark.sources.files import stage_table, write_csv
from tidyspark.sources.tables import read_named


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)


def profile_choco_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Types, nulls, rows and repeated rows of the raw shipments."""
    return retail.profile(read_named(spark, folder, "choco_shipments"))


def profile_web_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Types, nulls, rows and repeated rows of the raw online orders."""
    return retail.profile(read_named(spark, folder, "web_orders"))


def clean_choco_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned chocolate shipments ordered by date; repeats kept."""
    return retail.clean_choco_shipments(_table(spark, folder, "choco_shipments"))


def clean_web_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned online orders ordered by date; repeats kept."""
    return retail.clean_web_orders(_table(spark, folder, "web_orders"))


def clean_store_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned store order lines: 22 columns, one per row id."""
    return retail.clean_store_orders(_table(spark, folder, "store_orders"))


def _web(spark: SparkSession, folder: str) -> DataFrame:
    return retail.clean_web_orders(_table(spark, folder, "web_orders"), sort=False)


def web_sales_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly online order lines, quantity, sales and profit."""
    return retail.web_sales_trend_monthly(_web(spark, folder))


def web_sales_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Online order lines, quantity, sales and profit per region and category."""
    return retail.web_sales_by_region_category(_web(spark, folder))


def top_web_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best-selling online products by total sales."""
    return retail.top_web_products(_web(spark, folder), k)


def store_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store lines, orders, sales and days to ship per month and category."""
    return retail.store_monthly_sales(retail.clean_store_orders(_table(spark, folder, "store_orders")))


def store_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of store customers: how many order again, and their sales."""
    return retail.customer_retention(retail.clean_store_orders(_table(spark, folder, "store_orders")))


def store_sales_forecast(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    """Forecast monthly store sales per category for the next months."""
    monthly = retail.store_monthly_sales(retail.clean_store_orders(_table(spark, folder, "store_orders")))
    return forecast.forecast_monthly(monthly, horizon)


def run_clean_shipments(spark: SparkSession, folder: str, out_path: str) -> dict[str, DataFrame]:
    """The chocolate cleaning job: profile the raw table, clean it, write
    headed CSV (replacing the previous output) and report on the result."""
    raw = read_named(spark, folder, "choco_shipments")
    cleaned = retail.clean_choco_shipments(raw)
    write_csv(cleaned, out_path)
    return {"raw_profile": retail.profile(raw), "sample": retail.sample(raw), "cleaned": cleaned,
            **retail.cleaning_report(cleaned, "date", "product")}


def run_clean_web_orders(spark: SparkSession, folder: str, out_path: str) -> dict[str, DataFrame]:
    raw = read_named(spark, folder, "web_orders")
    cleaned = retail.clean_web_orders(raw)
    write_csv(cleaned, out_path)
    return {"raw_profile": retail.profile(raw), "sample": retail.sample(raw), "cleaned": cleaned,
            **retail.cleaning_report(cleaned, "order_date", "product_name")}


def run_clean_store_orders(spark: SparkSession, csv_path: str, out_path: str, encoding: str = "latin-1"
                           ) -> dict[str, DataFrame]:
    """The store job from its landed export: Latin-1 multi-line CSV in,
    headed CSV of the 22 cleaned columns out, reported as rows and columns
    (one profile row per output column)."""
    cleaned = retail.clean_store_orders(retail.read_store_orders_csv(spark, csv_path, encoding))
    write_csv(cleaned, out_path)
    return {"cleaned": cleaned, "profile": retail.profile(cleaned)}


def store_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products ordered together, and how much more often than by chance."""
    baskets = retail.order_baskets(retail.clean_store_orders(_table(spark, folder, "store_orders")))
    return retail.bought_together(stage_table(baskets, work_path(spark, "store", "baskets")))  # read five times
