"""Retail sales: profile and clean three order exports, then compute the
dashboard and calendar series built on them.

The cleaners are single projections over the scan (no shuffle) except the
final sort by date, which is a range-partitioned sort. Parsing is strict
where the exports promise clean values: an unparseable date or amount fails
the job instead of silently producing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyspark.functions.dates import days_between, parse_date_dayfirst
from tidyspark.functions.numeric import parse_currency, rnd, truncate_to_int
from tidyspark.functions.text import normalize_postal_code, normalize_text, strip_title
from tidyspark.operators.dedupe import dedupe_rows
from tidyspark.operators.metrics import exact_sum, rounded_sum, top_k
from tidyspark.operators.quality import date_range, profile_columns
from tidyspark.operators.rows import drop_missing, normalize_column_names
from tidyspark.sources.files import read_csv

CHOCO_TEXT = ["sales_person", "country", "product"]
WEB_TEXT = ["product_name", "category", "region"]
STORE_TITLED = ["customer_name", "city", "state", "product_name", "category", "sub_category", "ship_mode",
                "segment", "region"]
STORE_COLUMNS = [
    "row_id", "order_id", "order_date", "order_year", "order_month", "order_quarter", "ship_date", "days_to_ship",
    "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales",
]
STORE_SOURCE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
        "city", "state")]
    + [T.StructField("postal_code", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in (
        "region", "product_id", "category", "sub_category", "product_name")]
    + [T.StructField("sales", T.DoubleType())]
)


# ---------------------------------------------------------------- profiles

def profile(raw: DataFrame) -> DataFrame:
    """Shape, types, nulls per column and exact repeated rows of a raw table."""
    return profile_columns(raw)


def sample(raw: DataFrame, n: int = 5) -> DataFrame:
    return raw.limit(n)


# ---------------------------------------------------------------- chocolate

def clean_choco_shipments(raw: DataFrame, sort: bool = True) -> DataFrame:
    """Normalized names and text, day-first dates, money as doubles, whole
    box counts; repeated rows kept; ordered by date."""
    df = normalize_column_names(raw)
    out = df.select(
        *[normalize_text(c).alias(c) for c in CHOCO_TEXT],
        parse_date_dayfirst("date").alias("date"),
        parse_currency("amount").alias("amount"),
        truncate_to_int("boxes_shipped", what="boxes_shipped").alias("boxes_shipped"),
    )
    return out.orderBy("date") if sort else out


# ---------------------------------------------------------------- online orders

def clean_web_orders(raw: DataFrame, sort: bool = True) -> DataFrame:
    df = normalize_column_names(raw)
    out = df.select(
        parse_date_dayfirst("order_date", "order_date").alias("order_date"),
        *[normalize_text(c).alias(c) for c in WEB_TEXT],
        truncate_to_int("quantity", what="quantity").alias("quantity"),
        rnd("sales", 2).alias("sales"),
        rnd("profit", 2).alias("profit"),
    )
    return out.orderBy("order_date") if sort else out


def cleaning_report(cleaned: DataFrame, date_col: str, product_col: str) -> dict[str, DataFrame]:
    """What the cleaning jobs report: shape and nulls, repeated rows, the
    date range and the distinct products."""
    return {
        "profile": profile_columns(cleaned),
        "date_range": date_range(cleaned, date_col),
        "products": cleaned.select(product_col).distinct().orderBy(product_col),
    }


def web_sales_trend_monthly(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").alias("total_quantity"),
        rounded_sum("sales").alias("total_sales"),
        rounded_sum("profit").alias("total_profit"),
    )


def web_sales_by_region_category(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").alias("total_quantity"),
        rounded_sum("sales").alias("total_sales"),
        rounded_sum("profit").alias("total_profit"),
    )


def top_web_products(cleaned: DataFrame, k: int = 10) -> DataFrame:
    measures = {
        "total_sales": rounded_sum("sales"),
        "total_profit": rounded_sum("profit"),
        "total_quantity": F.sum("quantity"),
    }
    out = top_k(cleaned, "product_name", measures, "total_sales", k, "sales_rank")
    return out.select("sales_rank", "product_name", "total_sales", "total_profit", "total_quantity")


# ---------------------------------------------------------------- store orders

def read_store_orders_csv(spark: SparkSession, path: str, encoding: str = "latin-1") -> DataFrame:
    """The store export: Latin-1 CSV with quoted multi-line fields."""
    return read_csv(spark, path, STORE_SOURCE_SCHEMA, encoding=encoding, multi_line=True)


def clean_store_orders(raw: DataFrame) -> DataFrame:
    """22 columns: parsed dates, calendar fields and days to ship; stripped
    title-case text; postal codes as whole-number text; rows with sales,
    order and customer present; one row per ``row_id``; sales in cents."""
    df = normalize_column_names(raw)
    order_date = parse_date_dayfirst("order_date", "order_date")
    ship_date = parse_date_dayfirst("ship_date", "ship_date")
    typed = df.withColumns({
        "order_date": order_date,
        "ship_date": ship_date,
        **{c: strip_title(c) for c in STORE_TITLED},
        "postal_code": normalize_postal_code("postal_code"),
        "sales": rnd("sales", 2),
    }).withColumns({
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
        "days_to_ship": days_between("order_date", "ship_date"),
    })
    required = drop_missing(typed, ["sales", "order_id", "customer_id"]).select(*STORE_COLUMNS)
    # Rows sharing a row_id are copies, so keeping any one is keeping the first.
    return dedupe_rows(required, ["row_id"], ignore_case_accents=False)


def store_monthly_sales(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("order_year", "order_month", "category").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        rounded_sum("sales").alias("total_sales"),
        F.avg("days_to_ship").cast("double").alias("avg_days_to_ship"),
    )


def customer_retention(cleaned: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers order again later, and for how much.

    Customers belong to the month of their first order. There is a row for each
    later month in which any of them orders; ``retention`` is their share of the
    cohort. Orders are reduced to a row per customer and month first, so neither
    a large customer nor a large month reaches one task whole."""
    months = cleaned.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(exact_sum("sales").alias("sales"))
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).alias("months_since")
    active = first.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"), rounded_sum("sales").alias("total_sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))  # a row per month
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales")


def order_baskets(cleaned: DataFrame) -> DataFrame:
    """Which products each order holds, once each; lines without a product are left out."""
    return cleaned.where("product_id is not null").select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than
    chance would have it (``lift`` above 1).

    ``baskets`` has one row per order and product, so what an order adds to the
    join is bounded by the products in it, and each match is part of a result."""
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


__all__ = [
    "bought_together", "clean_choco_shipments", "clean_store_orders", "clean_web_orders", "cleaning_report", "customer_retention", "order_baskets", "profile",
    "read_store_orders_csv", "sample", "store_monthly_sales", "top_web_products", "web_sales_by_region_category",
    "web_sales_trend_monthly",
]
