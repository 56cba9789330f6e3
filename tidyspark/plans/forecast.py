"""Monthly sales forecast per category.

The forecast for every coming month is the mean of the category's months so
far; months without orders count as zero. On held-out half-years of store
orders, models with a trend and months of the year, also when shrunk towards
the mean, had larger errors than the mean itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_monthly(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Per category, the next ``horizon`` months of sales from the monthly
    series (``order_year``, ``order_month``, ``category``, ``total_sales``)."""
    month = F.col("order_year") * 12 + F.col("order_month") - 1
    seen = monthly.groupBy("category").agg(F.sum("total_sales").alias("sales"), F.min(month).alias("first"), F.max(month).alias("last"))
    ahead = seen.withColumn("month", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)))
    return ahead.select(
        "category", F.floor(F.col("month") / 12).cast("int").alias("order_year"), (F.col("month") % 12 + 1).cast("int").alias("order_month"),
        F.round(F.col("sales") / (F.col("last") - F.col("first") + 1), 2).alias("forecast_sales"),
    )
