"""Layoff jobs over ``layoff_reports.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.operators.dedupe import find_duplicates
from tidyspark.plans import layoffs as plan
from tidyspark.session import work_path
from tidyspark.sources.tables import read_named


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "layoff_reports")


def clean_layoffs(spark: SparkSession, folder: str, industry_overrides=None) -> DataFrame:
    """Clean layoff events through a persisted stage; the raw table is only
    read."""
    return plan.clean_layoffs(_raw(spark, folder), industry_overrides, stage_path=work_path(spark, "layoffs", "stage"))


def layoff_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated raw layoff events, counted as the deduplication groups them."""
    return plan.duplicate_counts(_raw(spark, folder))


def layoff_industry_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct industries of the cleaned events with their row counts."""
    return plan.industry_values(plan.clean_layoffs(_raw(spark, folder)))


def layoff_blank_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned events whose industry is still null or empty, for follow-up."""
    return plan.blank_industries(plan.clean_layoffs(_raw(spark, folder)))


def layoffs_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Events, laid-off totals and companies per country and year."""
    return plan.by_country_year(plan.clean_layoffs(_raw(spark, folder)))


def layoff_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated events themselves, numbered from 2 in their group, for review before cleaning deletes them."""
    return find_duplicates(_raw(spark, folder))


def layoff_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Successive layoff days of each company, with the people let go so far."""
    return plan.layoff_rounds(plan.clean_layoffs(_raw(spark, folder)))


def layoff_company_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Company names one character apart, to review before totals per company are made."""
    return plan.similar_companies(plan.clean_layoffs(_raw(spark, folder)))
