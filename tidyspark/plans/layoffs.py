"""Layoff events: SQL-style deduplication and standardization.

Order matters and is kept: repeated events are removed first (ignoring case
and accents but not padding), and only then are companies trimmed, so two
events equal only after trimming both stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.collation import canonicalize_prefix, override_by_key, plain_upper
from tidyspark.functions.dates import MONTH_FIRST, parse_date
from tidyspark.functions.text import trim_spaces
from tidyspark.operators.dedupe import dedupe_rows, duplicate_summary
from tidyspark.operators.metrics import distinct_values
from tidyspark.operators.rows import filter_null_or_blank
from tidyspark.sources.files import stage_table

COLUMNS = [
    "company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage", "country",
    "funds_raised_millions",
]
# Prefix rules: industry spellings of one sector, and country spellings.
INDUSTRY_PREFIXES = [("crypto", "Crypto")]
COUNTRY_PREFIXES = [("United States", "United States")]
COPIES = "copies"


def stage_layoffs(layoffs: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Deduplicated events with the helper column ``copies`` (group size),
    persisted as a stage when a path is given; the raw table is unchanged."""
    staged = dedupe_rows(layoffs.select(*COLUMNS), copies_col=COPIES)
    return stage_table(staged, stage_path) if stage_path else staged


def clean_layoffs(
    layoffs: DataFrame,
    industry_overrides: Mapping[str, str] | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Dedupe, trim companies (spaces only), canonicalize industry and
    country prefixes, parse month-first dates (else null), then apply the
    company-to-industry overrides (matching ignoring case and accents)."""
    staged = stage_layoffs(layoffs, stage_path).drop(COPIES)
    out = staged.withColumns({
        "company": trim_spaces("company"),
        "industry": canonicalize_prefix("industry", INDUSTRY_PREFIXES),
        "country": canonicalize_prefix("country", COUNTRY_PREFIXES),
        "date": parse_date("date", MONTH_FIRST),
    })
    if industry_overrides:
        out = out.withColumn("industry", override_by_key("company", "industry", dict(industry_overrides)))
    return out.select(*COLUMNS)


def duplicate_counts(layoffs: DataFrame) -> DataFrame:
    """Groups of repeated raw events as the deduplication sees them."""
    return duplicate_summary(layoffs.select(*COLUMNS))


def industry_values(cleaned: DataFrame) -> DataFrame:
    """Industries equal ignoring case and accents form one value, shown as
    its binary-smallest spelling, with its row count; null first."""
    return distinct_values(cleaned, "industry", ignore_case_accents=True, count_name="events")


def blank_industries(cleaned: DataFrame) -> DataFrame:
    return filter_null_or_blank(cleaned, "industry")


def by_country_year(cleaned: DataFrame) -> DataFrame:
    """Per country and year of the cleaned events: events, laid-off total
    (nulls ignored; null when none is known) and distinct companies."""
    return cleaned.groupBy("country", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("total_laid_off").alias("total_laid_off"),
        F.count_distinct("company").alias("companies"),
    )


def layoff_rounds(cleaned: DataFrame) -> DataFrame:
    """The successive days on which each company laid people off.

    Companies are told apart by their plainest spelling. Events are added up per
    company and day before they are numbered, so a company's window holds one
    row per day. Sums stay null as long as no event states a number."""
    days = cleaned.where("date is not null").groupBy(plain_upper("company").alias("company"), "date").agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_laid_off").alias("laid_off"))
    in_order = Window.partitionBy("company").orderBy("date")
    return days.select(
        "company", "date", F.row_number().over(in_order).alias("round"),
        F.datediff("date", F.lag("date").over(in_order)).alias("days_since_previous"),
        "events", "laid_off", F.sum("laid_off").over(in_order).alias("laid_off_to_date"))


def similar_companies(cleaned: DataFrame) -> DataFrame:
    """Pairs of company names one typed character apart, for review.

    Two names differ by one replaced character exactly if they are equal once
    the character at the same place is left out of both, and by one added
    character if the longer without it is the shorter. Both are joins on equal
    keys, whose every match is a result; names are never compared all with all."""
    names = cleaned.groupBy(plain_upper("company").alias("name")).agg(F.count(F.lit(1)).alias("events"))
    name, size = F.col("name"), F.char_length("name")
    entry = F.struct("name", "events")
    places = F.when(size > 0, F.sequence(F.lit(1), size))
    shorter = names.select("name", entry.alias("b"), F.explode(places).alias("place")).withColumn(
        "rest", F.concat(F.substring(name, F.lit(1), F.col("place") - 1), F.substring(name, F.col("place") + 1, size)))
    replaced = shorter.select("place", "rest", F.col("b").alias("a")).join(shorter, ["place", "rest"]).where("a.name < b.name")
    # Leaving out either of two equal neighbours gives the same text: keep one.
    added = names.select(name.alias("rest"), entry.alias("a")).join(shorter.dropDuplicates(["name", "rest"]), "rest")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return replaced.select("a", "b").unionByName(added.select("a", "b")).select(
        first["name"].alias("name_a"), second["name"].alias("name_b"), first["events"].alias("events_a"), second["events"].alias("events_b"))
