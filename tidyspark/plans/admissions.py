"""Hospital admissions: SQL-style cleaning, then dashboard analytics.

Cleaning removes repeated records (ignoring case and accents), upper-cases
patient names and makes bills positive cent amounts. Preparation
standardizes the categorical text, parses the month-first dates and adds the
length of stay. The analytic queries are small aggregations of the prepared
rows; each shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.collation import fold, plain_upper
from tidyspark.functions.dates import MONTH_FIRST, days_between, parse_date
from tidyspark.functions.numeric import bucketize, rnd, share_pct
from tidyspark.functions.text import initcap_trim
from tidyspark.operators.dedupe import dedupe_rows
from tidyspark.operators.metrics import group_share, rounded_avg, rank_groups, share_within_group
from tidyspark.operators.quality import check_date_order, check_ranges
from tidyspark.sources.files import stage_table

COLUMNS = [
    "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor", "hospital",
    "insurance_provider", "billing_amount", "room_number", "admission_type", "discharge_date", "medication",
    "test_results",
]
CATEGORICAL = ["gender", "medical_condition", "admission_type", "test_results"]
DATES = ["date_of_admission", "discharge_date"]
# The three test outcomes, spelled as the standardized text.
OUTCOMES = ("Abnormal", "Normal", "Inconclusive")
COPIES = "copies"


def typed_export(landed: DataFrame) -> DataFrame:
    """A landed export, all text, with the types of the admissions table. Empty
    cells and numbers that cannot be read become null."""
    numbers = {"age": "int", "room_number": "int", "billing_amount": "double"}
    cell = {c: F.when(F.col(c) != "", F.col(c)) for c in COLUMNS}
    return landed.select(*[(cell[c].try_cast(numbers[c]) if c in numbers else cell[c]).alias(c) for c in COLUMNS])


def stage_admissions(admissions: DataFrame, stage_path: str | None = None) -> DataFrame:
    """One row per group of rows equal in all columns (text ignoring case and
    accents, not padding; nulls equal), with the helper column ``copies``
    counting the group. Persisted as a Parquet stage when a path is given;
    the raw table is never modified."""
    staged = dedupe_rows(admissions.select(*COLUMNS), copies_col=COPIES)
    return stage_table(staged, stage_path) if stage_path else staged


def clean_admissions(admissions: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Deduplicated admissions with upper-case names and non-negative bills
    rounded half to even at 2 places. Dates stay text."""
    staged = stage_admissions(admissions, stage_path)
    return staged.drop(COPIES).withColumns({
        "name": F.upper("name"),
        "billing_amount": F.abs(rnd("billing_amount", 2)),
    })


def prepare_admissions(cleaned: DataFrame) -> DataFrame:
    """Cleaned admissions ready for the dashboard: categorical text in
    ``TRIM(INITCAP(..))`` form, dates parsed (else null) and
    ``admission_days`` = discharge minus admission."""
    out = cleaned.withColumns({c: initcap_trim(c) for c in CATEGORICAL})
    out = out.withColumns({c: parse_date(c, MONTH_FIRST) for c in DATES})
    return out.withColumn("admission_days", days_between("date_of_admission", "discharge_date"))


def null_inspection(admissions: DataFrame) -> DataFrame:
    """Missing names, ages, conditions and bills in the raw table (empty
    strings are not missing)."""
    return admissions.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("medical_condition").isNull()).alias("null_condition"),
        F.count_if(F.col("billing_amount").isNull()).alias("null_billing"),
    )


def discharge_before_admission(prepared: DataFrame) -> DataFrame:
    return check_date_order(prepared, "date_of_admission", "discharge_date")


def out_of_range(admissions: DataFrame) -> DataFrame:
    """Raw rows with an age outside 0..120 or a negative bill; nulls pass."""
    return check_ranges(admissions, [F.col("age") < 0, F.col("age") > 120, F.col("billing_amount") < 0])


def length_of_stay(prepared: DataFrame) -> DataFrame:
    return prepared.select("name", "date_of_admission", "discharge_date", "admission_days")


def by_year(prepared: DataFrame) -> DataFrame:
    return (
        prepared.groupBy(F.year("date_of_admission").alias("admission_year"))
        .agg(F.count(F.lit(1)).alias("total_admissions"))
        .orderBy(F.col("admission_year").asc_nulls_first())
    )


def billing_by_condition(prepared: DataFrame) -> DataFrame:
    return (
        prepared.groupBy("medical_condition")
        .agg(rounded_avg("billing_amount", 2).alias("avg_billing"), F.count(F.lit(1)).alias("total_patients"))
        .orderBy(F.col("avg_billing").desc_nulls_last(), F.col("medical_condition").asc_nulls_first())
    )


def _is(c: str, value: str) -> Column:
    return F.col(c) == F.lit(value)


def abnormal_rate_by_condition(prepared: DataFrame) -> DataFrame:
    counts = prepared.groupBy("medical_condition").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(_is("test_results", "Abnormal")).alias("abnormal_count"),
    )
    return counts.withColumn("abnormal_rate_pct", share_pct("abnormal_count", "total_patients")).orderBy(
        F.col("abnormal_rate_pct").desc(), F.col("medical_condition").asc_nulls_first()
    )


def age_bracket_counts(prepared: DataFrame) -> DataFrame:
    return (
        prepared.groupBy(bucketize("age").alias("age_bracket"))
        .agg(F.count(F.lit(1)).alias("total_patients"))
        .orderBy("age_bracket")
    )


def insurer_share(prepared: DataFrame) -> DataFrame:
    return group_share(prepared, "insurance_provider", "total_patients", "share_pct")


def admission_type_share_by_condition(prepared: DataFrame) -> DataFrame:
    return share_within_group(prepared, "medical_condition", "admission_type", "total", "pct_within_condition")


def _fraction(cond: Column) -> Column:
    """Share of rows meeting ``cond``; 0 on an empty input."""
    return F.coalesce(F.try_divide(F.count_if(cond).cast("double"), F.count(F.lit(1))), F.lit(0.0))


def _outcome_rates() -> list[Column]:
    return [_fraction(_is("test_results", o)).alias(f"{o.lower()}_rate") for o in OUTCOMES]


def test_outcome_rates(prepared: DataFrame) -> DataFrame:
    return prepared.agg(*_outcome_rates())


def kpis(prepared: DataFrame) -> DataFrame:
    return prepared.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.avg("billing_amount").alias("avg_billing"),
        F.avg("admission_days").cast("double").alias("avg_stay_days"),
        _fraction(_is("test_results", "Abnormal")).alias("abnormal_rate"),
    )


def by_type_and_age(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("admission_type", bucketize("age").alias("age_bracket")).agg(
        F.count(F.lit(1)).alias("total_patients")
    )


def by_gender(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("gender").agg(F.count(F.lit(1)).alias("total_patients"))


def condition_rank(prepared: DataFrame) -> DataFrame:
    return rank_groups(prepared, "medical_condition", "total_patients", "condition_rank")


def sliced_measures(
    prepared: DataFrame,
    conditions: Sequence[str] | None = None,
    admission_types: Sequence[str] | None = None,
    insurers: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard measures over the rows matching every given slicer list
    (exact match; null matches nothing; an absent list does not restrict)."""
    kept = prepared
    for col, values in (("medical_condition", conditions), ("admission_type", admission_types),
                        ("insurance_provider", insurers)):
        if values is not None:
            kept = kept.filter(F.col(col).isin(list(values)))
    return kept.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.avg("billing_amount").alias("avg_billing"),
        F.avg("admission_days").cast("double").alias("avg_stay_days"),
        *_outcome_rates(),
    )


def approx_billing_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile bill per condition from a mergeable
    quantile sketch (relative rank error 1/accuracy), with the exact count."""
    q = F.percentile_approx("billing_amount", [0.5, 0.9], accuracy)
    return (
        prepared.filter(F.col("billing_amount").isNotNull())
        .groupBy("medical_condition")
        .agg(F.count(F.lit(1)).alias("bills"), q.alias("__q"))
        .select("medical_condition", "bills", F.col("__q")[0].alias("p50_billing"),
                F.col("__q")[1].alias("p90_billing"))
    )


def by_hospital(prepared: DataFrame) -> DataFrame:
    """Admissions, average bill (half even at 2), average stay and abnormal
    rate per hospital. One hospital may hold a large share of all rows;
    partial aggregation reduces it to one row per task before the shuffle."""
    return prepared.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        rounded_avg("billing_amount", 2).alias("avg_billing"),
        F.avg("admission_days").cast("double").alias("avg_stay_days"),
        _fraction(_is("test_results", "Abnormal")).alias("abnormal_rate"),
    )


def daily_census(prepared: DataFrame) -> DataFrame:
    """Patients in each hospital on each day with at least one.

    A stay lasts from its admission to the day before its discharge; stays
    without both dates, or discharged no later than admitted, are left out.
    Each stay only adds one on its first day and takes one off on its last, so a
    long stay costs no more than a short one; the running sum over a hospital's
    days of change gives the patients until the next change."""
    stays = prepared.where(F.col("discharge_date") > F.col("date_of_admission"))
    change = F.inline(F.array(F.struct(F.col("date_of_admission").alias("date"), F.lit(1).alias("change")),
                              F.struct(F.col("discharge_date").alias("date"), F.lit(-1).alias("change"))))
    changes = stays.select(plain_upper("hospital").alias("hospital"), change).groupBy("hospital", "date").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("hospital").orderBy("date")
    levels = changes.select("hospital", "date", F.sum("change").over(by_day).alias("patients"), F.lead("date").over(by_day).alias("next"))
    occupied = levels.where("patients > 0")  # the last change leaves nobody, so each of these has a next one
    return occupied.select("hospital", F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"), "patients")


def readmissions(prepared: DataFrame, within_days: int = 30) -> DataFrame:
    """Per condition, the stays after which the patient was back in a hospital,
    any hospital, 1 to ``within_days`` days after discharge.

    A patient is a name (ignoring case and accents), gender and blood type.
    Stays are first added up per patient and day, so the window over a patient
    holds at most a few rows per calendar day however many records share a
    name, and no stay is paired with another."""
    stays = prepared.where(F.col("discharge_date") >= F.col("date_of_admission"))
    arrival = F.struct(F.unix_date("date_of_admission").alias("day"), F.lit(None).cast("string").alias("medical_condition"),
                       F.lit(1).alias("arrived"), F.lit(0).alias("left"))
    departure = F.struct(F.unix_date("discharge_date").alias("day"), F.col("medical_condition"), F.lit(0).alias("arrived"), F.lit(1).alias("left"))
    patient = ["patient", "gender", "blood_type"]
    days = (
        stays.select(fold("name").alias("patient"), *patient[1:], F.inline(F.array(arrival, departure)))
        .groupBy(*patient, "day", "medical_condition")
        .agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
    )
    soon = Window.partitionBy(*patient).orderBy("day").rangeBetween(1, within_days)
    back = F.when(F.sum("arrived").over(soon) > 0, F.col("left")).otherwise(0)
    return (
        days.withColumn("back", back).where(F.col("left") > 0).groupBy("medical_condition")
        .agg(F.sum("left").alias("stays"), F.sum("back").alias("readmitted"))
        .withColumn("readmission_rate", F.col("readmitted") / F.col("stays"))
    )


# What tells the rows of each dashboard visual apart.
VISUAL_KEYS = {
    "admissions_kpis": (), "admissions_by_year": ("admission_year",), "admissions_by_type_and_age": ("admission_type", "age_bracket"),
    "billing_by_condition": ("medical_condition",), "condition_rank": ("medical_condition",), "admissions_by_gender": ("gender",),
    "insurer_share": ("insurance_provider",),
}


def dashboard_figures(visuals: dict[str, DataFrame]) -> DataFrame:
    """The figures of all visuals in one long table: a row per row and measure
    of each, with up to two keys as text."""
    def figures(name: str) -> DataFrame:
        df, keys = visuals[name], VISUAL_KEYS[name]
        groups = [F.col(keys[i]).cast("string") if i < len(keys) else F.lit(None).cast("string") for i in range(2)]
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in keys])
        return df.select(F.lit(name).alias("visual"), groups[0].alias("group1"), groups[1].alias("group2"), F.inline(measures))

    return reduce(DataFrame.unionByName, map(figures, VISUAL_KEYS))
