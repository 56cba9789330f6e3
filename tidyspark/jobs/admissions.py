"""Hospital admission jobs over ``admissions.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.plans import admissions as plan
from tidyspark.session import work_path
from tidyspark.sources.files import path_exists, stage_table
from tidyspark.sources.tables import read_landed, read_named, table_path


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "admissions")


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return plan.prepare_admissions(plan.clean_admissions(_raw(spark, folder)))


def clean_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean admissions through a persisted stage (the raw table is only
    read); the stage's helper column is dropped from the result."""
    return plan.clean_admissions(_raw(spark, folder), stage_path=work_path(spark, "admissions", "stage"))


def prepare_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned admissions with standardized categories, parsed dates and length of stay."""
    return _prepared(spark, folder)


def write_prepared_admissions(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the processed table for the dashboard and return it read back."""
    _prepared(spark, folder).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def admissions_null_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Missing names, ages, conditions and bills in the raw admissions."""
    return plan.null_inspection(_raw(spark, folder))


def admissions_discharge_before_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared admissions discharged before they were admitted."""
    return plan.discharge_before_admission(_prepared(spark, folder))


def admissions_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw admissions with an impossible age or a negative bill."""
    return plan.out_of_range(_raw(spark, folder))


def admission_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Name, dates and length of stay of every prepared admission."""
    return plan.length_of_stay(_prepared(spark, folder))


def admissions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per calendar year of admission."""
    return plan.by_year(_prepared(spark, folder))


def billing_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Average bill and patient count per condition, highest average first."""
    return plan.billing_by_condition(_prepared(spark, folder))


def abnormal_rate_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Share of abnormal test results per condition, highest first."""
    return plan.abnormal_rate_by_condition(_prepared(spark, folder))


def age_bracket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per age bracket."""
    return plan.age_bracket_counts(_prepared(spark, folder))


def insurer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per insurer and each insurer's share of all patients."""
    return plan.insurer_share(_prepared(spark, folder))


def admission_type_share_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Admission type counts and percentages within each condition."""
    return plan.admission_type_share_by_condition(_prepared(spark, folder))


def test_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Abnormal, normal and inconclusive results as fractions of all admissions."""
    return plan.test_outcome_rates(_prepared(spark, folder))


def admissions_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: admissions, average bill, average stay, abnormal rate."""
    return plan.kpis(_prepared(spark, folder))


def admissions_by_type_and_age(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions by admission type and age bracket."""
    return plan.by_type_and_age(_prepared(spark, folder))


def admissions_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions by standardized gender."""
    return plan.by_gender(_prepared(spark, folder))


def condition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions ranked by patient count; ties share a rank."""
    return plan.condition_rank(_prepared(spark, folder))


def sliced_admission_measures(spark: SparkSession, folder: str, conditions=None, admission_types=None,
                              insurers=None) -> DataFrame:
    """Dashboard measures over the rows matching the given slicer lists."""
    return plan.sliced_measures(_prepared(spark, folder), conditions, admission_types, insurers)


def approx_billing_quantiles_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile bill per condition from a quantile sketch."""
    return plan.approx_billing_quantiles(_prepared(spark, folder))


def admissions_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, average bill and stay, and abnormal rate per hospital."""
    return plan.by_hospital(_prepared(spark, folder))


DASHBOARD = {
    "admissions_by_year": plan.by_year,
    "billing_by_condition": plan.billing_by_condition,
    "abnormal_rate_by_condition": plan.abnormal_rate_by_condition,
    "age_bracket_counts": plan.age_bracket_counts,
    "insurer_share": plan.insurer_share,
    "admission_type_share_by_condition": plan.admission_type_share_by_condition,
    "test_outcome_rates": plan.test_outcome_rates,
    "admissions_kpis": plan.kpis,
    "admissions_by_type_and_age": plan.by_type_and_age,
    "admissions_by_gender": plan.by_gender,
    "condition_rank": plan.condition_rank,
    "admissions_by_hospital": plan.by_hospital,
    "approx_billing_quantiles_by_condition": plan.approx_billing_quantiles,
}


def run_dashboard(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """The dashboard job, from the admissions table or a landed CSV export.

    Cleans and prepares the admissions once, writes the prepared table, then
    computes every measure from that written table (one deduplication shuffle for
    all of them) and writes each as Parquet, together with three reviews: missing
    values, discharges before admission and values out of range. ``figures`` holds
    the numbers of the dashboard's visuals in one long table."""
    root = out_dir.rstrip("/")
    if path_exists(spark, table_path(folder, "admissions")):
        raw = _raw(spark, folder)
    elif (landed := read_landed(spark, folder, "admissions")) is not None:
        raw = stage_table(plan.typed_export(landed), f"{root}/landed")  # one task reads a CSV file; read it once
    else:
        raise FileNotFoundError(f"no admissions export in {folder}")
    prepared = stage_table(plan.prepare_admissions(plan.clean_admissions(raw)), f"{root}/prepared")
    measures = {name: measure(prepared) for name, measure in DASHBOARD.items()}
    reviews = {"null_inspection": plan.null_inspection(raw), "out_of_range": plan.out_of_range(raw),
               "discharge_before_admission": plan.discharge_before_admission(prepared)}
    out = {name: stage_table(df, f"{root}/{name}") for name, df in {**measures, **reviews}.items()}
    return {"prepared": prepared, **out, "figures": plan.dashboard_figures(out)}


def hospital_daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Patients in each hospital on each day."""
    return plan.daily_census(_prepared(spark, folder))


def hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """How many patients of each condition are back in a hospital within 30 days."""
    return plan.readmissions(_prepared(spark, folder))
