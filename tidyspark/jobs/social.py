"""Social media jobs over the flat extracts (``page_posts``,
``page_insights``, ``ad_campaigns``, ``friend_list``) and the landed API
responses (``api_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.plans import social as plan
from tidyspark.operators.quality import row_counts, step_audit
from tidyspark.sources.files import path_exists, read_csv_as_text, write_csv
from tidyspark.sources.tables import FILE_ORDER, read_named, read_landed, read_named_ordered, table_path


# What each extract's step in the audit is called.
AUDITED = {
    "my_posts": "my_posts date filter", "page_posts": "page_posts date filter", "page_insights": "page_insights date filter",
    "ad_campaigns": "ad_campaigns status and date filter", "friends_list": "friends duplicates",
}


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "api_pages")


def extract_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and ad accounts listed in the landed responses."""
    return plan.extract_parents(_responses(spark, folder))


def extract_own_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The account's own posts flattened from landed responses."""
    return plan.extract_own_posts(_responses(spark, folder))


def extract_page_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Page posts flattened from landed responses, with their page."""
    return plan.extract_page_posts(_responses(spark, folder))


def extract_page_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page metrics flattened from landed responses, with their page."""
    return plan.extract_page_insights(_responses(spark, folder))


def extract_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Ad campaigns flattened from landed responses, with their account."""
    return plan.extract_campaigns(_responses(spark, folder))


def extract_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Friends flattened from landed responses."""
    return plan.extract_friends(_responses(spark, folder))


def page_engagement_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per-page engagement computed straight from landed responses."""
    return plan.page_engagement_from_responses(_responses(spark, folder))


PAGE_POST_DETAIL = ("post_id string, created_time timestamp_ntz, likes double, comments double, shares double, "
                    "total_interactions double, engagement_rate double")


def transform_page_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Page post detail; a missing page posts table skips the job, giving
    an empty result."""
    path = table_path(folder, "page_posts")
    if not path_exists(spark, path):
        return spark.createDataFrame([], PAGE_POST_DETAIL)
    return plan.transform_page_posts(spark.read.parquet(path))


def page_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-page engagement of the flat page posts inside the window."""
    return plan.page_engagement_summary(read_named(spark, folder, "page_posts"))


def transform_own_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Own post detail inside the window with totals, score and text flag."""
    return plan.transform_own_posts(plan.extract_own_posts(_responses(spark, folder)))


def own_posts_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary of the own posts inside the window."""
    return plan.own_posts_daily_summary(plan.transform_own_posts(plan.extract_own_posts(_responses(spark, folder))))


def transform_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page metrics inside the window, long form."""
    return plan.transform_insights(read_named(spark, folder, "page_insights"))


def insights_wide_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page metrics pivoted wide per page and day."""
    return plan.insights_wide_pivot(read_named(spark, folder, "page_insights"))


def insights_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals of each page metric across pages."""
    return plan.insights_daily_totals(read_named(spark, folder, "page_insights"))


def transform_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Live campaigns started inside the window, with derived rates."""
    return plan.transform_campaigns(read_named(spark, folder, "ad_campaigns"))


def campaigns_by_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign totals and average rates per objective."""
    return plan.campaigns_by_objective(plan.transform_campaigns(read_named(spark, folder, "ad_campaigns")))


def campaigns_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign totals and average click-through per ad account."""
    return plan.campaigns_by_account(plan.transform_campaigns(read_named(spark, folder, "ad_campaigns")))


def transform_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Friends, one per cleaned id (first in stored order), with name tokens."""
    return plan.transform_friends(read_named_ordered(spark, folder, "friend_list"), FILE_ORDER)


def friends_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct cleaned friend ids as a metric row."""
    return plan.friends_count(read_named(spark, folder, "friend_list"))


def run_extract(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """The extract job: flatten every endpoint of the landed responses and
    write each flat extract as headed CSV, together with the page post
    detail and page summary computed straight from them."""
    responses = _responses(spark, folder)
    outputs = {
        "parents": plan.extract_parents(responses),
        "my_posts": plan.extract_own_posts(responses),
        "page_posts": plan.extract_page_posts(responses),
        "page_insights": plan.extract_page_insights(responses),
        "campaigns": plan.extract_campaigns(responses),
        "friends": plan.extract_friends(responses),
    }
    flat = outputs["page_posts"].withColumns({c: F.col(c).cast("string") for c in plan.POST_COUNTS})
    outputs["page_posts_detail"] = plan.transform_page_posts(flat)
    outputs["page_posts_summary"] = plan.page_engagement_summary(flat)
    for name, df in outputs.items():
        write_csv(df, f"{out_dir.rstrip('/')}/{name}")
    return outputs


def _own_posts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The extract of own posts, or what landed responses give if there is none."""
    posts = read_landed(spark, folder, "my_posts")
    if posts is None and path_exists(spark, table_path(folder, "api_pages")):
        return plan.extract_own_posts(_responses(spark, folder))
    return posts


def _friends(spark: SparkSession, folder: str) -> DataFrame | None:
    friends = read_landed(spark, folder, "friends_list", ordered=True)
    return read_landed(spark, folder, "friend_list", ordered=True) if friends is None else friends


def run_transform(spark: SparkSession, folder: str, out_dir: str, lo=plan.DEFAULT_LO, hi=plan.DEFAULT_HI
                  ) -> dict[str, DataFrame]:
    """The transform job over the flat extracts (Parquet or headed CSV): every
    detail and summary table written as headed CSV; an empty extract still gives
    headers. Besides these tables returns

    - ``report``: per output its source and the rows read and written,
    - ``audit``: the rows each filter removed,
    - ``missing``: the extracts that did not land; their outputs are skipped."""
    out_dir = out_dir.rstrip("/")
    extracts = {
        "my_posts": _own_posts(spark, folder),
        "page_posts": read_landed(spark, folder, "page_posts"),
        "page_insights": read_landed(spark, folder, "page_insights"),
        "ad_campaigns": read_landed(spark, folder, "ad_campaigns"),
        "friends_list": _friends(spark, folder),
    }
    landed = {name: df for name, df in extracts.items() if df is not None}
    outputs: dict[str, dict[str, DataFrame]] = {}
    audits = []
    for source, df in landed.items():
        if source == "my_posts":
            kept = plan.transform_own_posts(df, lo, hi)
            outputs[source] = {"my_posts_transformed": kept, "my_posts_daily_summary": plan.own_posts_daily_summary(kept)}
        elif source == "page_posts":
            kept = plan.clean_page_posts(df, lo, hi)
            outputs[source] = {"page_posts_transformed": plan.transform_page_posts(df, lo, hi), "page_posts_summary": plan.page_engagement_summary(df, lo, hi)}
        elif source == "page_insights":
            kept = plan.transform_insights(df, lo, hi)
            outputs[source] = {"page_insights_transformed": kept, "page_insights_pivot": plan.insights_wide_pivot(df, lo, hi),
                               "page_insights_daily_totals": plan.insights_daily_totals(df, lo, hi)}
        elif source == "ad_campaigns":
            kept = plan.transform_campaigns(df, lo, hi)
            outputs[source] = {"ad_campaigns_transformed": kept, "ad_campaigns_by_objective": plan.campaigns_by_objective(kept),
                               "ad_campaigns_by_account": plan.campaigns_by_account(kept)}
        else:
            kept = plan.transform_friends(df, FILE_ORDER)
            outputs[source] = {"friends_transformed": kept, "friends_summary": plan.friends_count(df)}
        audits.append(step_audit(df, kept, AUDITED[source]))

    tables = {name: df for made in outputs.values() for name, df in made.items()}
    written = {name: read_csv_as_text(spark, write_csv(df, f"{out_dir}/{name}"), null_tokens=()) for name, df in tables.items()}
    rows = row_counts({**landed, **written})
    report = [(name, source, rows[source], rows[name]) for source, made in outputs.items() for name in made]
    out = dict(tables)
    out["report"] = spark.createDataFrame(report, "output string, source string, rows_read bigint, rows_written bigint")
    out["missing"] = spark.createDataFrame([(name,) for name in extracts if name not in landed], "source string")
    if audits:
        out["audit"] = _union_all(audits)
    return out


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def campaign_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend, clicks and impressions per campaign, as last reported."""
    return plan.campaign_daily_spend(read_named(spark, folder, "campaign_insights"))


def undated_campaign_insights(spark: SparkSession, folder: str) -> DataFrame:
    """How many campaign records lack a date and are missing from the daily figures."""
    return plan.undated_insights(read_named(spark, folder, "campaign_insights"))


def campaign_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and running spend of each campaign against its budgets."""
    return plan.campaign_budget_pacing(campaign_daily_spend(spark, folder), read_named(spark, folder, "ad_campaigns"))


def page_engagement_by_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Daily interactions of each page against the people it reached."""
    return plan.engagement_by_reach(plan.clean_page_posts(read_named(spark, folder, "page_posts")),
                                    plan.clean_insights(read_named(spark, folder, "page_insights")))


def page_post_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Each page post against the page's usual interactions of the 30 days before."""
    return plan.post_performance(plan.clean_page_posts(read_named(spark, folder, "page_posts")))
