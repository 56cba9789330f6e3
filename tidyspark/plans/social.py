"""Social media: flatten landed API responses, clean the flat extracts and
compute engagement, insight and advertising metrics.

Flat extracts are all text. Cleaning fills missing text with ``""`` and strips
Unicode white space, coerces counts (non-numbers count 0), converts offset
timestamps to UTC wall-clock ``timestamp_ntz`` and keeps an inclusive time
window (a date bound means midnight). Every aggregate groups by a cleaned key
with partial aggregation; whole-table totals are one-row broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.dates import ntz_micros, parse_date, parse_timestamp_utc
from tidyspark.functions.numeric import coerce_numeric, parse_number, safe_ratio, weighted_sum
from tidyspark.functions.text import has_text, split_person_name, trim_text
from tidyspark.operators.dedupe import dedupe_by_key
from tidyspark.operators.metrics import exact_avg, exact_sum, pivot_sum, rounded_avg, rounded_sum, running_sum, share_of_total
from tidyspark.operators.nested import (
    CAMPAIGN_ITEM,
    INSIGHT_ITEM,
    NAMED_ITEM,
    POST_ITEM,
    attach_parent,
    flatten_campaigns,
    flatten_insights,
    flatten_named,
    flatten_posts,
    response_items,
)
from tidyspark.operators.rows import filter_date_range, filter_in

# Default reporting window: inclusive, a date bound meaning midnight.
DEFAULT_LO = "2024-01-01 00:00:00"
DEFAULT_HI = "2025-12-31 00:00:00"
# Campaign statuses that count as live; case matters.
LIVE_STATUSES = ("ACTIVE", "PAUSED", "COMPLETED")
POST_COUNTS = ("likes", "comments", "shares")
CAMPAIGN_NUMBERS = ("impressions", "clicks", "spend", "reach", "ctr", "cpc", "daily_budget", "lifetime_budget")
CAMPAIGN_COLUMNS = (
    "account_name", "account_id", "campaign_id", "campaign_name", "status", "objective", "daily_budget",
    "lifetime_budget", "start_time", "stop_time", "impressions", "clicks", "spend", "reach", "ctr", "cpc",
)


# ---------------------------------------------------------------- extracts

def extract_parents(responses: DataFrame) -> DataFrame:
    """Distinct ``(kind, id, name)`` of listed pages and ad accounts."""
    pages = flatten_named(response_items(responses, "pages", NAMED_ITEM, keep=())).withColumn("kind", F.lit("page"))
    accounts = flatten_named(response_items(responses, "ad_accounts", NAMED_ITEM, keep=())).withColumn(
        "kind", F.lit("ad_account")
    )
    return pages.unionByName(accounts).select("kind", "id", "name").distinct()


def _parents(responses: DataFrame, kind: str) -> DataFrame:
    return extract_parents(responses).filter(F.col("kind") == F.lit(kind)).select("id", "name")


def extract_own_posts(responses: DataFrame) -> DataFrame:
    """One flat row per own-post item occurrence."""
    return flatten_posts(response_items(responses, "own_posts", POST_ITEM, keep=()))


def extract_page_posts(responses: DataFrame) -> DataFrame:
    """Page posts with the page id of their response and the page's listed
    name; posts of unlisted pages drop."""
    items = response_items(responses, "page_posts", POST_ITEM).withColumnRenamed("parent_id", "page_id")
    posts = flatten_posts(items, keep=["page_id"])
    named = attach_parent(posts, _parents(responses, "page"), "page_id", "id", "name", "page_name")
    return named.select("page_name", "page_id", "post_id", "message", "created_time", *POST_COUNTS)


def extract_page_insights(responses: DataFrame) -> DataFrame:
    items = response_items(responses, "page_insights", INSIGHT_ITEM).withColumnRenamed("parent_id", "page_id")
    flat = flatten_insights(items, keep=["page_id"])
    named = attach_parent(flat, _parents(responses, "page"), "page_id", "id", "name", "page_name")
    return named.select("page_name", "page_id", "metric", "value", "end_time")


def extract_campaigns(responses: DataFrame) -> DataFrame:
    items = response_items(responses, "campaigns", CAMPAIGN_ITEM).withColumnRenamed("parent_id", "account_id")
    flat = flatten_campaigns(items, keep=["account_id"])
    named = attach_parent(flat, _parents(responses, "ad_account"), "account_id", "id", "name", "account_name")
    return named.select(*CAMPAIGN_COLUMNS)


def extract_friends(responses: DataFrame) -> DataFrame:
    return flatten_named(response_items(responses, "friends", NAMED_ITEM, keep=()), id_name="friend_id")


# ---------------------------------------------------------------- posts

def _clean_posts(posts: DataFrame, text_cols, lo, hi) -> DataFrame:
    cleaned = posts.withColumns({
        **{c: trim_text(c) for c in text_cols},
        **{c: coerce_numeric(c) for c in POST_COUNTS},
        "created_time": parse_timestamp_utc("created_time"),
    })
    kept = filter_date_range(cleaned, "created_time", lo, hi)
    return kept.withColumn("total_interactions", weighted_sum(POST_COUNTS, (1, 1, 1)))


def clean_page_posts(page_posts: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Cleaned page posts inside the window, page name kept."""
    return _clean_posts(page_posts, ("page_name", "page_id", "post_id", "message"), lo, hi)


def transform_page_posts(page_posts: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Post detail with ``total_interactions`` and ``engagement_rate``, the
    post's percentage of all interactions in the window (null when there are
    none)."""
    rated = share_of_total(clean_page_posts(page_posts, lo, hi), "total_interactions", "engagement_rate", 4)
    return rated.select("post_id", "created_time", *POST_COUNTS, "total_interactions", "engagement_rate")


def page_engagement_summary(page_posts: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    return summarize_page_engagement(clean_page_posts(page_posts, lo, hi))


def summarize_page_engagement(cleaned: DataFrame) -> DataFrame:
    """Per stripped page name: posts, summed counts and the mean interactions
    rounded half to even at 2."""
    return cleaned.groupBy("page_name").agg(
        F.count(F.lit(1)).alias("total_posts"),
        exact_sum("likes").alias("total_likes"),
        exact_sum("comments").alias("total_comments"),
        exact_sum("shares").alias("total_shares"),
        rounded_avg("total_interactions", 2).alias("avg_interactions"),
    )


def page_engagement_from_responses(responses: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Extract page posts from landed responses and summarize them per page
    with exactly the flat-table rules."""
    flat = extract_page_posts(responses).withColumns({c: F.col(c).cast("string") for c in POST_COUNTS})
    return page_engagement_summary(flat, lo, hi)


def transform_own_posts(own_posts: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Own-post detail: totals, ``engagement_score`` (likes + 2 comments + 3
    shares), ``has_text`` and the UTC day; the message itself is dropped."""
    flat = own_posts.withColumns({c: F.col(c).cast("string") for c in POST_COUNTS})
    cleaned = _clean_posts(flat, ("post_id", "message"), lo, hi)
    return cleaned.select(
        "post_id", "created_time", *POST_COUNTS, "total_interactions",
        weighted_sum(POST_COUNTS, (1, 2, 3)).alias("engagement_score"),
        has_text("message").alias("has_text"),
        F.to_date("created_time").alias("date"),
    )


def own_posts_daily_summary(detail: DataFrame) -> DataFrame:
    return detail.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_posts"),
        exact_sum("likes").alias("total_likes"),
        exact_sum("comments").alias("total_comments"),
        exact_sum("shares").alias("total_shares"),
        rounded_avg("engagement_score", 2).alias("avg_engagement_score"),
    )


# ---------------------------------------------------------------- insights

def clean_insights(page_insights: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    cleaned = page_insights.withColumns({
        **{c: trim_text(c) for c in ("page_name", "page_id", "metric")},
        "value": coerce_numeric(F.col("value").cast("string")),
        "end_time": parse_timestamp_utc("end_time"),
    })
    return filter_date_range(cleaned, "end_time", lo, hi).withColumn("date", F.to_date("end_time"))


def transform_insights(page_insights: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    return clean_insights(page_insights, lo, hi).select("metric", "value", "end_time", "date")


def insights_wide_pivot(page_insights: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, metrics=None) -> DataFrame:
    """One row per page and day, one summed column per metric (ascending
    names); pass ``metrics`` to skip discovering them."""
    return pivot_sum(clean_insights(page_insights, lo, hi), ["page_name", "date"], "metric", "value", metrics)


def insights_daily_totals(page_insights: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    return clean_insights(page_insights, lo, hi).groupBy("date", "metric").agg(
        exact_sum("value").alias("total_value")
    )


# ---------------------------------------------------------------- campaigns

def transform_campaigns(ad_campaigns: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Live campaigns started inside the window with click-through rate,
    cost per click, cost per mille and reach efficiency (4 places, 0 on a
    zero denominator)."""
    cleaned = ad_campaigns.withColumns({
        **{c: trim_text(c) for c in ("account_name", "campaign_name", "status", "objective")},
        **{c: coerce_numeric(c) for c in CAMPAIGN_NUMBERS},
        "start_time": parse_timestamp_utc("start_time"),
    })
    live = filter_date_range(filter_in(cleaned, "status", LIVE_STATUSES), "start_time", lo, hi)
    return live.select(
        *CAMPAIGN_COLUMNS,
        safe_ratio("clicks", "impressions", 100.0).alias("ctr_calculated"),
        safe_ratio("spend", "clicks").alias("cpc_calculated"),
        safe_ratio("spend", "impressions", 1000.0).alias("cpm"),
        safe_ratio("clicks", "reach").alias("conversion_efficiency"),
    )


def campaigns_by_objective(detail: DataFrame) -> DataFrame:
    return detail.groupBy("objective").agg(
        F.count("campaign_id").alias("total_campaigns"),
        rounded_sum("spend", 2).alias("total_spend"),
        exact_sum("impressions").alias("total_impressions"),
        exact_sum("clicks").alias("total_clicks"),
        exact_sum("reach").alias("total_reach"),
        rounded_avg("ctr_calculated", 2).alias("avg_ctr"),
        rounded_avg("cpc_calculated", 2).alias("avg_cpc"),
        rounded_avg("cpm", 2).alias("avg_cpm"),
    )


def campaigns_by_account(detail: DataFrame) -> DataFrame:
    return detail.groupBy("account_name").agg(
        F.count("campaign_id").alias("total_campaigns"),
        exact_sum("spend").alias("total_spend"),
        exact_sum("impressions").alias("total_impressions"),
        exact_sum("clicks").alias("total_clicks"),
        exact_avg("ctr_calculated").alias("avg_ctr"),
    )


# ---------------------------------------------------------------- friends

def transform_friends(friend_list: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per cleaned friend id (the first in table order by
    ``order_col`` when given) with first and last name tokens."""
    cleaned = friend_list.withColumns({c: trim_text(c) for c in ("friend_id", "name")})
    if order_col is None:
        cleaned = cleaned.withColumn("__ord", F.monotonically_increasing_id())
        order_col = "__ord"
    kept = dedupe_by_key(cleaned.select("friend_id", "name", order_col), ["friend_id"], order_col)
    first, last = split_person_name("name")
    return kept.select("friend_id", "name", first.alias("first_name"), last.alias("last_name"))


def friends_count(friend_list: DataFrame) -> DataFrame:
    """``Total Friends`` and the number of distinct cleaned friend ids."""
    return friend_list.agg(F.count_distinct(trim_text("friend_id")).alias("value")).select(
        F.lit("Total Friends").alias("metric"), "value"
    )


CAMPAIGN_FIGURES = ("spend", "clicks", "impressions")


def campaign_daily_spend(insights: DataFrame) -> DataFrame:
    """Spend, clicks and impressions per campaign and day. A record restates the
    whole day, so the one fetched last counts alone (ties: the greatest
    ``insight_id``). Records without a date are left out; see
    ``undated_insights``."""
    day = parse_date("date", ("yyyy-MM-dd",))
    last = F.max_by(F.struct(*CAMPAIGN_FIGURES), F.struct("fetched_at", "insight_id"))
    latest = insights.withColumn("date", day).where("date is not null").groupBy("campaign_id", "date").agg(last.alias("last"))
    return latest.select("campaign_id", "date", *[coerce_numeric(F.col("last")[c]).alias(c) for c in CAMPAIGN_FIGURES])


def undated_insights(insights: DataFrame) -> DataFrame:
    """One row: how many records the daily figures leave out for lack of a date."""
    return insights.where(parse_date("date", ("yyyy-MM-dd",)).isNull()).agg(F.count(F.lit(1)).alias("undated_records"))


def campaign_budget_pacing(daily: DataFrame, ad_campaigns: DataFrame) -> DataFrame:
    """Each campaign's spend per day and so far, against its budgets.

    ``daily`` is the result of :func:`campaign_daily_spend`. Budgets are stored
    in hundredths of the currency unit; text that is no number above 0 means
    that there is none. Paces are fractions of a budget, above 1 when it is
    overspent, and null without one. Campaigns that are not listed stay, with
    nulls for what only the list knows."""
    def budget(c: str) -> Column:
        amount = parse_number(c) / F.lit(100.0)
        return F.when(amount > 0, amount).alias(c)

    listed = ad_campaigns.select("campaign_id", trim_text("campaign_name").alias("campaign_name"), budget("daily_budget"), budget("lifetime_budget"))
    so_far = running_sum("spend", Window.partitionBy("campaign_id").orderBy("date"))  # a row per day
    paced = daily.withColumn("spend_to_date", so_far).join(listed.dropDuplicates(["campaign_id"]), "campaign_id", "left")
    return paced.select("campaign_id", "date", "campaign_name", "spend", "spend_to_date", "daily_budget", "lifetime_budget",
                        (F.col("spend") / F.col("daily_budget")).alias("daily_pace"), (F.col("spend_to_date") / F.col("lifetime_budget")).alias("lifetime_pace"))


def engagement_by_reach(posts: DataFrame, insights: DataFrame, reach_metric: str = "page_reach") -> DataFrame:
    """Interactions of each page's posts of a day against the people it reached.

    Takes cleaned posts and cleaned insights. Both are added up in one grouping
    over their union, so a day known to one side only stays, with zeros for the
    other. The percentage is 0 without reach."""
    zero = F.lit(0.0)
    posted = posts.select("page_id", F.to_date("created_time").alias("date"), F.lit(1).alias("post"),
                          F.col("total_interactions").alias("interactions"), zero.alias("reach"))
    reached = insights.where(F.col("metric") == reach_metric).select(
        "page_id", "date", F.lit(0).alias("post"), zero.alias("interactions"), F.col("value").alias("reach"))
    days = posted.unionByName(reached).groupBy("page_id", "date").agg(
        F.sum("post").alias("posts"), exact_sum("interactions").alias("interactions"), exact_sum("reach").alias("reach"))
    pct = F.when(F.col("reach") != 0, F.col("interactions") / F.col("reach") * 100).otherwise(0.0)
    return days.withColumn("engagement_pct", pct)


def post_performance(posts: DataFrame, days: int = 30) -> DataFrame:
    """Each cleaned post against the mean of its page's posts in the ``days``
    before it (posts of the same moment not included).

    A moment's posts are added up first. Their totals count from just after that
    moment and are taken off again ``days`` later, so a running sum gives what is
    in the span: no post is paired with its predecessors, and a page's window
    holds two rows per moment, however many posts share it."""
    at = ntz_micros("created_time").alias("at")
    span = F.lit(days * 86_400_000_000)
    moments = posts.groupBy("page_id", at).agg(F.count(F.lit(1)).alias("n"), exact_sum("total_interactions").alias("total"))
    enter = F.struct(F.col("at"), F.col("n"), F.col("total"), F.lit(True).alias("posted"))
    leave = F.struct((F.col("at") + span).alias("at"), (-F.col("n")).alias("n"), (-F.col("total")).alias("total"), F.lit(False).alias("posted"))
    before = Window.partitionBy("page_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    usual = moments.select("page_id", F.inline(F.array(enter, leave))).select(
        "page_id", "at", "posted", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("posts_before"), running_sum("total", before).alias("sum_before"))
    mean = F.when(F.col("posts_before") > 0, F.col("sum_before") / F.col("posts_before"))
    known = usual.where("posted").select("page_id", "at", "posts_before", mean.alias("usual_interactions"))
    return posts.withColumn("at", at).join(known, ["page_id", "at"]).select(
        "page_id", "post_id", "created_time", "total_interactions", "posts_before", "usual_interactions",
        F.when(F.col("usual_interactions") != 0, F.col("total_interactions") / F.col("usual_interactions")).alias("performance"))
