"""Flattening landed API responses (JSON envelopes) into flat tables.

Each landed row holds one response page: ``{"data": [...], "paging": ...}``
or ``{"error": {...}}``. Bodies are parsed with a declared schema
(``from_json``), error pages and empty arrays contribute nothing, and items
become rows through ``explode``. Absent and null fields take the same
defaults, because ``from_json`` cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _count(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, _L)])


POST_ITEM = T.StructType([
    T.StructField("id", _S),
    T.StructField("message", _S),
    T.StructField("story", _S),
    T.StructField("created_time", _S),
    T.StructField("likes", T.StructType([T.StructField("summary", _count("total_count"))])),
    T.StructField("comments", T.StructType([T.StructField("summary", _count("total_count"))])),
    T.StructField("shares", _count("count")),
])

INSIGHT_ITEM = T.StructType([
    T.StructField("name", _S),
    T.StructField("period", _S),
    T.StructField("id", _S),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("value", T.DoubleType()),
        T.StructField("end_time", _S),
    ]))),
])

CAMPAIGN_METRICS = ("impressions", "clicks", "spend", "reach", "ctr", "cpc")
CAMPAIGN_FIELDS = ("status", "objective", "daily_budget", "lifetime_budget", "start_time", "stop_time")

CAMPAIGN_ITEM = T.StructType(
    [T.StructField("id", _S), T.StructField("name", _S)]
    + [T.StructField(f, _S) for f in CAMPAIGN_FIELDS]
    + [T.StructField("insights", T.StructType([
        T.StructField("data", T.ArrayType(T.StructType([T.StructField(m, _S) for m in CAMPAIGN_METRICS]))),
    ]))]
)

NAMED_ITEM = T.StructType([T.StructField("id", _S), T.StructField("name", _S)])


def envelope_schema(item: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("data", T.ArrayType(item)),
        T.StructField("paging", T.StructType([T.StructField("next", _S)])),
        T.StructField("error", T.StructType([T.StructField("message", _S), T.StructField("code", _L)])),
    ])


def response_items(responses: DataFrame, endpoint: str, item: T.StructType, keep=("parent_id",)) -> DataFrame:
    """One row per data item of the non-error responses of ``endpoint``.

    The endpoint filter is pushed into the scan and runs before JSON parsing,
    so only matching bodies are parsed, once each. Columns: ``keep`` columns
    of the response, then ``item``.
    """
    parsed = responses.filter(F.col("endpoint") == F.lit(endpoint)).select(
        *keep, F.from_json("body", envelope_schema(item)).alias("__env")
    )
    # Exploding a null array gives no rows, so error pages drop out without a
    # separate filter that would parse the body a second time.
    data = F.when(F.col("__env.error").isNull(), F.col("__env.data"))
    return parsed.select(*keep, F.explode(data).alias("item"))


def read_json_pages(spark, path: str, item: T.StructType, parent: str | None = None) -> DataFrame:
    """Items of landed response files (one JSON envelope per line) read with
    a declared schema; error pages and empty pages add nothing. With
    ``parent``, the responses are laid out in partition folders
    ``<parent>=<id>`` and the id is kept as ``parent_id``."""
    schema = envelope_schema(item)
    if parent:
        schema = schema.add(parent, _S)
    env = spark.read.schema(schema).json(path)
    keep = [F.col(parent).alias("parent_id")] if parent else []
    data = F.when(F.col("error").isNull(), F.col("data"))
    return env.select(*keep, F.explode(data).alias("item"))


def _text(path: str):
    return F.coalesce(F.col(path), F.lit(""))


def flatten_posts(items: DataFrame, keep=()) -> DataFrame:
    """One row per post: text is the message, else the story, else ``""``;
    nested like, comment and share counts default to 0."""
    return items.select(
        *keep,
        _text("item.id").alias("post_id"),
        F.coalesce(F.col("item.message"), F.col("item.story"), F.lit("")).alias("message"),
        _text("item.created_time").alias("created_time"),
        F.coalesce(F.col("item.likes.summary.total_count"), F.lit(0)).alias("likes"),
        F.coalesce(F.col("item.comments.summary.total_count"), F.lit(0)).alias("comments"),
        F.coalesce(F.col("item.shares.count"), F.lit(0)).alias("shares"),
    )


def flatten_insights(items: DataFrame, keep=()) -> DataFrame:
    """One row per element of each metric's ``values``; empty arrays give no
    rows; ``value`` defaults to 0 and ``end_time`` to ``""``."""
    exploded = items.select(*keep, _text("item.name").alias("metric"), F.explode("item.values").alias("v"))
    return exploded.select(
        *keep,
        "metric",
        F.coalesce(F.col("v.value"), F.lit(0.0)).alias("value"),
        _text("v.end_time").alias("end_time"),
    )


def flatten_campaigns(items: DataFrame, keep=()) -> DataFrame:
    """One row per campaign with the metrics of its first insights record;
    metrics default to ``"0"`` and attributes to ``""``."""
    first = F.try_element_at(F.col("item.insights.data"), F.lit(1))
    metrics = []
    for m in CAMPAIGN_METRICS:
        v = first.getField(m)
        metrics.append(F.when(v.isNull() | (v == F.lit("")), F.lit("0")).otherwise(v).alias(m))
    return items.select(
        *keep,
        _text("item.id").alias("campaign_id"),
        _text("item.name").alias("campaign_name"),
        *[_text(f"item.{f}").alias(f) for f in CAMPAIGN_FIELDS],
        *metrics,
    )


def flatten_named(items: DataFrame, id_name: str = "id", keep=()) -> DataFrame:
    """``id`` and ``name`` of page, account or friend items, ``""`` if absent."""
    return items.select(*keep, _text("item.id").alias(id_name), _text("item.name").alias("name"))


def attach_parent(children: DataFrame, parents: DataFrame, child_key: str, parent_key: str, parent_name: str,
                  name_as: str) -> DataFrame:
    """Inner equi-join of children to their parent listing, adding the
    parent's name. Children of unlisted parents drop; a parent listed under
    several names gives one row per name."""
    p = parents.select(F.col(parent_key).alias("__pk"), F.col(parent_name).alias(name_as))
    return children.join(p, children[child_key] == p["__pk"], "inner").drop("__pk")
