"""Column expressions (``Column -> Column``) used by the table operators."""

from tidyspark.functions.collation import canonicalize_prefix, comparison_key, fold, override_by_key
from tidyspark.functions.dates import (
    date_parts,
    days_between,
    parse_date,
    parse_date_dayfirst,
    parse_date_strict,
    parse_timestamp_utc,
)
from tidyspark.functions.numeric import (
    bucketize,
    coerce_numeric,
    parse_accounting,
    parse_currency,
    rnd,
    safe_ratio,
    share_pct,
    truncate_to_int,
    weighted_sum,
)
from tidyspark.functions.text import (
    blank_to_null,
    capitalize_first,
    has_text,
    initcap_trim,
    normalize_postal_code,
    normalize_text,
    split_hierarchy,
    split_person_name,
    strip,
    title,
    trim_spaces,
    trim_text,
    upper_case,
)

__all__ = [
    "blank_to_null", "bucketize", "canonicalize_prefix", "capitalize_first", "coerce_numeric", "fold",
    "comparison_key", "date_parts", "days_between", "has_text", "initcap_trim",
    "normalize_postal_code", "normalize_text", "override_by_key", "parse_accounting", "parse_currency",
    "parse_date", "parse_date_dayfirst", "parse_date_strict", "parse_timestamp_utc", "rnd", "safe_ratio",
    "share_pct", "split_hierarchy", "split_person_name", "strip", "title", "trim_spaces", "trim_text",
    "truncate_to_int", "upper_case", "weighted_sum",
]
