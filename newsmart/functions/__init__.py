"""Scalar column functions: keys, tags, hosts, times and JSON."""

from newsmart.functions.columns import (
    MAX_TEXT_LENGTH,
    UNKNOWN_CATEGORY,
    WEEKDAY_NAMES,
    format_db_text,
    format_iso_seconds,
    format_iso_utc,
    complete_json,
    is_active_category,
    is_json_object,
    news_hash,
    normalize_tag,
    normalize_tags,
    parse_timestamp,
    portion_number,
    tag_key,
    tags_from_json,
    tags_to_json,
    text_length,
    url_host,
    utc_date,
    utc_hour,
    utc_month,
    weekday_name,
)

__all__ = [
    "MAX_TEXT_LENGTH",
    "UNKNOWN_CATEGORY",
    "WEEKDAY_NAMES",
    "format_db_text",
    "format_iso_seconds",
    "format_iso_utc",
    "complete_json",
    "is_active_category",
    "is_json_object",
    "news_hash",
    "normalize_tag",
    "normalize_tags",
    "parse_timestamp",
    "portion_number",
    "tag_key",
    "tags_from_json",
    "tags_to_json",
    "text_length",
    "url_host",
    "utc_date",
    "utc_hour",
    "utc_month",
    "weekday_name",
]
