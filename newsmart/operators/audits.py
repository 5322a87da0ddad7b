"""Data-quality audits of the raw layer, the base tables and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart.functions import UNKNOWN_CATEGORY, news_hash, normalize_tag, parse_timestamp, tags_from_json, url_host, utc_month
from newsmart.operators.categorize import categorize
from newsmart.operators.dictionary import mapping_active


def news_key_audit(news: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Base-table rows whose stored key is not the hash of their title and URL."""

    def bad(df: DataFrame, name: str) -> DataFrame:
        expected = news_hash("title", "url")
        return df.select(F.lit(name).alias("table_name"), "news_hash", expected.alias("expected_hash")).where(
            ~F.col("news_hash").eqNullSafe(F.col("expected_hash"))
        )

    return bad(news, "news").unionByName(bad(quarantine, "uncategorized_news"))


def title_changes(news: DataFrame) -> DataFrame:
    """URLs stored under more than one news row, with their number of distinct titles."""
    per_url = news.groupBy("url").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("title").alias("title_count"),
        F.min("published_datetime").alias("first_seen"),
    )
    return per_url.where(F.col("_rows") > 1).select("url", "title_count", "first_seen")


def refetch_duplicates(raw: DataFrame) -> DataFrame:
    """How often each source re-serves the same (title, URL) across portions."""
    with_source = raw.select(url_host("Url").alias("source_id"), "Title", "Url", "portion")
    per_item = with_source.groupBy("source_id", "Title", "Url").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("portion").alias("portions")
    )
    return per_item.groupBy("source_id").agg(
        F.sum("rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.max("portions").alias("max_portions"),
    )


def late_arrival_report(raw: DataFrame, portion_log: DataFrame) -> DataFrame:
    """Per source: raw items landing over a day after publication, or before it."""
    landed = portion_log.select(F.col("portion").cast("int").alias("portion"), "landed_at")
    dated = raw.select("portion", url_host("Url").alias("source_id"), parse_timestamp("PublishedDateTime").alias("ts")).where(
        F.col("ts").isNotNull()
    )
    lag_seconds = (F.unix_micros("landed_at") - F.unix_micros("ts")) / F.lit(1_000_000)
    joined = dated.join(landed, "portion").withColumn("lag", lag_seconds)
    return joined.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count_if(F.col("lag") > 24 * 3600).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        (F.max("lag") / F.lit(3600.0)).alias("max_lag_hours"),
    )


def pending_tag_frequency(quarantine: DataFrame, mapping: DataFrame, top: int = 50) -> DataFrame:
    """The unmapped tags carried by most quarantined rows (each row counts a tag once)."""
    tags = (
        quarantine.select("news_hash", tags_from_json("categories").alias("tags"))
        .where(F.col("tags").isNotNull())
        .select("news_hash", F.explode(F.array_distinct(F.transform("tags", normalize_tag))).alias("tag"))
        .where(F.col("tag").isNotNull())
    )
    active = mapping_active(mapping).select(F.col("raw_category").alias("tag")).distinct()
    counted = tags.join(active, "tag", "left_anti").groupBy("tag").agg(F.count(F.lit(1)).alias("items"))
    leaders = counted.orderBy(F.col("items").desc(), F.col("tag").asc()).limit(top)
    known = mapping.select(F.col("raw_category").alias("tag")).distinct().withColumn("in_dictionary", F.lit(True))
    ranked = leaders.join(known, "tag", "left").select(
        "tag", "items", F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")
    )
    # At most ``top`` rows remain, so numbering them in one window is cheap.
    order = Window.orderBy(F.col("items").desc(), F.col("tag").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "tag", "items", "in_dictionary")


def tag_match_coverage(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Share of each source's raw items that the dictionary can categorise."""
    categorized = categorize(raw.select("Url", "Categories"), mapping)
    return (
        categorized.groupBy(url_host("Url").alias("source_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("canonical_category") != UNKNOWN_CATEGORY).alias("matched_rows"),
        )
        .withColumn("match_share", F.col("matched_rows") / F.col("rows"))
    )


def quarantine_backlog(quarantine: DataFrame, mapping: DataFrame, news: DataFrame) -> DataFrame:
    """Quarantine size by publication month: unreadable, now matching, already loaded."""
    rows = quarantine.select("news_hash", "published_datetime", tags_from_json("categories").alias("tags"))
    categorized = categorize(rows, mapping, tags_col="tags")
    loaded = news.select("news_hash").distinct().withColumn("_loaded", F.lit(True))
    flagged = categorized.join(loaded, "news_hash", "left")
    now_matching = (
        F.col("tags").isNotNull()
        & F.col("published_datetime").isNotNull()
        & (F.col("canonical_category") != UNKNOWN_CATEGORY)
    )
    return flagged.groupBy(utc_month("published_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tags").isNull()).alias("unreadable"),
        F.count_if(now_matching).alias("now_matching"),
        F.count_if(F.col("_loaded").isNotNull()).alias("already_loaded"),
    )


_HOST_SQL = r"NULLIF(regexp_extract({col}, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '')"

# Reference SQL (DuckDB) over views named after the tables.
NEWS_KEY_AUDIT_SQL = """
SELECT 'news' AS table_name, news_hash, md5(title || '_' || url) AS expected_hash FROM news
WHERE news_hash IS DISTINCT FROM md5(title || '_' || url)
UNION ALL
SELECT 'uncategorized_news', news_hash, md5(title || '_' || url) FROM uncategorized_news
WHERE news_hash IS DISTINCT FROM md5(title || '_' || url)
"""

TITLE_CHANGES_SQL = """
SELECT url, count(DISTINCT title) AS title_count, min(published_datetime) AS first_seen
FROM news GROUP BY url HAVING count(*) > 1
"""

REFETCH_DUPLICATES_SQL = f"""
SELECT source_id, sum(n) AS raw_rows, count(*) AS distinct_items, max(p) AS max_portions FROM (
  SELECT {_HOST_SQL.format(col="Url")} AS source_id, "Title", "Url", count(*) AS n, count(DISTINCT portion) AS p
  FROM raw_news GROUP BY 1, 2, 3)
GROUP BY 1
"""

MAPPING_AUDIT_SQL = """
SELECT raw_category_hash, raw_category,
  CASE WHEN raw_category_hash <> md5(raw_category) THEN 'hash_mismatch'
       WHEN raw_category <> lower(raw_category) THEN 'not_lower_case'
       WHEN canonical_category = '_unknown_category_' THEN 'sentinel'
       WHEN NOT regexp_matches(canonical_category, '[^\\x00-\\x20]') THEN 'pending' END AS issue
FROM category_mapping
WHERE raw_category_hash <> md5(raw_category) OR raw_category <> lower(raw_category)
   OR canonical_category = '_unknown_category_' OR NOT regexp_matches(canonical_category, '[^\\x00-\\x20]')
"""

MAPPING_ACTIVE_SQL = """
SELECT raw_category, canonical_category FROM category_mapping
WHERE regexp_matches(canonical_category, '[^\\x00-\\x20]')
"""

QUARANTINE_RESOLVED_SQL = """
SELECT news_hash FROM uncategorized_news WHERE news_hash IN (SELECT news_hash FROM news)
"""

QUARANTINE_PURGE_SQL = """
SELECT * FROM uncategorized_news WHERE news_hash NOT IN (SELECT news_hash FROM news)
"""

NEWS_HASH_SQL = """
SELECT portion, "Title", "Url", md5("Title" || '_' || "Url") AS news_hash FROM raw_news
WHERE "Title" IS NOT NULL AND "Url" IS NOT NULL
"""

URL_HOST_SQL = f"""
SELECT DISTINCT url, {_HOST_SQL.format(col="url")} AS source_id FROM news
"""

VALIDATE_ROWS_SQL = """
SELECT portion, "Title", "Url", md5("Title" || '_' || "Url") AS news_hash, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN "Title" IS NULL THEN 'null_title' WHEN "Url" IS NULL THEN 'null_url'
                 WHEN length("Title") > 500 THEN 'title_too_long' WHEN length("Url") > 500 THEN 'url_too_long' END AS reason
  FROM raw_news)
"""

RAW_DISTINCT_SQL = """
SELECT DISTINCT portion, "Categories", "Title", "Url", "PublishedDateTime" FROM raw_news
"""

TAG_NORMALIZE_SQL = """
SELECT tag, lower(tag) AS normalized, md5(lower(tag)) AS tag_hash FROM (
  SELECT DISTINCT unnest("Categories") AS tag FROM raw_news) WHERE tag IS NOT NULL
"""

INCREMENTAL_LOAD_SQL = """
SELECT r.* FROM raw_news r
WHERE r.portion NOT IN (SELECT portion FROM portion_log WHERE loaded_at IS NOT NULL)
"""
