"""The tag dictionary (``category_mapping``): seeding, lookups, audits, merges.

Many raw tags map to one canonical category. A category that is empty or made
only of characters up to U+0020 marks a tag as "pending": it is known but not
yet mapped by a person. Keys are the MD5 hex of the tag's UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmart.functions import UNKNOWN_CATEGORY, is_active_category, normalize_tag, tag_key

PENDING = ""


def mapping_seed(pairs: DataFrame, tag_col: str = "raw_category", category_col: str = "canonical_category") -> DataFrame:
    """Build a dictionary from (tag, category) pairs, keyed by the lower-cased tag.

    One row per key. When several pairs give one key, an active category beats
    a pending one, then the smallest category (by code points) wins.
    """
    lowered = pairs.select(
        normalize_tag(F.col(tag_col)).alias("raw_category"),
        F.col(category_col).alias("canonical_category"),
    ).where(F.col("raw_category").isNotNull() & F.col("canonical_category").isNotNull())
    best = F.min(
        F.struct(
            (~is_active_category("canonical_category")).alias("pending"),
            F.col("canonical_category"),
            F.col("raw_category"),
        )
    )
    return (
        lowered.withColumn("raw_category_hash", tag_key("raw_category"))
        .groupBy("raw_category_hash")
        .agg(best.alias("b"))
        .select("raw_category_hash", "b.raw_category", "b.canonical_category")
    )


def mapping_active(mapping: DataFrame) -> DataFrame:
    """Dictionary rows whose category is not pending, values untrimmed."""
    return mapping.where(is_active_category("canonical_category")).select("raw_category", "canonical_category")


def lookup_pairs(mapping: DataFrame) -> DataFrame:
    """One (raw_category, canonical_category) per active tag, for lookups.

    A tag listed twice keeps its smallest category, so lookups are deterministic.
    """
    return mapping_active(mapping).groupBy("raw_category").agg(F.min("canonical_category").alias("canonical_category"))


def mapping_audit(mapping: DataFrame) -> DataFrame:
    """Dictionary rows that cannot take effect as written, with the first issue found."""
    issue = (
        F.when(F.col("raw_category_hash") != tag_key("raw_category"), "hash_mismatch")
        .when(F.col("raw_category") != normalize_tag("raw_category"), "not_lower_case")
        .when(F.col("canonical_category") == UNKNOWN_CATEGORY, "sentinel")
        .when(~is_active_category("canonical_category"), "pending")
    )
    return mapping.select("raw_category_hash", "raw_category", issue.alias("issue")).where(F.col("issue").isNotNull())


def tag_normalize(raw_items: DataFrame, tags_col: str = "Categories") -> DataFrame:
    """Every distinct non-null tag with its lower-cased form and dictionary key."""
    tags = raw_items.select(F.explode(tags_col).alias("tag")).where(F.col("tag").isNotNull()).distinct()
    return tags.select("tag", normalize_tag("tag").alias("normalized"), tag_key(normalize_tag("tag")).alias("tag_hash"))


def unknown_tags(unmatched_items: DataFrame, mapping: DataFrame, tags_col: str = "Categories") -> DataFrame:
    """Pending dictionary rows for the lower-cased tags of unmatched items.

    Tags already present as a ``raw_category`` (pending or not, exact text) are
    left out.
    """
    tags = (
        unmatched_items.select(F.explode(tags_col).alias("tag"))
        .where(F.col("tag").isNotNull())
        .select(normalize_tag("tag").alias("raw_category"))
        .distinct()
    )
    known = mapping.select("raw_category")
    return tags.join(known, "raw_category", "left_anti").select(
        tag_key("raw_category").alias("raw_category_hash"),
        "raw_category",
        F.lit(PENDING).alias("canonical_category"),
    )


def new_keys_only(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows whose key is not yet in the dictionary, so keys stay unique on append."""
    return rows.join(mapping.select("raw_category_hash"), "raw_category_hash", "left_anti")


def fill_pending(mapping: DataFrame, assignments: DataFrame, tag_col: str = "tag", category_col: str = "category") -> DataFrame:
    """Merge person-made (tag, category) assignments into the dictionary.

    Keys are the MD5 of the tag as written. A pending row takes its assigned
    category, an unknown key is inserted, and an active row never changes.
    Several assignments for one key keep the smallest category.
    """
    incoming = (
        assignments.select(F.col(tag_col).alias("tag"), F.col(category_col).alias("category"))
        .where(F.col("tag").isNotNull() & F.col("category").isNotNull())
        .withColumn("raw_category_hash", tag_key("tag"))
        .groupBy("raw_category_hash")
        .agg(F.min(F.struct("category", "tag")).alias("a"))
    )
    merged = mapping.join(incoming, "raw_category_hash", "full")
    keep_existing = F.col("raw_category").isNotNull() & (is_active_category("canonical_category") | F.col("a").isNull())
    return merged.select(
        "raw_category_hash",
        F.coalesce(F.col("raw_category"), F.col("a.tag")).alias("raw_category"),
        F.when(keep_existing, F.col("canonical_category")).otherwise(F.col("a.category")).alias("canonical_category"),
    )


def tag_first_seen(raw_items: DataFrame, mapping: DataFrame, tags_col: str = "Categories") -> DataFrame:
    """Per portion: lower-cased tags seen for the first time, and how many the dictionary lacks.

    A tag's first portion is the smallest portion whose items carry it. The
    counts show how fast the tag vocabulary grows and how much of that growth
    still needs a person to map it.
    """
    first = (
        raw_items.select("portion", F.explode(tags_col).alias("tag"))
        .where(F.col("tag").isNotNull())
        .select("portion", normalize_tag("tag").alias("tag"))
        .groupBy("tag")
        .agg(F.min("portion").alias("portion"))
    )
    known = mapping.select(F.col("raw_category").alias("tag")).distinct().withColumn("_known", F.lit(True))
    flagged = first.join(known, "tag", "left")
    return flagged.groupBy("portion").agg(
        F.count(F.lit(1)).alias("new_tags"),
        F.count_if(F.col("_known").isNull()).alias("new_tags_not_in_dictionary"),
    )


# Reference SQL (DuckDB) over views raw_news and category_mapping.
TAG_FIRST_SEEN_SQL = """
WITH first AS (
  SELECT lower(tag) AS tag, min(portion) AS portion
  FROM (SELECT portion, unnest("Categories") AS tag FROM raw_news) WHERE tag IS NOT NULL GROUP BY 1)
SELECT portion, count(*) AS new_tags,
       count(*) FILTER (WHERE tag NOT IN (SELECT raw_category FROM category_mapping)) AS new_tags_not_in_dictionary
FROM first GROUP BY 1
"""
