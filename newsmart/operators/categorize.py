"""Categorisation, validation, routing and keyed inserts of raw items.

An item's category comes from its first tag (in list order) whose lower-cased
form is an active dictionary tag. Items with no such tag, or whose first match
is the sentinel category, are "unmatched" and go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmart.functions import (
    MAX_TEXT_LENGTH,
    UNKNOWN_CATEGORY,
    news_hash,
    normalize_tag,
    parse_timestamp,
    tags_from_json,
    tags_to_json,
    text_length,
)
from newsmart.operators.dictionary import lookup_pairs
from newsmart.sources import fs


def categorize(items: DataFrame, mapping: DataFrame, tags_col: str = "Categories", out_col: str = "canonical_category") -> DataFrame:
    """Add the category of each item's first tag found in the active dictionary.

    The lookup is exact after lower-casing the item's tag (no trimming);
    dictionary tags are not lower-cased, so a tag with a capital never matches.

    The category depends only on the tag list, so lists are de-duplicated
    (partially, on every task), resolved by a hash join with the dictionary,
    and joined back to the items on the list itself. The resolved lists are
    written first, so Spark knows their size: it broadcasts them if they are
    small, and the items are not shuffled; otherwise adaptive execution splits
    a list that many items carry.
    """
    lists = items.select(F.col(tags_col).alias("_tags")).where(F.size(tags_col) > 0).distinct()
    exploded = lists.select("_tags", F.posexplode("_tags").alias("_pos", "_tag")).where(F.col("_tag").isNotNull())
    matched = exploded.join(lookup_pairs(mapping), normalize_tag("_tag") == F.col("raw_category"))
    resolved = fs.written(matched.groupBy("_tags").agg(F.min_by("canonical_category", "_pos").alias("_first")), "resolved-tags")
    return (
        items.join(resolved, items[tags_col] == resolved["_tags"], "left")
        .withColumn(out_col, F.coalesce(F.col("_first"), F.lit(UNKNOWN_CATEGORY)))
        .drop("_tags", "_first")
    )


def rejection_reason(title: Column | str = "Title", url: Column | str = "Url") -> Column:
    """First broken base-table constraint of an item, or null when it passes."""
    t = F.col(title) if isinstance(title, str) else title
    u = F.col(url) if isinstance(url, str) else url
    return (
        F.when(t.isNull(), "null_title")
        .when(u.isNull(), "null_url")
        .when(text_length(t) > MAX_TEXT_LENGTH, "title_too_long")
        .when(text_length(u) > MAX_TEXT_LENGTH, "url_too_long")
    )


def validate_rows(raw_items: DataFrame) -> DataFrame:
    """Each raw row with its key, whether it is accepted, and why not."""
    reason = rejection_reason()
    return raw_items.select(
        "portion",
        "Title",
        "Url",
        news_hash("Title", "Url").alias("news_hash"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def stage_items(raw_items: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw items with everything the load needs, one row per input row.

    Adds ``news_hash``, ``published_datetime``, ``reason`` (null when
    accepted), ``tags_json`` and ``canonical_category``.
    """
    typed = raw_items.select(
        "portion",
        "Categories",
        "Title",
        "Url",
        "PublishedDateTime",
        news_hash("Title", "Url").alias("news_hash"),
        parse_timestamp("PublishedDateTime").alias("published_datetime"),
        rejection_reason().alias("reason"),
        tags_to_json("Categories").alias("tags_json"),
    )
    return categorize(typed, mapping)


def route_news(staged: DataFrame) -> DataFrame:
    """Accepted rows with their route: ``news`` when matched, else ``quarantine``."""
    route = F.when(F.col("canonical_category") != UNKNOWN_CATEGORY, "news").otherwise("quarantine")
    return staged.where(F.col("reason").isNull()).select("portion", "news_hash", "canonical_category", route.alias("route"))


def first_per_key(rows: DataFrame, payload: list[str], key: str = "news_hash") -> DataFrame:
    """One row per key: the first in the order portion, time (nulls last), tag JSON, title.

    Written as a ``min`` over a struct, so each task pre-aggregates its own
    rows before the shuffle and a key repeated millions of times costs no more
    than one row per task.
    """
    order = [
        F.col("portion").alias("_o1"),
        F.col("published_datetime").isNull().alias("_o2"),
        F.col("published_datetime").alias("_o3"),
        F.col("tags_json").alias("_o4"),
        F.col("title").alias("_o5"),
    ]
    rest = [F.col(c).alias(f"_p_{c}") for c in payload]
    first = rows.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_f"))
    return first.select(key, *[F.col(f"_f._p_{c}").alias(c) for c in payload])


def _candidates(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull()).select(
        "news_hash",
        "portion",
        F.col("Title").alias("title"),
        F.col("Url").alias("url"),
        "published_datetime",
        "tags_json",
        "canonical_category",
    )


def news_candidates(staged: DataFrame) -> DataFrame:
    """Accepted, matched items as one first-wins row per key, in ``news`` shape."""
    matched = _candidates(staged).where(F.col("canonical_category") != UNKNOWN_CATEGORY)
    return first_per_key(matched, ["title", "url", "published_datetime", "canonical_category"])


def quarantine_candidates(staged: DataFrame) -> DataFrame:
    """Accepted, unmatched items as one first-wins row per key, in quarantine shape."""
    unmatched = _candidates(staged).where(F.col("canonical_category") == UNKNOWN_CATEGORY)
    first = first_per_key(unmatched, ["title", "url", "published_datetime", "tags_json"])
    return first.select("news_hash", "title", "url", "published_datetime", F.col("tags_json").alias("categories"))


def insert_if_absent(candidates: DataFrame, target: DataFrame, key: str = "news_hash") -> DataFrame:
    """Candidate rows whose key is not in the target table (keys compare exactly).

    The target is first reduced to the candidates' keys. Spark broadcasts those
    when they are small, as in a daily load, and then reads only the key column
    of the target and shuffles nothing of it.
    """
    present = target.select(key).join(candidates.select(key), key, "left_semi")
    return candidates.join(present, key, "left_anti")


def quarantine_decode(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows that can be retried, with their tag list.

    Rows with a null time or tag text that is not a JSON array of strings are
    left out (they stay in the quarantine).
    """
    decoded = quarantine.select(
        "news_hash", "title", "url", "published_datetime", tags_from_json("categories").alias("tags")
    )
    return decoded.where(F.col("published_datetime").isNotNull() & F.col("tags").isNotNull())


def quarantine_resolved(quarantine: DataFrame, news: DataFrame) -> DataFrame:
    """Keys of quarantined rows that are already loaded into news."""
    return quarantine.select("news_hash").distinct().join(news.select("news_hash"), "news_hash", "left_semi")


def quarantine_purge(quarantine: DataFrame, keys: DataFrame) -> DataFrame:
    """The quarantine without the rows whose key is in ``keys``; rows are never altered."""
    return quarantine.join(keys.select("news_hash"), "news_hash", "left_anti")


def raw_distinct(raw_items: DataFrame) -> DataFrame:
    """Drop raw items equal in all fields within the same portion (values compared, nulls equal)."""
    return raw_items.dropDuplicates(["portion", "Categories", "Title", "Url", "PublishedDateTime"])
