"""Reports that look back: marts against last week's, loads against their input, sources and feeds over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmart.functions import news_hash, url_host, utc_date
from newsmart.operators import categorize as cat
from newsmart.operators.graph import story_title
from newsmart.sources import feeds

# The feed client gives up on a fetch after this many milliseconds.
FETCH_LIMIT_MS = 30_000

_MEASURES = ["news_total", "news_average_per_day", "max_news_day", "news_total_last_day"]


def compare_with_last_week(today: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """Each category's figures today beside those of the latest snapshot at least a week older than ``day``.

    A category that only one of the two knows has nulls on the other side; in
    ``total_change`` they count as 0.
    """
    before = history.where(F.col("snapshot_date") <= F.lit(day - dt.timedelta(days=7))).agg(F.max("snapshot_date")).first()[0]
    earlier = history.where(F.col("snapshot_date") == F.lit(before)).select("canonical_category", *[F.col(c).alias(f"prev_{c}") for c in _MEASURES])
    change = F.coalesce("news_total", F.lit(0)) - F.coalesce("prev_news_total", F.lit(0))
    return today.join(earlier, "canonical_category", "full").select(
        "canonical_category", F.lit(before).cast("date").alias("prev_date"), "news_total", "prev_news_total", change.cast("bigint").alias("total_change"),
        *[c for m in _MEASURES[1:] for c in (m, f"prev_{m}")],
    )


def source_lead_lag(news: DataFrame) -> DataFrame:
    """Per pair of sources: the stories one led and the other joined, and the follower's mean delay.

    A story is a title on one UTC day. Its leader is the source that had it
    first; each story gives one row per follower, never all pairs.
    """
    rows = news.select(story_title().alias("title"), utc_date("published_datetime").alias("day"), url_host("url").alias("source_id"), F.unix_micros("published_datetime").alias("at"))
    reports = rows.where("source_id is not null and at is not null").groupBy("title", "day", "source_id").agg(F.min("at").alias("at"))
    leaders = reports.groupBy("title", "day").agg(F.min(F.struct("at", "source_id")).alias("lead"), F.count("*").alias("n")).where("n > 1")
    followed = reports.join(leaders, ["title", "day"]).where("source_id != lead.source_id")
    lag = F.avg((F.col("at") - F.col("lead.at")) / 1_000_000)
    return followed.groupBy(F.col("lead.source_id").alias("leader"), F.col("source_id").alias("follower")).agg(F.count("*").alias("stories"), lag.alias("mean_lag_seconds"))


def feed_fetch_latency(fetches: DataFrame, log: DataFrame) -> DataFrame:
    """Per feed with logged fetches: share of timeouts, 95th percentile of durations and size of the last good document."""
    good = feeds.entries_per_fetch(fetches).select("fetch_id", F.lit(True).alias("good"))
    logged = fetches.select("fetch_id", "feed_url", "fetched_at").join(log, "fetch_id").join(good, "fetch_id", "left")
    whole = F.col("good") & F.col("response_bytes").isNotNull()
    return logged.groupBy("feed_url").agg(
        F.count("duration_ms").alias("timed_fetches"),
        F.avg((F.col("duration_ms") >= FETCH_LIMIT_MS).cast("int")).alias("timeout_share"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p95_ms"),
        F.max(F.when(whole, F.struct("fetched_at", "fetch_id", "response_bytes")))["response_bytes"].alias("last_good_bytes"),
    )


def account_for_items(raw: DataFrame, portion_log: DataFrame, news: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Distinct items of the loaded portions and where each went: ``rejected``, ``in_news``, ``in_quarantine`` or ``missing``."""
    loaded = portion_log.where("loaded_at is not null").select(F.col("portion").cast("int").alias("portion")).distinct()
    items = raw.select("portion", "Title", "Url").join(loaded, "portion", "left_semi").distinct()
    keyed = items.withColumn("news_hash", news_hash("Title", "Url")).withColumn("rejected", cat.rejection_reason().isNotNull())
    held = lambda table, name: table.select("news_hash").distinct().withColumn(name, F.lit(True))
    found = keyed.join(held(news, "n"), "news_hash", "left").join(held(quarantine, "q"), "news_hash", "left")
    place = F.when(F.col("rejected"), "rejected").when(F.col("n"), "in_news").when(F.col("q"), "in_quarantine").otherwise("missing")
    return found.select("portion", "Title", "Url", "news_hash", place.alias("place"))


def load_reconciliation(items: DataFrame) -> DataFrame:
    """Per portion the number of items in each place of ``account_for_items``."""
    places = [F.count_if(F.col("place") == p).alias(p) for p in ("rejected", "in_news", "in_quarantine", "missing")]
    return items.groupBy("portion").agg(F.count("*").alias("items"), *places)


def recategorize_news(news: DataFrame, raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """``news`` with the category today's dictionary gives each row, and the ``previous_category``.

    A row whose raw items are gone or match no tag any more keeps its category.
    """
    today = cat.news_candidates(cat.stage_items(raw, mapping)).select("news_hash", F.col("canonical_category").alias("found"))
    return news.join(today, "news_hash", "left").select(
        "news_hash", "title", "url", "published_datetime", F.coalesce("found", "canonical_category").alias("canonical_category"), F.col("canonical_category").alias("previous_category")
    )
