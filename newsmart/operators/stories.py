"""Stories over time: what readers should see, how headlines changed, where feeds left gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart.functions import UNKNOWN_CATEGORY, url_host, utc_date
from newsmart.operators import categorize as cat
from newsmart.operators.graph import story_title
from newsmart.sources import feeds


def daily_digest(news: DataFrame, places: int = 3) -> DataFrame:
    """Each day's most widely reported stories in every category, at most ``places`` of them.

    A story is a title on one UTC day that at least two sources carry. It is shown
    as its earliest report, whose category counts.
    """
    rows = news.select("news_hash", "title", "canonical_category", "published_datetime", story_title().alias("story"),
                       utc_date("published_datetime").alias("published_date"), url_host("url").alias("source_id"))
    rows = rows.where("source_id is not null and published_datetime is not null")
    # One row per source first, so that a source's repeats are counted once before they are shuffled on.
    lead = F.min(F.struct("published_datetime", "news_hash", "title", "canonical_category")).alias("lead")
    per_source = rows.groupBy("published_date", "story", "source_id").agg(lead)
    stories = per_source.groupBy("published_date", "story").agg(F.min("lead").alias("lead"), F.count("*").alias("sources")).where("sources > 1")
    order = Window.partitionBy("published_date", "lead.canonical_category").orderBy(F.desc("sources"), "lead.published_datetime", "lead.news_hash")
    placed = stories.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places)
    return placed.select("published_date", "lead.canonical_category", "position", "lead.news_hash", "lead.title", "sources")


def headline_history(raw: DataFrame, portion_log: DataFrame) -> DataFrame:
    """Every headline that an address has carried, from when to when.

    Portions are compared in order: a version starts where the headline differs from
    that of the last portion with the address, so one that returns is a new version.
    Of several headlines in one portion the smallest counts.
    """
    headlines = raw.where("Url is not null and Title is not null").groupBy(F.col("Url").alias("url"), "portion").agg(F.min("Title").alias("title"))
    order = Window.partitionBy("url").orderBy("portion")
    starts = headlines.withColumn("before", F.lag("title").over(order)).where("before is null or title != before")
    landed = portion_log.select(F.col("portion").cast("int").alias("portion"), F.col("landed_at").alias("valid_from"))
    dated = starts.join(landed, "portion", "left")
    return dated.select(
        "url", F.row_number().over(order).alias("version"), "title", F.col("portion").alias("first_portion"), "valid_from", F.lead("valid_from").over(order).alias("valid_to")
    )


def feed_gaps(fetches: DataFrame) -> DataFrame:
    """Fetches that share no item with the feed's last one, between which entries may have gone unseen.

    Fetches without items are passed over. Items are the same when title and
    address are equal.
    """
    items = feeds.feed_items(fetches).select("fetch_id", F.sha2(F.to_json(F.struct("Title", "Url")), 256).alias("item")).distinct()
    good = fetches.select("fetch_id", "feed_url", "fetched_at").join(items.select("fetch_id").distinct(), "fetch_id")
    order = Window.partitionBy("feed_url").orderBy("fetched_at", "fetch_id")
    before = F.lag(F.struct("fetch_id", "fetched_at")).over(order)
    pairs = good.withColumn("before", before).where("before is not null")
    earlier = items.select(F.col("fetch_id").alias("previous_fetch_id"), "item")
    linked = items.join(pairs.select("fetch_id", F.col("before.fetch_id").alias("previous_fetch_id")), "fetch_id").join(earlier, ["previous_fetch_id", "item"], "left_semi")
    seconds = (F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")) / 1_000_000
    return pairs.join(linked.select("fetch_id").distinct(), "fetch_id", "left_anti").select(
        "fetch_id", "feed_url", F.col("before.fetch_id").alias("previous_fetch_id"), seconds.alias("gap_seconds")
    )


def section_fallback(fetches: DataFrame, sections: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each fetched item's category by its own tags, else by its feed's section.

    ``by_section`` tells the items that only the section could place. An own tag that
    the dictionary knows always decides, even if it stands for no category.
    """
    items = feeds.feed_items(fetches).join(fetches.select("fetch_id", "feed_url"), "fetch_id").join(sections, "feed_url", "left")
    own = cat.categorize(items, mapping, out_col="own")
    extended = own.withColumn("tags", F.when(F.col("section").isNull(), F.col("Categories")).otherwise(F.concat("Categories", F.array("section"))))
    found = cat.categorize(extended, mapping, tags_col="tags")
    unknown = F.lit(UNKNOWN_CATEGORY)
    return found.select("fetch_id", "position", "canonical_category", ((F.col("own") == unknown) & (F.col("canonical_category") != unknown)).alias("by_section"))
