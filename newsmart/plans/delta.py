"""Collecting only what is new: each fetch's stories that no earlier fetch brought.

The table ``seen_stories`` outlives the runs. It holds every story once, with
the fetch that first brought it and the portion it landed in, and it is written
before the portion's file. A run that stops in between is completed by the next
one, so a story never lands twice and none is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from newsmart import schemas
from newsmart.sources import feeds, fs, landing
from newsmart.sources.store import TableStore

_ITEM = ["Categories", "Title", "Url", "PublishedDateTime"]

SEEN_STORIES = StructType(
    [
        StructField("story", StringType(), False),
        StructField("portion", IntegerType(), False),
        StructField("fetch_id", LongType(), False),
        StructField("position", IntegerType(), False),
        StructField("Categories", ArrayType(StringType())),
        StructField("Title", StringType()),
        StructField("Url", StringType()),
        StructField("PublishedDateTime", StringType()),
    ]
)
HANDLED_FETCHES = StructType([StructField("fetch_id", LongType(), False), StructField("fetched_at", TimestampType())])


def first_items(fetches: DataFrame) -> DataFrame:
    """Each story's first item, by the time of its fetch, the fetch's number and the position in it.

    Items with the same title and address are one story, whatever their tags,
    their time or the feed they came from; nulls count as equal.
    """
    items = feeds.feed_items(fetches).join(fetches.select("fetch_id", "fetched_at"), "fetch_id")
    # JSON leaves null fields out and so tells them from empty texts.
    story = F.sha2(F.to_json(F.struct("Title", "Url")), 256).alias("story")
    first = F.min(F.struct("fetched_at", "fetch_id", "position", *_ITEM)).alias("first")
    return items.groupBy(story).agg(first).select("story", "first.fetch_id", "first.position", *[f"first.{c}" for c in _ITEM])


def collect_delta(store: TableStore, fetches: DataFrame, landing_dir: str, now: dt.datetime | None = None) -> int | None:
    """Land the stories that are new in ``fetches`` as one portion; its number, or None if there are none.

    Fetches handled before are passed over, so the whole fetch log can be given
    each time. Runs take fetches in the order they were made: one by one, in
    groups or all together, the same stories land from the same fetches. Failed
    and unreadable fetches bring nothing; their stories are new in the next one.
    """
    spark = store.spark
    _finish_landing(store, landing_dir, now)
    fresh = fetches.join(store.read("handled_fetches", HANDLED_FETCHES).select("fetch_id"), "fetch_id", "left_anti")
    found = fs.written(first_items(fresh), "delta-items")
    seen = store.read("seen_stories", SEEN_STORIES).select("story")
    # The stories seen are first reduced to those found, as few as one run brings.
    known = seen.join(found.select("story"), "story", "left_semi")
    new = fs.written(found.join(known, "story", "left_anti"), "delta-new")
    portion = None
    if not new.isEmpty():
        portion = landing.next_portion_number(spark, landing_dir, store.read("portion_log", schemas.PORTION_LOG))
        store.append("seen_stories", schemas.conform(new.withColumn("portion", F.lit(portion)), SEEN_STORIES))
        _finish_landing(store, landing_dir, now)
    store.append("handled_fetches", schemas.conform(fresh, HANDLED_FETCHES))
    return portion


def _finish_landing(store: TableStore, landing_dir: str, now: dt.datetime | None) -> None:
    """Land the newest portion of ``seen_stories`` unless its file and record are there."""
    seen = store.read("seen_stories", SEEN_STORIES)
    newest = seen.agg(F.max("portion")).first()[0]
    if newest is None:
        return
    if newest not in landing.portion_files(store.spark, landing_dir).values():
        landing.write_portion(store.spark, seen.where(F.col("portion") == newest), landing_dir, newest)
    log = store.read("portion_log", schemas.PORTION_LOG)
    if log.where(F.col("portion") == newest).isEmpty():
        store.append("portion_log", landing.landing_record(store.spark, newest, now))


def landed_stories(store: TableStore) -> DataFrame:
    """Every story that ``collect_delta`` has landed, with the fetch and position that first brought it."""
    return store.read("seen_stories", SEEN_STORIES).select("fetch_id", "position", *_ITEM)
