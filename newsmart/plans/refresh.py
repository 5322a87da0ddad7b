"""Mart refresh: rebuild the three marts from ``news`` in one run.

``news`` is scanned once into ``category_source_day_counts`` (a few rows per
category, day and source), which is written as a table; the three marts are
then derived from that small table, so adding marts costs no extra scan of
the fact table. Each mart is replaced as a new snapshot.

Because ``news`` only grows by appended files, ``refresh_marts_incremental``
aggregates just the files added since the previous run and merges them into
the stored counts, falling back to a full rebuild whenever it cannot prove
which files are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.operators import marts
from newsmart.sources import fs
from newsmart.sources.store import TableStore

# Written into a counts snapshot after it commits: which news files it covers.
MANIFEST = "_counted_files"

MART_NAMES = ["category_stat", "days_to_category_stat", "category_to_source_stat"]


def default_store(spark: SparkSession) -> TableStore:
    """The session's table store, beside its checkpoint folder."""
    root = fs.join(fs.work_root(spark).rsplit("/", 1)[0], "warehouse")
    return TableStore(spark, root)


def publish_mart(spark: SparkSession, name: str, mart: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Replace a mart table with ``mart`` and return the published rows."""
    store = store or default_store(spark)
    store.replace(name, mart)
    return store.read(name)


def refresh_marts(news: DataFrame, as_of: str | dt.datetime, store: TableStore) -> dict[str, DataFrame]:
    """Rebuild all marts from one scan of ``news``; returns the published tables."""
    store.replace("category_source_day_counts", marts.category_source_day_counts(news))
    return _publish_from_counts(store, as_of)


def _publish_from_counts(store: TableStore, as_of: str | dt.datetime) -> dict[str, DataFrame]:
    counts = store.read("category_source_day_counts")
    built = {
        "category_stat": marts.category_stat_from_daily(marts.category_daily_count(counts), as_of),
        "days_to_category_stat": marts.days_to_category_stat(counts),
        "category_to_source_stat": marts.category_to_source_stat(counts, as_of),
    }
    for name, df in built.items():
        store.replace(name, df)
    return {name: store.read(name) for name in MART_NAMES}


def refresh_marts_incremental(store: TableStore, as_of: str | dt.datetime) -> tuple[dict[str, DataFrame], int]:
    """Rebuild the marts, aggregating only the ``news`` files added since the last run.

    ``news`` only ever grows by appended files, so the shared counts of the
    previous run plus the counts of the new files are the counts of the whole
    table. The counts snapshot records the files it covers in a manifest,
    written after the snapshot commits. Without a usable manifest (first run,
    a crash before the manifest, or a compacted ``news``) the counts are
    rebuilt from the whole table. Returns the marts and the number of news
    files aggregated.
    """
    spark = store.spark
    news_dir = store.snapshot_path("news")
    current = fs.data_files(spark, news_dir)
    counts_dir = store.snapshot_path("category_source_day_counts")
    manifest = fs.read_text(spark, fs.join(counts_dir, MANIFEST)) if counts_dir else None
    counted = None
    if manifest is not None:
        head, *names = manifest.split("\n")
        if head == news_dir and set(names) <= set(current):
            counted = set(names)
    if counted is None:
        fresh = marts.category_source_day_counts(store.read("news", schemas.NEWS))
        added = current
    else:
        added = [n for n in current if n not in counted]
        delta_news = spark.read.schema(schemas.NEWS).parquet(*[fs.join(news_dir, n) for n in added]) if added else None
        previous = store.read("category_source_day_counts")
        merged = previous
        if delta_news is not None:
            merged = previous.unionByName(marts.category_source_day_counts(delta_news))
        fresh = merged.groupBy("canonical_category", "published_date", "source_id").agg(
            F.sum("news_qty").cast("long").alias("news_qty")
        )
    path = store.replace("category_source_day_counts", fresh)
    fs.write_text(spark, fs.join(path, MANIFEST), "\n".join([news_dir, *current]))
    return _publish_from_counts(store, as_of), len(added)
