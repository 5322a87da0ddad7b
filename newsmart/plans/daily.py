"""The daily run: collect feeds, load portions, retry the quarantine, rebuild the marts.

Each step reads what the previous one committed, so a failed run can simply
be started again: loaded portions are not reloaded, keys already present are
not added again, and marts are replaced as new snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.plans import collect, load, refresh
from newsmart.sources import fs, landing
from newsmart.sources.store import TableStore

RUN_SUMMARY_DDL = "step string, metric string, value long"


def daily_refresh(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    raw_layer: DataFrame,
    as_of: str | dt.datetime,
    fetches: DataFrame | None = None,
    feed_list: DataFrame | None = None,
    compact_over_files: int | None = None,
) -> DataFrame:
    """Run the four daily steps and return what each did as (step, metric, value) rows.

    With ``compact_over_files``, ``news`` is compacted once its current
    snapshot holds more files than that (the marts are then rebuilt in full).
    ``fetches`` is an already downloaded fetch run; without it the feeds of
    ``feed_list`` are downloaded. ``raw_layer`` holds the raw items of earlier
    portions; landed portions not yet loaded (today's and any left by a run
    that stopped) are read back from the landing folder. The load record's
    portion numbers are a short list of fetch runs, read on the driver to
    choose the files.
    """
    log = store.read("portion_log", schemas.PORTION_LOG)
    portion = landing.next_portion_number(spark, landing_dir, log, raw_layer)
    if fetches is not None:
        run = collect.land_run(spark, fetches, landing_dir, store, portion=portion)
    else:
        run = collect.collect_feeds(spark, feed_list, landing_dir, store)
    # Every landed portion the load record does not mark as loaded, including
    # any landed by an earlier run that stopped before its load.
    raw = schemas.conform(raw_layer, schemas.RAW_NEWS).unionByName(load.unread_landed(store, landing_dir))
    loaded = load.prepare_news(store, raw)
    retried = load.recategorize(store)
    compacted = 0
    if compact_over_files is not None and len(fs.data_files(spark, store.snapshot_path("news"))) > compact_over_files:
        store.compact("news", sort_by=["published_datetime"])
        compacted = 1
    marts, news_files = refresh.refresh_marts_incremental(store, as_of)
    rows = [("collect_feeds", "portion", run.portion), ("collect_feeds", "items", run.items), ("collect_feeds", "failed_fetches", run.failed_fetches)]
    rows += [("prepare_news", k, int(v)) for k, v in loaded.counts.items()]
    rows += [("recategorize", k, int(v)) for k, v in retried.counts.items()]
    rows += [("compact", "news_compacted", compacted), ("refresh_marts", "news_files_aggregated", news_files)]
    rows += [("refresh_marts", name, df.count()) for name, df in marts.items()]
    return spark.createDataFrame(rows, RUN_SUMMARY_DDL)
