"""Feed collection: one fetch run becomes one new raw portion.

The fetch results are written to the ``feed_fetches`` table first, so the
feeds are downloaded exactly once per run; items, error reports and the
portion file are all derived from that table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from newsmart import schemas
from newsmart.sources import feeds as feed_source
from newsmart.sources import landing
from newsmart.sources.store import TableStore


@dataclass
class CollectRun:
    portion: int
    items: int
    failed_fetches: int


def land_run(spark: SparkSession, fetches: DataFrame, landing_dir: str, store: TableStore, portion: int | None = None,
             landed_at: dt.datetime | None = None) -> CollectRun:
    """Turn one run's fetched documents into portion ``portion`` (default: the next number).

    Writes the distinct items as ``<portion>_news``, appends the failed or
    unreadable fetches to ``fetch_errors`` and records the landing time in the
    load record.
    """
    log = store.read("portion_log", schemas.PORTION_LOG)
    if portion is None:
        portion = landing.next_portion_number(spark, landing_dir, log)
    items = feed_source.run_items(fetches, portion)
    landing.write_portion(spark, items, landing_dir, portion)
    errors = feed_source.fetch_errors(fetches).withColumn("portion", F.lit(int(portion)))
    store.append("fetch_errors", errors)
    store.append("portion_log", landing.landing_record(spark, portion, landed_at))
    counted = landing.scan_portions(landing.read_lines(spark, landing_dir, portions=[portion])).count()
    return CollectRun(portion, counted, store.read("fetch_errors").where(F.col("portion") == portion).count())


def collect_feeds(spark: SparkSession, feed_list: DataFrame, landing_dir: str, store: TableStore,
                  timeout: float = 30.0, partitions: int | None = None) -> CollectRun:
    """Download every feed once, keep the results, and land them as the next portion."""
    fetched = feed_source.fetch_feeds(feed_list, partitions=partitions, timeout=timeout)
    start = store.read("feed_fetches", feed_source.FETCH_LOG).agg(F.max("fetch_id")).first()[0] or 0
    numbered = fetched.withColumn("fetch_id", F.monotonically_increasing_id() + F.lit(int(start) + 1))
    run_id = dt.datetime.now(dt.timezone.utc)
    logged = StructType(feed_source.FETCH_LOG.fields + [StructField("run_at", TimestampType(), False)])
    store.append("feed_fetches", schemas.conform(numbered.withColumn("run_at", F.lit(run_id)), logged))
    run = store.read("feed_fetches").where(F.col("run_at") == F.lit(run_id))
    return land_run(spark, run, landing_dir, store)
