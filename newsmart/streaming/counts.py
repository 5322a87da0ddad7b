"""Running counts kept current from a stream of ``news`` rows.

Both aggregations keep their state in the query's checkpoint, so a restart
resumes where it stopped. No watermark is set on purpose: late rows for old
days must still update those days, and the state is small (one row per
category and day, or per source). Each micro-batch publishes the complete
current result as a new snapshot of a store table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsmart.functions import url_host, utc_date
from newsmart.sources.store import TableStore


def category_day_counts(news_stream: DataFrame) -> DataFrame:
    """News per category and UTC day (null times form a null day), as a streaming aggregate."""
    return news_stream.groupBy(
        "canonical_category", utc_date("published_datetime").alias("published_date")
    ).agg(F.count(F.lit(1)).alias("news_qty"))


def source_last_seen(news_stream: DataFrame) -> DataFrame:
    """Per source host: latest publication time seen and number of news."""
    return news_stream.groupBy(url_host("url").alias("source_id")).agg(
        F.max("published_datetime").alias("last_published"),
        F.count(F.lit(1)).alias("news_total"),
    )


def start_publishing(
    aggregate: DataFrame, store: TableStore, table: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish each result to ``table``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.replace(table, batch)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
