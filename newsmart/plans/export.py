"""Export of ``news`` for downstream readers, partitioned by day and category.

Rows are laid out with Spark's ``rebalance`` hint on the partition columns:
adaptive execution splits a hot (day, category) over several writer tasks
and merges small ones, and ``max_records_per_file`` bounds file size. The export is replaced as a whole: each run writes
a new snapshot, visible once committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from newsmart import schemas
from newsmart.functions import utc_date
from newsmart.sources.store import TableStore

EXPORT = StructType(schemas.NEWS.fields + [StructField("published_date", DateType(), True)])


def export_news(news: DataFrame, store: TableStore, name: str = "news_by_day", max_records_per_file: int = 1_000_000) -> str:
    """Write ``news`` partitioned by ``published_date`` and ``category``."""
    with_day = news.withColumn("published_date", utc_date("published_datetime"))
    # Folder names cannot tell an empty category from a missing one, so the
    # category also stays in the files; ``category`` only names the folders.
    laid_out = with_day.withColumn("category", F.col("canonical_category")).hint("rebalance", "published_date", "category")
    snapshot = store._table_dir(name) + f"/snapshot={store._next_number(name)}"
    (
        laid_out.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("published_date", "category")
        .parquet(snapshot)
    )
    return snapshot


def read_export(store: TableStore, name: str = "news_by_day") -> DataFrame:
    """The current export, with partition values typed by the export schema."""
    path = store.snapshot_path(name)
    return store.spark.read.schema(EXPORT).parquet(path).select([f.name for f in EXPORT.fields])
