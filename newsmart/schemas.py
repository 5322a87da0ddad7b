"""Schemas of the raw layer, the base tables and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One item of a landed portion, as written by the feed collector.
RAW_ITEM = StructType(
    [
        StructField("Categories", ArrayType(StringType()), True),
        StructField("Title", StringType(), True),
        StructField("Url", StringType(), True),
        StructField("PublishedDateTime", StringType(), True),
    ]
)

RAW_NEWS = StructType([StructField("portion", IntegerType(), False)] + RAW_ITEM.fields)

NEWS = StructType(
    [
        StructField("news_hash", StringType(), False),
        StructField("title", StringType(), False),
        StructField("url", StringType(), False),
        StructField("published_datetime", TimestampType(), True),
        StructField("canonical_category", StringType(), False),
    ]
)

UNCATEGORIZED_NEWS = StructType(
    [
        StructField("news_hash", StringType(), False),
        StructField("title", StringType(), False),
        StructField("url", StringType(), False),
        StructField("published_datetime", TimestampType(), True),
        StructField("categories", StringType(), False),
    ]
)

CATEGORY_MAPPING = StructType(
    [
        StructField("raw_category_hash", StringType(), False),
        StructField("raw_category", StringType(), False),
        StructField("canonical_category", StringType(), False),
    ]
)

PORTION_LOG = StructType(
    [
        StructField("portion", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("loaded_at", TimestampType(), True),
    ]
)

REJECTS = StructType(
    [
        StructField("portion", IntegerType(), True),
        StructField("Categories", ArrayType(StringType()), True),
        StructField("Title", StringType(), True),
        StructField("Url", StringType(), True),
        StructField("PublishedDateTime", StringType(), True),
        StructField("reason", StringType(), False),
    ]
)

CATEGORY_STAT = StructType(
    [
        StructField("canonical_category", StringType(), True),
        StructField("news_total", LongType(), True),
        StructField("news_average_per_day", DoubleType(), True),
        StructField("max_news_day", DateType(), True),
        StructField("news_total_last_day", LongType(), True),
    ]
)

DAYS_TO_CATEGORY_STAT = StructType(
    [
        StructField("canonical_category", StringType(), True),
        StructField("day_of_week", StringType(), True),
        StructField("news_quantity", LongType(), True),
    ]
)

CATEGORY_TO_SOURCE_STAT = StructType(
    [
        StructField("source_id", StringType(), True),
        StructField("canonical_category", StringType(), True),
        StructField("news_total_for_last_day", LongType(), True),
        StructField("news_total", LongType(), True),
    ]
)

LOAD_COUNTS = StructType([StructField("metric", StringType(), False), StructField("value", LongType(), False)])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
