"""The three data marts and the counts they are built from.

* ``category_stat``: per category, all-time total, mean per active day,
  busiest day and the previous calendar day's count.
* ``days_to_category_stat``: per category and weekday, the number of news.
* ``category_to_source_stat``: per source host and category, previous-day and
  all-time counts.

Days are UTC calendar dates of ``published_datetime``; rows with a null time
form one extra "day" (and weekday) of their own. The "last day" is the
calendar date before the run's ``as_of`` date, never a rolling 24 hours.

All marts derive from one aggregate, ``category_source_day_counts``: news is
scanned once and pre-aggregated on every task before its only shuffle, so a
category or source holding a large share of rows does not skew the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.functions import url_host, utc_date, weekday_name


def last_day_of(as_of: str | dt.datetime) -> dt.date:
    """The calendar day before the UTC date of ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)


def category_source_day_counts(news: DataFrame) -> DataFrame:
    """News per (category, UTC date, source host); the shared input of all marts."""
    return news.groupBy(
        "canonical_category",
        utc_date("published_datetime").alias("published_date"),
        url_host("url").alias("source_id"),
    ).agg(F.count(F.lit(1)).alias("news_qty"))


def category_daily_count(news_or_counts: DataFrame) -> DataFrame:
    """News per (category, UTC date); null times form one null-date group."""
    if "news_qty" in news_or_counts.columns:
        return news_or_counts.groupBy("canonical_category", "published_date").agg(F.sum("news_qty").alias("news_qty"))
    return news_or_counts.groupBy(
        "canonical_category", utc_date("published_datetime").alias("published_date")
    ).agg(F.count(F.lit(1)).alias("news_qty"))


def category_stat_from_daily(daily: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The category mart from daily counts, in one aggregation and no join.

    The busiest day orders by count descending, then dated before undated,
    then the earliest date.
    """
    last_day = last_day_of(as_of)
    peak_order = F.struct(-F.col("news_qty"), F.col("published_date").isNull(), F.col("published_date"))
    stat = daily.groupBy("canonical_category").agg(
        F.sum("news_qty").alias("news_total"),
        (F.sum("news_qty").cast("double") / F.count(F.lit(1))).alias("news_average_per_day"),
        F.min_by("published_date", peak_order).alias("max_news_day"),
        F.sum(F.when(F.col("published_date") == F.lit(last_day), F.col("news_qty")).otherwise(0)).alias(
            "news_total_last_day"
        ),
    )
    return schemas.conform(stat, schemas.CATEGORY_STAT)


def category_stat(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    return category_stat_from_daily(category_daily_count(news), as_of)


def days_to_category_stat(news_or_counts: DataFrame) -> DataFrame:
    """News per category and weekday; weekdays without news have no row."""
    if "news_qty" in news_or_counts.columns:
        grouped = news_or_counts.groupBy("canonical_category", weekday_name("published_date").alias("day_of_week"))
        out = grouped.agg(F.sum("news_qty").alias("news_quantity"))
    else:
        day = weekday_name(utc_date("published_datetime"))
        out = news_or_counts.groupBy("canonical_category", day.alias("day_of_week")).agg(
            F.count(F.lit(1)).alias("news_quantity")
        )
    return schemas.conform(out, schemas.DAYS_TO_CATEGORY_STAT)


def category_to_source_stat(news_or_counts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Previous-day and all-time news per (source host, category)."""
    last_day = F.lit(last_day_of(as_of))
    counts = news_or_counts if "news_qty" in news_or_counts.columns else category_source_day_counts(news_or_counts)
    out = counts.groupBy("source_id", "canonical_category").agg(
        F.sum(F.when(F.col("published_date") == last_day, F.col("news_qty")).otherwise(0)).alias(
            "news_total_for_last_day"
        ),
        F.sum("news_qty").alias("news_total"),
    )
    return schemas.conform(out, schemas.CATEGORY_TO_SOURCE_STAT)


def within_days(news: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """News published from ``first`` to ``last`` (UTC), as a half-open time range the scan can prune on."""
    start, end = (dt.datetime.combine(d, dt.time(0), tzinfo=dt.timezone.utc) for d in (first, last + dt.timedelta(days=1)))
    return news.where((F.col("published_datetime") >= F.lit(start)) & (F.col("published_datetime") < F.lit(end)))


def last_day_filter(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """News published on the last day, as a half-open time range the scan can prune on."""
    day = last_day_of(as_of)
    return within_days(news, day, day)


WEEKDAY_DISPLAY_ORDER = ["Wed", "Tue", "Thu", "Sun", "Sat", "Mon", "Fri"]


def weekday_sort(weekday_mart: DataFrame) -> DataFrame:
    """The weekday mart in display order (weekday text descending, null last, then category).

    The mart holds at most eight rows per category, so numbering it in one
    ordered window is cheap at any data size.
    """
    order = Window.orderBy(F.col("day_of_week").desc_nulls_last(), F.col("canonical_category").asc_nulls_last())
    return weekday_mart.withColumn("position", F.row_number().over(order).cast("int")).orderBy("position")


def mart_preview(source_mart: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of the source mart by source, then category (nulls first)."""
    return source_mart.orderBy(
        F.col("source_id").asc_nulls_first(), F.col("canonical_category").asc_nulls_first()
    ).limit(rows)



# ---- Separately computed metrics, and the join form that lines them up.
# The single-scan marts above are what refreshes use; these building blocks
# serve reports that need one metric, and cross-check the marts.


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace missing counts (after an outer join) with 0."""
    return df.na.fill(0, columns)


def category_total(news: DataFrame) -> DataFrame:
    """All-time news per category."""
    return news.groupBy("canonical_category").agg(F.count(F.lit(1)).alias("news_total"))


def category_daily_average(news_or_daily: DataFrame) -> DataFrame:
    """Mean daily count per category over the days that have news (null times form one day)."""
    daily = news_or_daily if "published_date" in news_or_daily.columns else category_daily_count(news_or_daily)
    return daily.groupBy("canonical_category").agg(F.avg("news_qty").alias("news_average_per_day"))


def category_last_day(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """News per category on the last day; categories without any have no row."""
    return last_day_filter(news, as_of).groupBy("canonical_category").agg(F.count(F.lit(1)).alias("news_total_last_day"))


def category_peak_day(news_or_daily: DataFrame) -> DataFrame:
    """Each category's busiest day: most news, then dated before undated, then earliest.

    The window runs over daily counts (a few hundred rows per category).
    """
    daily = news_or_daily if "published_date" in news_or_daily.columns else category_daily_count(news_or_daily)
    order = Window.partitionBy("canonical_category").orderBy(
        F.col("news_qty").desc(), F.col("published_date").asc_nulls_last()
    )
    top = daily.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return top.select("canonical_category", F.col("published_date").alias("max_news_day"))


def category_weekday_count(news: DataFrame) -> DataFrame:
    """News per category and weekday name (null times give a null weekday)."""
    day = weekday_name(utc_date("published_datetime"))
    return news.groupBy("canonical_category", day.alias("day_of_week")).agg(F.count(F.lit(1)).alias("news_quantity"))


def source_total(news: DataFrame) -> DataFrame:
    """All-time news per (source host, category)."""
    return news.groupBy(url_host("url").alias("source_id"), "canonical_category").agg(F.count(F.lit(1)).alias("news_total"))


def source_last_day(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Last-day news per (source host, category); pairs without any have no row."""
    return (
        last_day_filter(news, as_of)
        .groupBy(url_host("url").alias("source_id"), "canonical_category")
        .agg(F.count(F.lit(1)).alias("news_total_for_last_day"))
    )


def category_metrics_join(*metrics: DataFrame) -> DataFrame:
    """Line up separately computed per-category metrics with full outer joins."""
    out = metrics[0]
    for m in metrics[1:]:
        out = out.join(m, "canonical_category", "full")
    return out


def category_stat_by_joins(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The category mart as four metrics lined up by category (the cross-check form)."""
    daily = category_daily_count(news)
    joined = category_metrics_join(
        category_total(news), category_daily_average(daily), category_peak_day(daily), category_last_day(news, as_of)
    )
    return schemas.conform(zero_fill(joined, ["news_total_last_day"]), schemas.CATEGORY_STAT)


def source_metrics_join(last_day: DataFrame, totals: DataFrame) -> DataFrame:
    """Line up last-day and all-time counts by (source, category); a null source matches a null source."""
    a, b = last_day.alias("a"), totals.alias("b")
    cond = F.col("a.source_id").eqNullSafe(F.col("b.source_id")) & (F.col("a.canonical_category") == F.col("b.canonical_category"))
    joined = a.join(b, cond, "full").select(
        F.coalesce("a.source_id", "b.source_id").alias("source_id"),
        F.coalesce("a.canonical_category", "b.canonical_category").alias("canonical_category"),
        "a.news_total_for_last_day",
        "b.news_total",
    )
    return schemas.conform(zero_fill(joined, ["news_total_for_last_day", "news_total"]), schemas.CATEGORY_TO_SOURCE_STAT)


def category_to_source_stat_by_joins(news: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The source mart as two metrics lined up by (source, category) (the cross-check form)."""
    return source_metrics_join(source_last_day(news, as_of), source_total(news))

# Reference SQL (DuckDB) for the marts, over a view ``news``; ``{last_day}`` is
# the ISO date before the run's as-of date.
CATEGORY_SOURCE_DAY_COUNTS_SQL = r"""
SELECT canonical_category,
       CAST(timezone('UTC', published_datetime) AS DATE) AS published_date,
       NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS source_id,
       count(*) AS news_qty
FROM news GROUP BY 1, 2, 3
"""

CATEGORY_DAILY_COUNT_SQL = """
SELECT canonical_category, CAST(timezone('UTC', published_datetime) AS DATE) AS published_date, count(*) AS news_qty
FROM news GROUP BY 1, 2
"""

CATEGORY_STAT_SQL = """
WITH daily AS (
  SELECT canonical_category, CAST(timezone('UTC', published_datetime) AS DATE) AS d, count(*) AS qty
  FROM news GROUP BY 1, 2),
peak AS (
  SELECT canonical_category, d FROM (
    SELECT canonical_category, d,
           row_number() OVER (PARTITION BY canonical_category ORDER BY qty DESC, d ASC NULLS LAST) AS rn
    FROM daily) WHERE rn = 1)
SELECT a.canonical_category,
       CAST(sum(qty) AS BIGINT) AS news_total,
       CAST(sum(qty) AS DOUBLE) / count(*) AS news_average_per_day,
       any_value(p.d) AS max_news_day,
       CAST(sum(CASE WHEN a.d = DATE '{last_day}' THEN qty ELSE 0 END) AS BIGINT) AS news_total_last_day
FROM daily a JOIN peak p USING (canonical_category)
GROUP BY a.canonical_category
"""

DAYS_TO_CATEGORY_STAT_SQL = """
SELECT canonical_category,
       strftime(CAST(timezone('UTC', published_datetime) AS DATE), '%a') AS day_of_week,
       count(*) AS news_quantity
FROM news GROUP BY 1, 2
"""

CATEGORY_TO_SOURCE_STAT_SQL = r"""
SELECT NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS source_id,
       canonical_category,
       CAST(sum(CASE WHEN CAST(timezone('UTC', published_datetime) AS DATE) = DATE '{last_day}' THEN 1 ELSE 0 END) AS BIGINT)
         AS news_total_for_last_day,
       count(*) AS news_total
FROM news GROUP BY 1, 2
"""

LAST_DAY_FILTER_SQL = """
SELECT * FROM news
WHERE CAST(timezone('UTC', published_datetime) AS DATE) = DATE '{last_day}'
"""

WEEKDAY_SORT_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY day_of_week DESC NULLS LAST, canonical_category ASC) AS INTEGER) AS position
FROM (
  SELECT canonical_category,
         strftime(CAST(timezone('UTC', published_datetime) AS DATE), '%a') AS day_of_week,
         count(*) AS news_quantity
  FROM news GROUP BY 1, 2)
"""

MART_PREVIEW_SQL = r"""
SELECT * FROM (
  SELECT NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS source_id,
         canonical_category,
         CAST(sum(CASE WHEN CAST(timezone('UTC', published_datetime) AS DATE) = DATE '{last_day}' THEN 1 ELSE 0 END) AS BIGINT)
           AS news_total_for_last_day,
         count(*) AS news_total
  FROM news GROUP BY 1, 2)
ORDER BY source_id ASC NULLS FIRST, canonical_category ASC NULLS FIRST
LIMIT 20
"""

CATEGORY_TOTAL_SQL = """
SELECT canonical_category, count(*) AS news_total FROM news GROUP BY 1
"""

CATEGORY_DAILY_AVERAGE_SQL = """
SELECT canonical_category, avg(qty) AS news_average_per_day FROM (
  SELECT canonical_category, CAST(timezone('UTC', published_datetime) AS DATE) AS d, count(*) AS qty FROM news GROUP BY 1, 2)
GROUP BY 1
"""

CATEGORY_LAST_DAY_SQL = """
SELECT canonical_category, count(*) AS news_total_last_day FROM news
WHERE CAST(timezone('UTC', published_datetime) AS DATE) = DATE '{last_day}' GROUP BY 1
"""

CATEGORY_PEAK_DAY_SQL = """
SELECT canonical_category, d AS max_news_day FROM (
  SELECT canonical_category, d, row_number() OVER (PARTITION BY canonical_category ORDER BY qty DESC, d ASC NULLS LAST) AS rn
  FROM (SELECT canonical_category, CAST(timezone('UTC', published_datetime) AS DATE) AS d, count(*) AS qty FROM news GROUP BY 1, 2))
WHERE rn = 1
"""

SOURCE_TOTAL_SQL = r"""
SELECT NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS source_id,
       canonical_category, count(*) AS news_total
FROM news GROUP BY 1, 2
"""

SOURCE_LAST_DAY_SQL = r"""
SELECT NULLIF(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS source_id,
       canonical_category, count(*) AS news_total_for_last_day
FROM news WHERE CAST(timezone('UTC', published_datetime) AS DATE) = DATE '{last_day}'
GROUP BY 1, 2
"""
