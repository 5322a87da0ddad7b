"""Publication trends per category and source, built on daily counts.

Every report first aggregates ``news`` to one row per (group, day) with
partial aggregation on each task, so windows and joins only ever see these
small daily series, never the raw rows of a hot category or source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart.functions import url_host, utc_date, utc_hour, weekday_name
from newsmart.operators.marts import last_day_of, within_days


def _dated_daily(news: DataFrame) -> DataFrame:
    dated = news.where(F.col("published_datetime").isNotNull())
    return dated.groupBy("canonical_category", utc_date("published_datetime").alias("published_date")).agg(
        F.count(F.lit(1)).alias("news_qty")
    )


def category_hourly_profile(news: DataFrame) -> DataFrame:
    """News per category and UTC hour of day, with the hour's share of the category."""
    dated = news.where(F.col("published_datetime").isNotNull())
    hourly = dated.groupBy("canonical_category", utc_hour("published_datetime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("news_qty")
    )
    per_category = Window.partitionBy("canonical_category")
    return hourly.withColumn("share", F.col("news_qty") / F.sum("news_qty").over(per_category))


def category_daily_share(news: DataFrame) -> DataFrame:
    """Each category's share of all news of each UTC day."""
    daily = _dated_daily(news)
    per_day = Window.partitionBy("published_date")
    return daily.select(
        "published_date",
        "canonical_category",
        "news_qty",
        F.sum("news_qty").over(per_day).alias("day_total"),
    ).withColumn("share", F.col("news_qty") / F.col("day_total"))


def category_rolling_7day(news: DataFrame) -> DataFrame:
    """Seven-day rolling volume per category over every calendar day of its span.

    Days without news count as zero; the average always divides by seven.
    """
    daily = _dated_daily(news)
    spans = daily.groupBy("canonical_category").agg(F.min("published_date").alias("lo"), F.max("published_date").alias("hi"))
    calendar = spans.select(
        "canonical_category", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("published_date")
    )
    filled = calendar.join(daily, ["canonical_category", "published_date"], "left").select(
        "canonical_category", "published_date", F.coalesce("news_qty", F.lit(0)).cast("long").alias("day_qty")
    )
    week = Window.partitionBy("canonical_category").orderBy("published_date").rowsBetween(-6, 0)
    return filled.withColumn("sum_7d", F.sum("day_qty").over(week)).withColumn("avg_7d", F.col("sum_7d") / F.lit(7.0))


def category_day_over_day(news: DataFrame) -> DataFrame:
    """Each category's daily count against the previous calendar day (0 when it had none)."""
    daily = _dated_daily(news)
    previous = daily.select(
        "canonical_category",
        F.date_add("published_date", 1).alias("published_date"),
        F.col("news_qty").alias("prev"),
    )
    joined = daily.join(previous, ["canonical_category", "published_date"], "left")
    prev_qty = F.coalesce(F.col("prev"), F.lit(0)).cast("long")
    return joined.select(
        "canonical_category",
        "published_date",
        "news_qty",
        prev_qty.alias("prev_qty"),
        (F.col("news_qty") - prev_qty).alias("delta"),
        F.when(prev_qty != 0, (F.col("news_qty") - prev_qty) / prev_qty).alias("pct_change"),
    )


def category_daily_rank(news: DataFrame) -> DataFrame:
    """Dense rank of the categories by volume within each UTC day."""
    daily = _dated_daily(news)
    per_day = Window.partitionBy("published_date").orderBy(F.col("news_qty").desc())
    return daily.select(
        "published_date", "canonical_category", "news_qty", F.dense_rank().over(per_day).cast("int").alias("day_rank")
    )


def source_daily_volume(news: DataFrame) -> DataFrame:
    """News per source host and UTC day, with the number of categories covered."""
    return news.groupBy(url_host("url").alias("source_id"), utc_date("published_datetime").alias("published_date")).agg(
        F.count(F.lit(1)).alias("news_qty"),
        F.count_distinct("canonical_category").alias("categories"),
    )


def top_sources_per_category(news: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` source hosts with the most news in each category (ties by host)."""
    counts = (
        news.select("canonical_category", url_host("url").alias("source_id"))
        .where(F.col("source_id").isNotNull())
        .groupBy("canonical_category", "source_id")
        .agg(F.count(F.lit(1)).alias("news_total"))
    )
    ranked = Window.partitionBy("canonical_category").orderBy(F.col("news_total").desc(), F.col("source_id").asc())
    return counts.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k).select(
        "canonical_category", "rank", "source_id", "news_total"
    )


def source_activity_span(news: DataFrame) -> DataFrame:
    """Per source host: first and last publication, active days and volume."""
    return news.groupBy(url_host("url").alias("source_id")).agg(
        F.min("published_datetime").alias("first_published"),
        F.max("published_datetime").alias("last_published"),
        F.count_distinct(utc_date("published_datetime")).alias("active_days"),
        F.count(F.lit(1)).alias("news_total"),
    )


def source_anomaly_days(news: DataFrame, start: dt.date, end: dt.date, threshold: float = 3.0) -> DataFrame:
    """Days on which a source published far more or fewer news than usual.

    Every calendar day from ``start`` to ``end`` counts (zero where none).
    Mean and population standard deviation come from the days with news,
    with the days without news added analytically, so they need no rows;
    zero days are only listed for sources whose mean lies more than
    ``threshold`` deviations above zero.
    """
    n_days = (end - start).days + 1
    day = utc_date("published_datetime")
    in_range = within_days(news, start, end).select(url_host("url").alias("source_id"), day.alias("published_date")).where("source_id is not null")
    daily = in_range.groupBy("source_id", "published_date").agg(F.count(F.lit(1)).alias("news_qty"))
    means = daily.groupBy("source_id").agg(
        (F.sum("news_qty") / F.lit(n_days)).alias("mean"), F.count(F.lit(1)).alias("active")
    )
    # Two-pass variance: squared deviations of the active days, plus the
    # days without news, each contributing mean squared.
    deviations = daily.join(means, "source_id").groupBy("source_id", "mean", "active").agg(
        F.sum(F.pow(F.col("news_qty") - F.col("mean"), 2)).alias("ss")
    )
    stats = deviations.select(
        "source_id",
        "mean",
        F.sqrt((F.col("ss") + (F.lit(n_days) - F.col("active")) * F.pow(F.col("mean"), 2)) / F.lit(n_days)).alias("sd"),
    ).where(F.col("sd") > 0)
    busy = daily.join(stats, "source_id")
    quiet_sources = stats.where(F.col("mean") > F.lit(threshold) * F.col("sd"))
    quiet_days = (
        quiet_sources.select(
            "source_id", "mean", "sd", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("published_date")
        )
        .join(daily.select("source_id", "published_date"), ["source_id", "published_date"], "left_anti")
        .withColumn("news_qty", F.lit(0).cast("long"))
    )
    every = busy.unionByName(quiet_days)
    z = (F.col("news_qty") - F.col("mean")) / F.col("sd")
    return every.where(F.abs(F.col("news_qty") - F.col("mean")) > F.lit(threshold) * F.col("sd")).select(
        "source_id", "published_date", "news_qty", "mean", "sd", z.alias("z")
    )


def daily_volume_forecast(news: DataFrame, as_of: str | dt.datetime, horizon: int = 7, history_weeks: int = 4) -> DataFrame:
    """Forecast each category's daily news for the ``horizon`` days from the as-of date.

    Seasonal mean: each forecast day gets the mean count of the same weekday
    over the last ``history_weeks`` complete weeks before the as-of date (days
    without news count as zero), scaled by nothing else. Simple, robust to
    stray future timestamps, and computed from small daily aggregates.
    """
    last = last_day_of(as_of)
    first = last - dt.timedelta(days=7 * history_weeks - 1)
    daily = _dated_daily(within_days(news, first, last))
    categories = news.select("canonical_category").distinct()
    calendar = categories.select(
        "canonical_category", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("published_date")
    )
    filled = calendar.join(daily, ["canonical_category", "published_date"], "left").select(
        "canonical_category", weekday_name("published_date").alias("weekday"), F.coalesce("news_qty", F.lit(0)).alias("qty")
    )
    profile = filled.groupBy("canonical_category", "weekday").agg(
        F.avg("qty").alias("forecast_qty"), F.stddev_pop("qty").alias("spread")
    )
    ahead = categories.select(
        "canonical_category",
        F.explode(
            F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)), F.expr("INTERVAL 1 DAY"))
        ).alias("forecast_date"),
    ).withColumn("weekday", weekday_name("forecast_date"))
    return ahead.join(profile, ["canonical_category", "weekday"], "left").select(
        "canonical_category",
        "forecast_date",
        F.coalesce("forecast_qty", F.lit(0.0)).alias("forecast_qty"),
        F.greatest(F.coalesce("forecast_qty", F.lit(0.0)) - 2 * F.coalesce("spread", F.lit(0.0)), F.lit(0.0)).alias("low"),
        (F.coalesce("forecast_qty", F.lit(0.0)) + 2 * F.coalesce("spread", F.lit(0.0))).alias("high"),
    )



def category_source_concentration(news: DataFrame) -> DataFrame:
    """How concentrated each category's coverage is across source hosts.

    ``hhi`` is the Herfindahl index of the sources' shares (1 = one source,
    near 0 = many equal ones); ``top_share`` is the largest source's share.
    Rows with no host are left out.
    """
    per_source = (
        news.select("canonical_category", url_host("url").alias("source_id"))
        .where(F.col("source_id").isNotNull())
        .groupBy("canonical_category", "source_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_source.groupBy("canonical_category").agg(
        F.sum("n").alias("news_total"),
        F.count(F.lit(1)).alias("sources"),
        F.sum(F.col("n") * F.col("n")).alias("sum_sq"),
        F.max("n").alias("largest"),
    )
    return totals.select(
        "canonical_category",
        "news_total",
        "sources",
        (F.col("sum_sq") / (F.col("news_total") * F.col("news_total"))).alias("hhi"),
        (F.col("largest") / F.col("news_total")).alias("top_share"),
    )


_HOST_SQL = r"NULLIF(regexp_extract({col}, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '')"
_DAY_SQL = "CAST(timezone('UTC', published_datetime) AS DATE)"

# Reference SQL (DuckDB) over a view ``news``.
CATEGORY_HOURLY_PROFILE_SQL = """
SELECT canonical_category, CAST(hour(timezone('UTC', published_datetime)) AS INTEGER) AS hour_of_day, count(*) AS news_qty,
       count(*) / sum(count(*)) OVER (PARTITION BY canonical_category) AS share
FROM news WHERE published_datetime IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_DAILY_SHARE_SQL = f"""
SELECT published_date, canonical_category, news_qty, day_total, news_qty / day_total AS share FROM (
  SELECT {_DAY_SQL} AS published_date, canonical_category, count(*) AS news_qty,
         CAST(sum(count(*)) OVER (PARTITION BY {_DAY_SQL}) AS BIGINT) AS day_total
  FROM news WHERE published_datetime IS NOT NULL GROUP BY 1, 2)
"""

CATEGORY_ROLLING_7DAY_SQL = f"""
WITH daily AS (SELECT canonical_category, {_DAY_SQL} AS d, count(*) AS qty FROM news
               WHERE published_datetime IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT canonical_category, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
        FROM daily GROUP BY 1),
filled AS (SELECT c.canonical_category, c.d AS published_date, CAST(coalesce(qty, 0) AS BIGINT) AS day_qty
           FROM cal c LEFT JOIN daily USING (canonical_category, d))
SELECT *, CAST(sum(day_qty) OVER w AS BIGINT) AS sum_7d, sum(day_qty) OVER w / 7.0 AS avg_7d
FROM filled WINDOW w AS (PARTITION BY canonical_category ORDER BY published_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CATEGORY_DAY_OVER_DAY_SQL = f"""
WITH daily AS (SELECT canonical_category, {_DAY_SQL} AS published_date, count(*) AS news_qty FROM news
               WHERE published_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.canonical_category, a.published_date, a.news_qty, CAST(coalesce(b.news_qty, 0) AS BIGINT) AS prev_qty,
       a.news_qty - coalesce(b.news_qty, 0) AS delta,
       CASE WHEN coalesce(b.news_qty, 0) = 0 THEN NULL ELSE (a.news_qty - b.news_qty) / b.news_qty END AS pct_change
FROM daily a LEFT JOIN daily b
  ON a.canonical_category = b.canonical_category AND b.published_date = a.published_date - INTERVAL 1 DAY
"""

CATEGORY_DAILY_RANK_SQL = f"""
SELECT published_date, canonical_category, news_qty,
       CAST(dense_rank() OVER (PARTITION BY published_date ORDER BY news_qty DESC) AS INTEGER) AS day_rank
FROM (SELECT {_DAY_SQL} AS published_date, canonical_category, count(*) AS news_qty FROM news
      WHERE published_datetime IS NOT NULL GROUP BY 1, 2)
"""

SOURCE_DAILY_VOLUME_SQL = f"""
SELECT {_HOST_SQL.format(col="url")} AS source_id, {_DAY_SQL} AS published_date, count(*) AS news_qty,
       count(DISTINCT canonical_category) AS categories
FROM news GROUP BY 1, 2
"""

TOP_SOURCES_PER_CATEGORY_SQL = f"""
SELECT canonical_category, rank, source_id, news_total FROM (
  SELECT canonical_category, source_id, news_total,
         CAST(row_number() OVER (PARTITION BY canonical_category ORDER BY news_total DESC, source_id ASC) AS INTEGER) AS rank
  FROM (SELECT canonical_category, {_HOST_SQL.format(col="url")} AS source_id, count(*) AS news_total
        FROM news GROUP BY 1, 2) WHERE source_id IS NOT NULL)
WHERE rank <= 5
"""

SOURCE_ACTIVITY_SPAN_SQL = f"""
SELECT {_HOST_SQL.format(col="url")} AS source_id, min(published_datetime) AS first_published,
       max(published_datetime) AS last_published, count(DISTINCT {_DAY_SQL}) AS active_days, count(*) AS news_total
FROM news GROUP BY 1
"""

SOURCE_ANOMALY_DAYS_SQL = f"""
WITH daily AS (
  SELECT {_HOST_SQL.format(col="url")} AS source_id, {_DAY_SQL} AS d, count(*) AS qty
  FROM news WHERE published_datetime IS NOT NULL GROUP BY 1, 2),
sources AS (SELECT DISTINCT source_id FROM daily WHERE source_id IS NOT NULL AND d BETWEEN DATE '{{start}}' AND DATE '{{end}}'),
cal AS (SELECT source_id, CAST(unnest(generate_series(DATE '{{start}}', DATE '{{end}}', INTERVAL 1 DAY)) AS DATE) AS d FROM sources),
filled AS (SELECT c.source_id, c.d, coalesce(qty, 0) AS qty FROM cal c LEFT JOIN daily USING (source_id, d)),
stats AS (SELECT *, avg(qty) OVER (PARTITION BY source_id) AS mean, stddev_pop(qty) OVER (PARTITION BY source_id) AS sd FROM filled)
SELECT source_id, d AS published_date, CAST(qty AS BIGINT) AS news_qty, mean, sd, (qty - mean) / sd AS z
FROM stats WHERE sd > 0 AND abs(qty - mean) > 3 * sd
"""

CATEGORY_SOURCE_CONCENTRATION_SQL = f"""
SELECT canonical_category, CAST(sum(n) AS BIGINT) AS news_total, count(*) AS sources,
       sum(n * n) / (sum(n) * sum(n)) AS hhi, max(n) / sum(n) AS top_share
FROM (SELECT canonical_category, {_HOST_SQL.format(col="url")} AS source_id, count(*) AS n FROM news GROUP BY 1, 2)
WHERE source_id IS NOT NULL GROUP BY 1
"""
