"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest
from frames import diff

from newsmart import catalog
from newsmart.operators import audits, dictionary, marts, trends

LAST_DAY = marts.last_day_of(catalog.REPORT_AS_OF).isoformat()
START, END = (d.isoformat() for d in catalog.ANOMALY_WINDOW)

CASES = {
    "category_stat": marts.CATEGORY_STAT_SQL.format(last_day=LAST_DAY),
    "days_to_category_stat": marts.DAYS_TO_CATEGORY_STAT_SQL,
    "category_to_source_stat": marts.CATEGORY_TO_SOURCE_STAT_SQL.format(last_day=LAST_DAY),
    "category_daily_count": marts.CATEGORY_DAILY_COUNT_SQL,
    "category_source_day_counts": marts.CATEGORY_SOURCE_DAY_COUNTS_SQL,
    "last_day_filter": marts.LAST_DAY_FILTER_SQL.format(last_day=LAST_DAY),
    "weekday_sort": marts.WEEKDAY_SORT_SQL,
    "mart_preview": marts.MART_PREVIEW_SQL.format(last_day=LAST_DAY),
    "mapping_active": audits.MAPPING_ACTIVE_SQL,
    "mapping_audit": audits.MAPPING_AUDIT_SQL,
    "tag_normalize": audits.TAG_NORMALIZE_SQL,
    "validate_rows": audits.VALIDATE_ROWS_SQL,
    "raw_distinct": audits.RAW_DISTINCT_SQL,
    "quarantine_resolved": audits.QUARANTINE_RESOLVED_SQL,
    "quarantine_purge": audits.QUARANTINE_PURGE_SQL,
    "news_hash": audits.NEWS_HASH_SQL,
    "url_host": audits.URL_HOST_SQL,
    "incremental_load": audits.INCREMENTAL_LOAD_SQL,
    "news_key_audit": audits.NEWS_KEY_AUDIT_SQL,
    "title_changes": audits.TITLE_CHANGES_SQL,
    "refetch_duplicates": audits.REFETCH_DUPLICATES_SQL,
    "category_hourly_profile": trends.CATEGORY_HOURLY_PROFILE_SQL,
    "category_daily_share": trends.CATEGORY_DAILY_SHARE_SQL,
    "category_rolling_7day": trends.CATEGORY_ROLLING_7DAY_SQL,
    "category_day_over_day": trends.CATEGORY_DAY_OVER_DAY_SQL,
    "category_daily_rank": trends.CATEGORY_DAILY_RANK_SQL,
    "source_daily_volume": trends.SOURCE_DAILY_VOLUME_SQL,
    "top_sources_per_category": trends.TOP_SOURCES_PER_CATEGORY_SQL,
    "source_activity_span": trends.SOURCE_ACTIVITY_SPAN_SQL,
    "source_anomaly_days": trends.SOURCE_ANOMALY_DAYS_SQL.format(start=START, end=END),
    "category_total": marts.CATEGORY_TOTAL_SQL,
    "category_daily_average": marts.CATEGORY_DAILY_AVERAGE_SQL,
    "category_last_day": marts.CATEGORY_LAST_DAY_SQL.format(last_day=LAST_DAY),
    "category_peak_day": marts.CATEGORY_PEAK_DAY_SQL,
    "category_weekday_count": marts.DAYS_TO_CATEGORY_STAT_SQL,
    "source_total": marts.SOURCE_TOTAL_SQL,
    "source_last_day": marts.SOURCE_LAST_DAY_SQL.format(last_day=LAST_DAY),
    "category_metrics_join": marts.CATEGORY_STAT_SQL.format(last_day=LAST_DAY),
    "source_metrics_join": marts.CATEGORY_TO_SOURCE_STAT_SQL.format(last_day=LAST_DAY),
    "category_source_concentration": trends.CATEGORY_SOURCE_CONCENTRATION_SQL,
    "tag_first_seen": dictionary.TAG_FIRST_SEEN_SQL,
}

TABLES = ["news", "raw_news", "uncategorized_news", "category_mapping", "portion_log"]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, "sf0.01", f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    got = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    expected = duck.execute(CASES[name]).df()
    assert diff(got, expected) is None, diff(got, expected)
