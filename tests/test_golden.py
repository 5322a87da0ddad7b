import datetime as dt

import golden
from frames import diff
import pandas as pd
from pyspark.sql import functions as F

from newsmart.operators import dictionary, marts
from newsmart.plans import load
from newsmart.sources.store import TableStore


def _titles(df, col="title"):
    return sorted(r[0] for r in df.select(col).collect())


def test_golden_load_retry_and_marts(spark, scratch):
    store = TableStore(spark, scratch)
    run = load.initial_load(store, golden.raw_df(spark), golden.mapping_df(spark), now=dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    news = store.read("news")
    assert _titles(news) == sorted(
        ["Cup final", "Marathon", "Relay", "Coach's plan", "Rates up", "Merger", "Новый спутник"]
    )
    cup = news.where(F.col("title") == "Cup final").first()
    assert cup["canonical_category"] == "sport"
    assert _titles(store.read("uncategorized_news")) == sorted(["Gale warning", "No tags", "Night train"])
    pending = store.read("category_mapping").where(F.col("canonical_category") == "")
    assert sorted(r[0] for r in pending.select("raw_category").collect()) == ["storms", "travel", "weather"]
    assert run.counts["rows_read"] == 11 and run.counts["news_added"] == 7 and run.counts["quarantine_added"] == 3
    assert run.counts["tags_registered"] == 2

    # A second load reads nothing new.
    again = load.prepare_news(store, golden.raw_df(spark))
    assert again.counts["rows_read"] == 0 and store.read("news").count() == 7

    # A person maps "weather"; the retry moves the gale warning.
    assignments = spark.createDataFrame([("weather", "nature")], "tag string, category string")
    store.replace("category_mapping", dictionary.fill_pending(store.read("category_mapping"), assignments))
    load.recategorize(store)
    assert store.read("news").count() == 8
    assert _titles(store.read("uncategorized_news")) == sorted(["No tags", "Night train"])

    news = store.read("news")
    stat = marts.category_stat(news, golden.AS_OF).toPandas()
    expected = pd.DataFrame(
        [
            ("economy", 2, 1.0, dt.date(2024, 1, 1), 1),
            ("nature", 1, 1.0, dt.date(2024, 1, 2), 0),
            ("science", 1, 1.0, dt.date(2024, 1, 3), 0),
            ("sport", 4, 4 / 3, dt.date(2024, 1, 1), 1),
        ],
        columns=list(stat.columns),
    )
    assert diff(stat, expected) is None
    week = marts.days_to_category_stat(news).toPandas()
    expected_week = pd.DataFrame(
        [
            ("science", "Wed", 1),
            ("nature", "Tue", 1),
            ("economy", "Thu", 1),
            ("sport", "Thu", 1),
            ("economy", "Mon", 1),
            ("sport", "Mon", 2),
            ("sport", "Fri", 1),
        ],
        columns=list(week.columns),
    )
    assert diff(week, expected_week) is None
    source = marts.category_to_source_stat(news, golden.AS_OF).toPandas()
    expected_source = pd.DataFrame(
        [
            ("a.example", "nature", 0, 1),
            ("a.example", "sport", 1, 2),
            ("b.example", "economy", 1, 2),
            ("b.example", "sport", 0, 2),
            ("www.a.example", "science", 0, 1),
        ],
        columns=list(source.columns),
    )
    assert diff(source, expected_source) is None


def test_marts_from_shared_counts_equal_direct_marts(spark, scratch):
    from newsmart.plans import refresh

    store = TableStore(spark, scratch)
    load.initial_load(store, golden.raw_df(spark), golden.mapping_df(spark))
    news = store.read("news")
    published = refresh.refresh_marts(news, golden.AS_OF, store)
    assert diff(published["category_stat"].toPandas(), marts.category_stat(news, golden.AS_OF).toPandas()) is None
    assert diff(published["days_to_category_stat"].toPandas(), marts.days_to_category_stat(news).toPandas()) is None
    assert (
        diff(
            published["category_to_source_stat"].toPandas(),
            marts.category_to_source_stat(news, golden.AS_OF).toPandas(),
        )
        is None
    )


def test_category_stat_null_day_and_ties(spark):
    rows = [
        ("h1", "t", "https://a.example/1", dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc), "c"),
        ("h2", "t", "https://a.example/2", dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc), "c"),
        ("h3", "t", "https://a.example/3", None, "c"),
        ("h4", "t", "https://a.example/4", None, "c"),
        ("h5", "t", "https://a.example/5", dt.datetime(2024, 1, 3, 2, tzinfo=dt.timezone.utc), "d"),
        ("h6", "t", "https://a.example/6", dt.datetime(2024, 1, 2, 2, tzinfo=dt.timezone.utc), "d"),
        ("h7", "t", "urn:uuid:1", None, "e"),
    ]
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    stat = {r["canonical_category"]: r for r in marts.category_stat(news, "2024-01-02T00:30:00Z").collect()}
    assert stat["c"]["news_total"] == 4 and stat["c"]["news_average_per_day"] == 2.0
    assert stat["c"]["max_news_day"] == dt.date(2024, 1, 1) and stat["c"]["news_total_last_day"] == 2
    assert stat["d"]["max_news_day"] == dt.date(2024, 1, 2)
    assert stat["e"]["max_news_day"] is None
    week = marts.days_to_category_stat(news).where(F.col("canonical_category") == "c").collect()
    assert sorted((r["day_of_week"] or "", r["news_quantity"]) for r in week) == [("", 2), ("Mon", 2)]
    source = marts.category_to_source_stat(news, "2024-01-02T00:30:00Z").where(F.col("source_id").isNull()).collect()
    assert [(r["canonical_category"], r["news_total"]) for r in source] == [("e", 1)]


def test_join_forms_equal_single_scan_marts(spark, data_dir):
    import os

    for folder in ["sf0.01", "odd"]:
        news = spark.read.parquet(os.path.join(data_dir, folder, "news.parquet"))
        as_of = "2024-04-01T00:30:00Z"
        assert diff(marts.category_stat_by_joins(news, as_of).toPandas(), marts.category_stat(news, as_of).toPandas()) is None
        assert (
            diff(marts.category_to_source_stat_by_joins(news, as_of).toPandas(), marts.category_to_source_stat(news, as_of).toPandas())
            is None
        )


def test_sql_views_expose_store_tables(spark, data_dir):
    import os

    from newsmart import catalog

    got = {r["table_name"]: r["row_count"] for r in catalog.sql_views(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert got["news"] == spark.read.parquet(os.path.join(data_dir, "sf0.001", "news.parquet")).count()
    assert set(got) == {"news", "uncategorized_news", "category_mapping", "portion_log"}


def test_weekday_sort_display_order(spark, data_dir):
    import os

    news = spark.read.parquet(os.path.join(data_dir, "sf0.01", "news.parquet"))
    rows = marts.weekday_sort(marts.days_to_category_stat(news)).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    days = [r["day_of_week"] for r in rows]
    seen = [d for i, d in enumerate(days) if d is not None and (i == 0 or days[i - 1] != d)]
    assert seen == marts.WEEKDAY_DISPLAY_ORDER
    assert days[-1] is None


def test_report_instant_follows_the_session_setting(spark, data_dir):
    import os

    from newsmart import catalog

    folder = os.path.join(data_dir, "sf0.01")
    news = spark.read.parquet(os.path.join(folder, "news.parquet"))
    spark.conf.set("newsmart.report.asOf", "2024-03-16T00:30:00Z")
    try:
        got = catalog.last_day_filter(spark, folder).count()
    finally:
        spark.conf.unset("newsmart.report.asOf")
    expected = marts.last_day_filter(news, "2024-03-16T00:30:00Z").count()
    assert got == expected and got != catalog.last_day_filter(spark, folder).count()
