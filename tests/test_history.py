"""Reports that look back, on a few made-up rows."""

import datetime as dt
import os

import duckdb
import pandas as pd
from frames import diff

from newsmart import catalog
from newsmart.operators import history

D = dt.date
STAT = "canonical_category string, news_total long, news_average_per_day double, max_news_day date, news_total_last_day long"


def test_last_week_is_the_latest_snapshot_old_enough(spark):
    today = spark.createDataFrame([("a", 10, 1.0, D(2024, 3, 1), 1), ("new", 2, 1.0, None, 0)], STAT)
    rows = [(day, c, n, 1.0, None, 0) for day, c, n in ((D(2024, 3, 20), "a", 1), (D(2024, 3, 23), "a", 7), (D(2024, 3, 23), "old", 3), (D(2024, 3, 26), "a", 9))]
    earlier = spark.createDataFrame(rows, "snapshot_date date, " + STAT)
    got = {r.canonical_category: (r.prev_date, r.news_total, r.prev_news_total, r.total_change) for r in history.compare_with_last_week(today, earlier, D(2024, 4, 1)).collect()}
    day = D(2024, 3, 23)
    assert got == {"a": (day, 10, 7, 3), "new": (day, 2, None, 2), "old": (day, None, 3, -3)}
    assert history.compare_with_last_week(today, earlier, D(2024, 3, 21)).where("prev_date is not null or prev_news_total is not null").count() == 0


def test_lead_and_lag(spark):
    at = lambda minute: dt.datetime(2024, 1, 5, 10, minute, tzinfo=dt.timezone.utc)
    rows = [("T", "https://b/1", at(0)), (" t ", "https://a/1", at(0)), ("t", "https://c/1", at(3)), ("t", "https://c/2", at(9)), ("alone", "https://a/2", at(0)), ("t", "https://a/3", None)]
    news = spark.createDataFrame(rows, "title string, url string, published_datetime timestamp")
    got = sorted((r.leader, r.follower, r.stories, r.mean_lag_seconds) for r in history.source_lead_lag(news).collect())
    assert got == [("a", "b", 1, 0.0), ("a", "c", 1, 180.0)]


def test_every_loaded_item_has_a_place(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = catalog.load_reconciliation(spark, folder).toPandas()
    for name in ("raw_news", "portion_log", "news", "uncategorized_news"):
        duckdb.sql(f"create or replace view {name} as from '{folder}/{name}.parquet'")
    expected = duckdb.sql("""
        with items as (select distinct portion, Title, Url from raw_news semi join (from portion_log where loaded_at is not null) using (portion)),
        placed as (select portion, case when Title is null or Url is null or length(Title) > 500 or length(Url) > 500 then 'r'
            when md5(Title || '_' || Url) in (select news_hash from news) then 'n' when md5(Title || '_' || Url) in (select news_hash from uncategorized_news) then 'q' else 'm' end as p from items)
        select portion, count(*) as items, count(*) filter (p = 'r') as rejected, count(*) filter (p = 'n') as in_news, count(*) filter (p = 'q') as in_quarantine, count(*) filter (p = 'm') as missing
        from placed group by portion""").df()
    assert diff(got, expected) is None


def test_recategorized_news_is_stable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once = catalog.recategorize_news(spark, folder)
    raw, mapping = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("raw_news", "category_mapping"))
    again = history.recategorize_news(once.drop("previous_category"), raw, mapping)
    assert again.where("canonical_category != previous_category").count() == 0
    assert once.count() == spark.read.parquet(os.path.join(folder, "news.parquet")).count() and once.where("canonical_category != previous_category").count() > 0


def test_fetch_latency(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = catalog.feed_fetch_latency(spark, folder).toPandas().set_index("feed_url")
    fetches, log = (pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in ("feed_fetches", "fetch_log"))
    for url, rows in fetches.merge(log, on="fetch_id").groupby("feed_url"):
        timed = sorted(rows.duration_ms.dropna())
        assert got.loc[url].timed_fetches == len(timed)
        if timed:
            assert got.loc[url].p95_ms == next(d for i, d in enumerate(timed, 1) if 100 * i >= 95 * len(timed))
            assert abs(got.loc[url].timeout_share - sum(d >= 30000 for d in timed) / len(timed)) < 1e-12
