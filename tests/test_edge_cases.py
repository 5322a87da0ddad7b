"""Edge cases of the load, each on a few made-up rows."""

import datetime as dt
import json
import os

import golden
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.plans import load
from newsmart.sources.store import TableStore

UTC = dt.timezone.utc


def _store(spark, scratch, pairs=golden.DICTIONARY):
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    load.start_store(store, {"category_mapping": golden.mapping_df(spark, pairs)})
    return store


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_NEWS)


def test_untagged_copy_does_not_hide_a_tagged_one(spark, scratch):
    store = _store(spark, scratch)
    load.prepare_news(store, _raw(spark, [
        (0, [], "Cup final", "https://a.example/1", "2024-01-01T10:00:00Z"),
        (1, ["Sport"], "Cup final", "https://a.example/1", "2024-01-01T10:00:00Z"),
        (1, ["Sport"], "Cup final!", "https://a.example/1", "2024-01-01T10:00:00Z"),
    ]))
    assert store.read("news").count() == 2
    assert store.read("uncategorized_news").count() == 1


def test_tags_are_not_trimmed_and_tab_category_is_pending(spark, scratch):
    store = _store(spark, scratch, golden.DICTIONARY + [("rain", "\t")])
    load.prepare_news(store, _raw(spark, [
        (0, [" sport"], "Padded", "https://a.example/1", "2024-01-01T10:00:00Z"),
        (0, ["Rain"], "Tabbed", "https://a.example/2", "2024-01-01T10:00:00Z"),
    ]))
    assert store.read("news").count() == 0
    pending = {r["raw_category"] for r in store.read("category_mapping").where(F.col("canonical_category") == "").collect()}
    assert " sport" in pending and "rain" not in pending  # "rain" already exists (pending), so it is not added again


def test_length_limits_and_null_title(spark, scratch):
    store = _store(spark, scratch)
    run = load.prepare_news(store, _raw(spark, [
        (0, ["Sport"], "x" * 500, "https://a.example/1", "2024-01-01T10:00:00Z"),
        (0, ["Sport"], "y" * 501, "https://a.example/2", "2024-01-01T10:00:00Z"),
        (0, ["Sport"], None, "https://a.example/3", "2024-01-01T10:00:00Z"),
        (0, ["Sport"], "ok", "https://a.example/4", "2024-01-01T10:00:00Z"),
    ]))
    assert run.counts["rows_rejected"] == 2
    assert store.read("news").count() == 2
    reasons = sorted(r["reason"] for r in store.read("rejects").collect())
    assert reasons == ["null_title", "title_too_long"]


def test_earlier_copy_in_one_portion_wins(spark, scratch):
    store = _store(spark, scratch)
    load.prepare_news(store, _raw(spark, [
        (0, ["Sport"], "Relay", "https://a.example/7", "2024-01-04T01:00:00Z"),
        (0, ["Business"], "Relay", "https://a.example/7", "2024-01-04T00:00:00Z"),
        (0, ["Sport"], "Relay", "https://a.example/7", None),
    ]))
    row = store.read("news").first()
    assert row["canonical_category"] == "economy"
    assert row["published_datetime"].replace(tzinfo=UTC) == dt.datetime(2024, 1, 4, tzinfo=UTC)


def test_quoted_tag_survives_the_quarantine_round_trip(spark, scratch):
    store = _store(spark, scratch)
    tags = ['a "b"', "Ünïcode", " x "]
    load.prepare_news(store, _raw(spark, [(0, tags, "Quoted", "https://a.example/1", "2024-01-01T10:00:00Z")]))
    stored = store.read("uncategorized_news").first()["categories"]
    assert json.loads(stored) == tags
    store.replace("category_mapping", store.read("category_mapping").unionByName(
        spark.createDataFrame([(golden.md5(" x "), " x ", "misc")], schemas.CATEGORY_MAPPING)))
    load.recategorize(store)
    assert store.read("news").first()["canonical_category"] == "misc"
    assert store.read("uncategorized_news").count() == 0


def test_retry_skips_unreadable_rows_and_purges_loaded_keys(spark, scratch):
    store = _store(spark, scratch)
    key = golden.md5("Cup final_https://a.example/1")
    news = spark.createDataFrame([(key, "Cup final", "https://a.example/1", dt.datetime(2024, 1, 1, tzinfo=UTC), "sport")], schemas.NEWS)
    quarantine = spark.createDataFrame([
        (key, "Cup final", "https://a.example/1", dt.datetime(2024, 1, 1, tzinfo=UTC), '["Business"]'),
        ("k2", "Broken", "https://a.example/2", dt.datetime(2024, 1, 1, tzinfo=UTC), "{}"),
        ("k3", "Undated", "https://a.example/3", None, '["Sport"]'),
    ], schemas.UNCATEGORIZED_NEWS)
    store.replace("news", news)
    store.replace("uncategorized_news", quarantine)
    load.recategorize(store)
    assert [r["canonical_category"] for r in store.read("news").collect()] == ["sport"]
    assert sorted(r["news_hash"] for r in store.read("uncategorized_news").collect()) == ["k2", "k3"]
