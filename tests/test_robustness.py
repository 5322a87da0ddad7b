"""Inputs and interruptions that must not change results."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from newsmart import catalog, schemas
from newsmart.functions import is_json_object, parse_timestamp, tags_from_json
from newsmart.operators import trends
from newsmart.plans import export, load
from newsmart.sources.store import TableStore
from newsmart.streaming import ingest

UTC = dt.timezone.utc
MAPPING = [("h1", "sport", "sport")]


def _store(spark, folder):
    store = TableStore(spark, os.path.join(folder, "store"))
    mapping = spark.createDataFrame(MAPPING, "raw_category_hash string, raw_category string, canonical_category string")
    return load.start_store(store, {"category_mapping": mapping})


def _line(title):
    return json.dumps({"Categories": ["sport"], "Title": title, "Url": f"https://a.example/{title}", "PublishedDateTime": "2024-01-05T10:00:00Z"})


def test_times_with_any_fraction_and_only_real_weekdays(spark):
    instant = dt.datetime(2024, 1, 5, 10, 0, 0, 123456)
    cases = {
        "2024-01-05T10:00:00.1234567Z": instant,
        "2024-01-05T10:00:00.123456999999999Z": instant,
        "2024-01-05T13:00:00.123456+03:00": instant,
        "Fri, 05 Jan 2024 10:00:00 GMT": instant.replace(microsecond=0),
        "Xyz, 05 Jan 2024 10:00:00 GMT": None,
        "Fri,05 Jan 2024 10:00:00 GMT": None,
        "2024-01-05T10:00:00.Z": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_timestamp("t").cast("string").alias("p")).collect()
    assert {r.t: r.p for r in rows} == {t: v and v.isoformat(" ").rstrip("0") if v and v.microsecond else v and v.isoformat(" ") for t, v in cases.items()}


def test_only_whole_json_values_are_read(spark):
    objects = {'{"a":1}': True, ' {"a":1}\t\r': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1}{"b":2}': False, '{"a":1} x}': False, '{"a":1': False,
               '{},"x":1': False, "[1]": False, "1": False, "": False, '{"a":"}"}': True, None: False}
    rows = spark.createDataFrame([(t,) for t in objects], "t string").select("t", is_json_object("t").alias("o")).collect()
    assert {r.t: r.o for r in rows} == objects
    lists = {'["a"]': ["a"], "[]": [], '["a"] x': None, '["a"]["b"]': None, '["a", "b" ]\n': ["a", "b"], '["a"b"]': None, "{}": None}
    rows = spark.createDataFrame([(t,) for t in lists], "t string").select("t", tags_from_json("t").alias("l")).collect()
    assert {r.t: r.l for r in rows} == lists


def test_files_of_one_portion_that_arrive_apart_are_both_loaded(spark, scratch):
    landing, store = os.path.join(scratch, "landing"), _store(spark, scratch)
    os.makedirs(landing)
    for name, title in (("6_news", "one"), ("6_news.more", "two"), ("²_news", "three")):
        with open(os.path.join(landing, name), "w") as f:
            f.write(_line(title) + "\n")
        ingest.start_landing_load(spark, landing, store, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert sorted(r.title for r in store.read("news").collect()) == ["one", "two"]


def test_rerun_of_a_stopped_load_records_rejects_once(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    raw = spark.createDataFrame([(1, ["sport"], None, "u", None), (1, ["sport"], None, "u", None), (1, ["sport"], "t", "u", None)], schemas.RAW_NEWS)
    with monkeypatch.context() as broken:
        broken.setattr(load, "append_news", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load.prepare_news(store, raw)
    load.prepare_news(store, raw)
    assert store.read("rejects").count() == 2
    assert store.read("news").count() == 1


def test_export_keeps_empty_categories(spark, scratch):
    rows = [(c or "none", "t", "u", None, c) for c in ("", "sport", None)]
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    store = TableStore(spark, scratch)
    export.export_news(news, store)
    assert {r.canonical_category for r in export.read_export(store).collect()} == {"", "sport", None}


def test_streams_read_tables_that_are_folders(spark, data_dir, scratch):
    news = spark.read.parquet(os.path.join(data_dir, "sf0.001", "news.parquet"))
    news.repartition(3).write.parquet(os.path.join(scratch, "news.parquet"))
    counted = catalog.stream_category_day_counts(spark, scratch)
    assert counted.agg(F.sum("news_qty")).first()[0] == news.count()


def test_date_ranges_reach_the_scan(spark, data_dir):
    news = spark.read.parquet(os.path.join(data_dir, "sf0.001", "news.parquet"))
    for report in (trends.source_anomaly_days(news, dt.date(2024, 1, 1), dt.date(2024, 1, 31)), trends.daily_volume_forecast(news, "2024-02-01T00:30:00Z")):
        assert "GreaterThanOrEqual(published_datetime" in report._jdf.queryExecution().executedPlan().toString()


def test_a_store_starts_from_a_folder_without_writing_to_it(spark, scratch):
    given = os.path.join(scratch, "given.parquet")
    spark.range(3).write.parquet(given)
    before = sorted(os.listdir(given))
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.adopt("t", given)
    assert store.read("t").count() == 3
    store.append("t", spark.range(2))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(1))
    assert store.read("t").count() == 1 and sorted(os.listdir(given)) == before
