import datetime as dt

import golden
from frames import diff
from pyspark.sql import functions as F

from newsmart.operators import dictionary, marts
from newsmart.plans import load, refresh
from newsmart.sources.store import TableStore


def _marts_match_full_rebuild(store):
    news = store.read("news")
    published = {n: store.read(n).toPandas() for n in refresh.MART_NAMES}
    assert diff(published["category_stat"], marts.category_stat(news, golden.AS_OF).toPandas()) is None
    assert diff(published["days_to_category_stat"], marts.days_to_category_stat(news).toPandas()) is None
    assert diff(published["category_to_source_stat"], marts.category_to_source_stat(news, golden.AS_OF).toPandas()) is None


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    store = TableStore(spark, "file://" + scratch)
    load.start_store(store, {"category_mapping": golden.mapping_df(spark)})
    raw = golden.raw_df(spark)
    load.prepare_news(store, raw.where(F.col("portion") == 0))
    _, files = refresh.refresh_marts_incremental(store, golden.AS_OF)
    assert files >= 1
    _marts_match_full_rebuild(store)

    load.prepare_news(store, raw)
    _, added = refresh.refresh_marts_incremental(store, golden.AS_OF)
    assert 0 < added
    _marts_match_full_rebuild(store)

    assignments = spark.createDataFrame([("weather", "nature")], "tag string, category string")
    store.replace("category_mapping", dictionary.fill_pending(store.read("category_mapping"), assignments))
    load.recategorize(store)
    refresh.refresh_marts_incremental(store, golden.AS_OF)
    _marts_match_full_rebuild(store)

    # Nothing new: nothing aggregated, same marts.
    _, none = refresh.refresh_marts_incremental(store, golden.AS_OF)
    assert none == 0
    _marts_match_full_rebuild(store)

    # A compacted fact table invalidates the manifest; the counts are rebuilt.
    store.compact("news")
    _, rebuilt = refresh.refresh_marts_incremental(store, golden.AS_OF)
    assert rebuilt >= 1
    _marts_match_full_rebuild(store)
    assert dt.date(2024, 1, 1) in {r["max_news_day"] for r in store.read("category_stat").collect()}
