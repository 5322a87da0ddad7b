"""Properties of the load and the marts on random made-up batches."""

import os
import tempfile

import golden
from frames import diff
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.operators import marts
from newsmart.plans import load
from newsmart.sources.store import TableStore

TAGS = ["Sport", "sport", "SPORT", " sport", "Business", "Weather", "Storms", "Travel", "НАУКА", "misc", None]
TITLES = ["Cup final", "Cup final ", "Relay", "Merger", "Night train", None]
URLS = ["https://a.example/1", "https://b.example/2", "urn:uuid:1", "https://www.A.example:8443/8?x=1"]
TIMES = ["2024-01-01T10:00:00Z", "2024-01-01T23:59:59Z", "2024-01-02T08:00:00+03:00", "Mon, 01 Jan 2024 13:00:00 +0300", "unknown", None]

item = st.tuples(
    st.integers(min_value=0, max_value=3),
    st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=3)),
    st.sampled_from(TITLES),
    st.sampled_from(URLS),
    st.sampled_from(TIMES),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _store(spark):
    store = TableStore(spark, "file://" + tempfile.mkdtemp(prefix="newsmart-prop-"))
    load.start_store(store, {"category_mapping": golden.mapping_df(spark)})
    return store


def _tables(store):
    return {t: store.read(t).toPandas() for t in ["news", "uncategorized_news", "category_mapping"]}


@SETTINGS
@given(rows=st.lists(item, min_size=1, max_size=25))
def test_portion_by_portion_equals_all_at_once(spark, rows):
    raw = spark.createDataFrame(rows, schemas.RAW_NEWS)
    together = _store(spark)
    load.prepare_news(together, raw)
    stepwise = _store(spark)
    for p in range(4):
        load.prepare_news(stepwise, raw.where(F.col("portion") <= p))
    a, b = _tables(together), _tables(stepwise)
    for name in a:
        assert diff(a[name], b[name]) is None, name
    load.prepare_news(together, raw)
    assert diff(_tables(together)["news"], a["news"]) is None


@SETTINGS
@given(rows=st.lists(item, min_size=1, max_size=25), parts=st.integers(min_value=1, max_value=7))
def test_partitioning_never_changes_results_and_totals_add_up(spark, rows, parts):
    raw = spark.createDataFrame(rows, schemas.RAW_NEWS)
    one = _store(spark)
    load.prepare_news(one, raw.coalesce(1))
    many = _store(spark)
    load.prepare_news(many, raw.repartition(parts))
    assert diff(one.read("news").toPandas(), many.read("news").toPandas()) is None
    news = one.read("news")
    total = news.count()
    stat = marts.category_stat(news, golden.AS_OF).agg(F.sum("news_total")).first()[0] or 0
    week = marts.days_to_category_stat(news).agg(F.sum("news_quantity")).first()[0] or 0
    source = marts.category_to_source_stat(news, golden.AS_OF).agg(F.sum("news_total")).first()[0] or 0
    assert stat == week == source == total
