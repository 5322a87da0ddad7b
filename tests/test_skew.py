"""A key, source or story holding a third of all rows must not change results."""

import datetime as dt

import pandas as pd

from newsmart.operators import categorize as cat
from newsmart.operators import graph, marts, trends

UTC = dt.timezone.utc


def _raw(spark, n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # Made-up hot story: re-served a thousand times with different tags and times.
            rows.append((i % 7, ["Sport"] if i % 2 else ["football", "x"], "Hot story", "https://hot.example/1", f"2024-01-{1 + i % 28:02d}T10:00:00Z"))
        else:
            rows.append((i % 7, ["sport"], f"story {i}", f"https://s{i % 11}.example/{i}", "2024-01-05T10:00:00Z"))
    return spark.createDataFrame(rows, "portion int, Categories array<string>, Title string, Url string, PublishedDateTime string")


def test_hot_key_first_copy_wins(spark):
    mapping = spark.createDataFrame([("h1", "sport", "sport"), ("h2", "football", "soccer")], "raw_category_hash string, raw_category string, canonical_category string")
    staged = cat.stage_items(_raw(spark), mapping)
    got = cat.news_candidates(staged).toPandas().set_index("news_hash")
    hot = got[got.title == "Hot story"]
    assert len(hot) == 1
    # The earliest portion, then the earliest time, then the smallest tag JSON wins.
    assert hot.iloc[0].published_datetime.day == 1
    assert hot.iloc[0].canonical_category == "soccer"
    assert len(got) == 1 + 2000


def test_hot_source_marts_and_clusters(spark):
    rows = []
    for i in range(3000):
        host = "hot.example" if i % 3 == 0 else f"s{i % 11}.example"
        rows.append((f"h{i:05d}", f"title {i}", f"https://{host}/{i if i % 3 else 'same'}", dt.datetime(2024, 1, 1 + i % 28, 10, tzinfo=UTC), "c" if i % 2 else "d"))
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    pdf = pd.DataFrame(rows, columns=news.columns)
    source = marts.category_to_source_stat(news, "2024-01-29T00:30:00Z").toPandas()
    assert source[source.source_id == "hot.example"].news_total.sum() == 1000
    assert source.news_total.sum() == len(pdf)
    clusters = graph.story_clusters(news).toPandas()
    assert len(clusters) == 1000 and clusters.cluster_size.eq(1000).all() and clusters.cluster_id.nunique() == 1
    top = trends.top_sources_per_category(news).toPandas()
    assert set(top[top["rank"] == 1].source_id) == {"hot.example"}


def test_long_chain_of_stories_is_one_cluster(spark):
    """Rows i and i + 1 share a URL or a title in turn, so only the whole chain joins them."""
    day = dt.datetime(2024, 1, 5, 10, tzinfo=UTC)
    rows = [(f"h{i:03d}", f"title {(i + 1) // 2}", f"https://s.example/{i // 2}", day, "c") for i in range(230)]
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    clusters = graph.story_clusters(news).toPandas()
    assert len(clusters) == 230
    assert set(clusters.cluster_id) == {"h000"} and set(clusters.cluster_size) == {230}
