"""The daily run end to end, fetching made-up feed documents from local files."""

import datetime as dt
import os

import golden
from pyspark.sql import functions as F

from newsmart import schemas
from newsmart.operators import marts
from newsmart.plans import daily, load
from newsmart.sources.store import TableStore

# Made-up feed documents: an RSS feed, an Atom feed and a cut-off one.
RSS = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0"><channel><title>A</title>
  <item>
    <guid isPermaLink="true">https://a.example/1</guid><link>https://a.example/other</link>
    <title><![CDATA[Cup final]]></title><category domain="d">Football</category>
    <pubDate>Mon, 01 Jan 2024 13:00:00 +0300</pubDate>
  </item>
  <item>
    <link>https://a.example/5</link><title>No tags</title>
    <pubDate>Tue, 02 Jan 2024 09:00:00 GMT</pubDate>
  </item>
</channel></rss>"""

ATOM = """<feed xmlns="http://www.w3.org/2005/Atom"><entry>
  <id>https://b.example/2</id><title type="text">Rates up</title>
  <category term="Local"/><category term="BUSINESS"/><category term="Sport"/>
  <published>2024-01-01T11:00:00Z</published>
</entry></feed>"""


def test_daily_refresh_from_file_feeds(spark, scratch):
    paths = {}
    for name, body in [("a.xml", RSS), ("b.xml", ATOM), ("broken.xml", RSS[:120])]:
        paths[name] = os.path.join(scratch, name)
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(body)
    feed_list = spark.createDataFrame([("file://" + p,) for p in paths.values()], "feed_url string")
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    load.start_store(store, {"category_mapping": golden.mapping_df(spark)})
    earlier = spark.createDataFrame([], schemas.RAW_NEWS)
    summary = daily.daily_refresh(
        spark, store, "file://" + os.path.join(scratch, "landing"), earlier, golden.AS_OF, feed_list=feed_list
    )
    steps = {(r["step"], r["metric"]): r["value"] for r in summary.collect()}
    assert steps[("collect_feeds", "portion")] == 0
    assert steps[("collect_feeds", "items")] == 3
    assert steps[("collect_feeds", "failed_fetches")] == 1
    news = store.read("news")
    assert sorted(r["title"] for r in news.collect()) == ["Cup final", "Rates up"]
    assert sorted(r["title"] for r in store.read("uncategorized_news").collect()) == ["No tags"]
    stat = {r["canonical_category"]: r for r in store.read("category_stat").collect()}
    assert stat["sport"]["news_total"] == 1 and stat["economy"]["news_total"] == 1
    assert stat["sport"]["max_news_day"] == dt.date(2024, 1, 1)
    assert store.read("portion_log").where(F.col("loaded_at").isNotNull()).count() == 1
    again = daily.daily_refresh(
        spark, store, "file://" + os.path.join(scratch, "landing"), earlier, golden.AS_OF, feed_list=feed_list,
        compact_over_files=0,
    )
    again_steps = {(r["step"], r["metric"]): r["value"] for r in again.collect()}
    assert again_steps[("collect_feeds", "portion")] == 1
    assert again_steps[("prepare_news", "news_added")] == 0
    assert again_steps[("compact", "news_compacted")] == 1
    assert store.read("news").count() == 2
    assert marts.category_stat(store.read("news"), golden.AS_OF).count() == 2


def test_daily_refresh_loads_a_portion_left_by_a_stopped_run(spark, scratch):
    from newsmart.plans import collect

    path = os.path.join(scratch, "a.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(RSS)
    feed_list = spark.createDataFrame([("file://" + path,)], "feed_url string")
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    load.start_store(store, {"category_mapping": golden.mapping_df(spark)})
    landing_dir = "file://" + os.path.join(scratch, "landing")
    # A run that landed its portion and stopped before loading it.
    collect.collect_feeds(spark, feed_list, landing_dir, store)
    atom = os.path.join(scratch, "b.xml")
    with open(atom, "w", encoding="utf-8") as f:
        f.write(ATOM)
    earlier = spark.createDataFrame([], schemas.RAW_NEWS)
    daily.daily_refresh(spark, store, landing_dir, earlier, golden.AS_OF,
                        feed_list=spark.createDataFrame([("file://" + atom,)], "feed_url string"))
    assert sorted(r["title"] for r in store.read("news").collect()) == ["Cup final", "Rates up"]
