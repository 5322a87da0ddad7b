import datetime as dt
import email.utils
import os
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsmart.sources import feeds

ATOM = "{http://www.w3.org/2005/Atom}"


def _utc_text(text):
    if text is None:
        return None
    text = text.strip()
    try:
        if text[:4].isdigit():
            d = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        else:
            d = email.utils.parsedate_to_datetime(text)
    except (ValueError, TypeError):
        return None
    return d.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _items(body):
    """Entries of one document by the standard-library parser, or None if it is no feed."""
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []
    if root.tag == "rss":
        for it in root.iter("item"):
            guid = it.findtext("guid")
            out.append(
                (
                    [c.text or "" for c in it.findall("category")],
                    it.findtext("title"),
                    guid if guid is not None else it.findtext("link"),
                    _utc_text(it.findtext("pubDate")),
                )
            )
        return out
    if root.tag == ATOM + "feed":
        for e in root.iter(ATOM + "entry"):
            out.append(
                (
                    [c.get("term") for c in e.findall(ATOM + "category")],
                    e.findtext(ATOM + "title"),
                    e.findtext(ATOM + "id"),
                    _utc_text(e.findtext(ATOM + "published")),
                )
            )
        return out
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_feed_items_and_errors_match_standard_parser(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "feed_fetches.parquet")
    fetches = spark.read.parquet(path)
    pdf = pd.read_parquet(path)
    expected, failed = [], {}
    for fid, body in zip(pdf.fetch_id, pdf.body):
        items = _items(body)
        if items is None:
            failed[int(fid)] = "fetch_failed" if body is None else "not_a_feed"
            continue
        for pos, (c, t, u, p) in enumerate(items, 1):
            expected.append((int(fid), pos, tuple(c), t, u, p))
    got = [
        (r["fetch_id"], r["position"], tuple(r["Categories"]), r["Title"], r["Url"], r["PublishedDateTime"])
        for r in feeds.feed_items(fetches).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    errors = {r["fetch_id"]: r["reason"] for r in feeds.fetch_errors(fetches).collect()}
    assert errors == failed


def test_made_up_documents(spark):
    # Made-up feed documents: one RSS, one Atom, one cut off, one HTML page, one empty feed.
    rss = (
        '<?xml version="1.0" encoding="UTF-8"?><rss version="2.0"><channel><title>A</title>'
        '<item><guid isPermaLink="true">https://a.example/1</guid><link>https://a.example/other</link>'
        '<title><![CDATA[Cup final]]></title><category domain="d">Football</category>'
        "<pubDate>Mon, 01 Jan 2024 13:00:00 +0300</pubDate></item>"
        "<item><link>https://a.example/5</link><title>No tags &amp; more</title></item></channel></rss>"
    )
    atom = (
        '<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>https://b.example/2</id><title type="text">Rates up</title>'
        '<category term="Local"/><category term="BUSINESS"/><published>2024-01-01T11:00:00Z</published></entry></feed>'
    )
    rows = [(1, "u1", rss), (2, "u2", atom), (3, "u3", rss[:150]), (4, "u4", "<html><body>oops</body></html>"),
            (5, "u5", '<rss version="2.0"><channel><title>e</title></channel></rss>'), (6, "u6", None)]
    df = spark.createDataFrame(rows, "fetch_id long, feed_url string, body string").selectExpr("*", "200 AS http_status")
    items = sorted((r["fetch_id"], r["position"], list(r["Categories"]), r["Title"], r["Url"], r["PublishedDateTime"]) for r in feeds.feed_items(df).collect())
    assert items == [
        (1, 1, ["Football"], "Cup final", "https://a.example/1", "2024-01-01T10:00:00Z"),
        (1, 2, [], "No tags & more", "https://a.example/5", None),
        (2, 1, ["Local", "BUSINESS"], "Rates up", "https://b.example/2", "2024-01-01T11:00:00Z"),
    ]
    errors = sorted((r["fetch_id"], r["reason"]) for r in feeds.fetch_errors(df).collect())
    assert errors == [(3, "not_a_feed"), (4, "not_a_feed"), (6, "fetch_failed")]


def test_fetch_from_files_survives_a_broken_feed(spark, scratch):
    good = os.path.join(scratch, "good.xml")
    with open(good, "w", encoding="utf-8") as f:
        f.write('<rss version="2.0"><channel><item><title>t</title><link>https://a.example/1</link></item></channel></rss>')
    listed = spark.createDataFrame([("file://" + good,), ("file://" + os.path.join(scratch, "missing.xml"),)], "feed_url string")
    got = {r["feed_url"]: r for r in feeds.fetch_feeds(listed, partitions=2, timeout=5).collect()}
    assert got["file://" + good]["body"].startswith("<rss")
    assert got["file://" + os.path.join(scratch, "missing.xml")]["body"] is None


def test_union_items_keeps_one_copy_of_equal_items(spark):
    # Made-up items from two feeds; the second repeats one of the first exactly.
    a = spark.createDataFrame([(["x"], "t", "u1", None), (["x", "y"], "t", "u2", "2024-01-01T00:00:00Z")], "Categories array<string>, Title string, Url string, PublishedDateTime string")
    b = spark.createDataFrame([(["x"], "t", "u1", None), (["y", "x"], "t", "u2", "2024-01-01T00:00:00Z")], "Categories array<string>, Title string, Url string, PublishedDateTime string")
    assert feeds.union_items(a, b).count() == 3


def test_fetch_decodes_by_the_declared_charset(spark, scratch):
    # Made-up Russian feed stored in windows-1251, declared only in the XML prolog.
    body = '<?xml version="1.0" encoding="windows-1251"?><rss version="2.0"><channel><item><title>Новости</title><link>https://a.example/1</link><category>Наука</category></item></channel></rss>'
    path = os.path.join(scratch, "cp1251.xml")
    with open(path, "wb") as f:
        f.write(body.encode("windows-1251"))
    fetched = feeds.fetch_feeds(spark.createDataFrame([("file://" + path,)], "feed_url string"), timeout=5)
    row = fetched.first()
    assert "Новости" in row["body"]
    items = feeds.feed_items(fetched.withColumn("fetch_id", F.lit(1).cast("long"))).collect()
    assert [(r["Title"], list(r["Categories"])) for r in items] == [("Новости", ["Наука"])]


RSS_FEED = '<rss version="2.0"><channel><title>t</title><item><title>A</title><link>u</link><pubDate> Fri, 05 Jan 2024 10:00:00 GMT\n</pubDate></item></channel></rss>'
ATOM_FEED = '<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>u</id><title>A</title><published>2024-01-05T10:00:00Z</published></entry></feed>'
PREFIXED_FEED = ATOM_FEED.replace("<", "<a:").replace("<a:/", "</a:").replace("xmlns=", "xmlns:a=")


def test_every_well_formed_feed_is_read(spark):
    """Made-up documents: what may stand around the root element, and what is no feed."""
    around = ["{}\n", "{}\r\n\t ", "{}<!-- end -->", "{}\n<?done yes?>\n", '<?xml version="1.0"?>\n<?xml-stylesheet href="x"?>{}', "<!-- a - b -->\n{}", "\ufeff{}"]
    good = [shape.format(feed) for feed in (RSS_FEED, ATOM_FEED, PREFIXED_FEED) for shape in around]
    bad = [RSS_FEED[:-3], RSS_FEED + "</html>", ATOM_FEED.replace("2005/Atom", "2005/Other"), "<feed><entry/></feed>", "<html>\n</html>\n", RSS_FEED.replace("</item>", "")]
    rows = [(i, body) for i, body in enumerate(good + bad)]
    fetches = spark.createDataFrame(rows, "fetch_id long, body string").selectExpr("*", "'f' as feed_url", "200 as http_status", "now() as fetched_at")
    items = {r.fetch_id: r for r in feeds.feed_items(fetches).collect()}
    assert sorted(items) == list(range(len(good)))
    assert {(r.Title, r.Url, r.PublishedDateTime) for r in items.values()} == {("A", "u", "2024-01-05T10:00:00Z")}
    assert sorted(r.fetch_id for r in feeds.fetch_errors(fetches).collect()) == list(range(len(good), len(rows)))


def test_long_bodies_are_classified(spark):
    body = RSS_FEED.replace("<item>", "<item><description>" + "x &lt;/rss&gt; " * 100_000 + "</description>") + " " * 100_000
    fetches = spark.createDataFrame([(1, body)], "fetch_id long, body string")
    assert feeds.feed_items(fetches).count() == 1
