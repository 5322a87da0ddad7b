"""Story reports against plain loops over whole tables with odd rows."""

import collections
import os

import pandas as pd
import pytest

import rules
from newsmart import catalog
from newsmart.sources import feeds


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _table(folder, name):
    table = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).astype(object)
    return table.where(table.notna(), None)


def test_daily_digest(spark, odd):
    stories = collections.defaultdict(list)
    for r in _table(odd, "news").itertuples():
        if r.published_datetime is not None and rules.host(r.url) is not None:
            at = pd.Timestamp(r.published_datetime)
            stories[at.date(), r.title.strip().lower()].append((at, r.news_hash, r.title, r.canonical_category, rules.host(r.url)))
    by_place = collections.defaultdict(list)
    for (day, _), reports in stories.items():
        if (n := len({r[4] for r in reports})) > 1:
            at, key, title, category, _ = min(reports)
            by_place[day, category].append((-n, at, key, title))
    wanted = {(day, c, i, key, title, -n) for (day, c), found in by_place.items() for i, (n, _, key, title) in enumerate(sorted(found)[:3], 1)}
    assert {tuple(r) for r in catalog.daily_digest(spark, odd).collect()} == wanted and wanted


def test_headline_history(spark, odd):
    stamp = lambda t: t and pd.Timestamp(t).tz_localize(None)
    landed = {r.portion: stamp(r.landed_at) for r in _table(odd, "portion_log").itertuples()}
    titles = collections.defaultdict(dict)
    for r in _table(odd, "raw_news").itertuples():
        if r.Url is not None and r.Title is not None:
            titles[r.Url][r.portion] = min(r.Title, titles[r.Url].get(r.portion, r.Title))
    wanted = set()
    for url, by_portion in titles.items():
        last, versions = None, []
        for portion, title in sorted(by_portion.items()):
            if title != last:
                versions.append((title, portion, landed.get(portion)))
            last = title
        after = [v[2] for v in versions[1:]] + [None]
        wanted |= {(url, i, *v, end) for i, (v, end) in enumerate(zip(versions, after), 1)}
    found = catalog.headline_history(spark, odd).collect()
    assert {(r.url, r.version, r.title, r.first_portion, stamp(r.valid_from), stamp(r.valid_to)) for r in found} == wanted


def test_feed_gaps(spark, odd):
    fetches = spark.read.parquet(os.path.join(odd, "feed_fetches.parquet"))
    items = collections.defaultdict(set)
    for r in feeds.feed_items(fetches).collect():
        items[r.fetch_id].add((r.Title, r.Url))
    last, wanted = {}, set()
    for r in fetches.select("fetch_id", "feed_url", "fetched_at").orderBy("fetched_at", "fetch_id").collect():
        if items[r.fetch_id]:
            before = last.get(r.feed_url)
            if before and not items[r.fetch_id] & items[before.fetch_id]:
                wanted.add((r.fetch_id, r.feed_url, before.fetch_id, (r.fetched_at - before.fetched_at).total_seconds()))
            last[r.feed_url] = r
    assert {tuple(r) for r in catalog.feed_gaps(spark, odd).collect()} == wanted and wanted


def test_section_fallback(spark, odd):
    active = {r.raw_category: r.canonical_category for r in _table(odd, "category_mapping").itertuples() if any(c > " " for c in r.canonical_category or "")}
    fetches = spark.read.parquet(os.path.join(odd, "feed_fetches.parquet"))
    section = {r.feed_url: r.section for r in _table(odd, "feed_sections").itertuples()}
    place = lambda tags: next((active[t.lower()] for t in tags if t is not None and t.lower() in active), None)
    wanted = set()
    for r in feeds.feed_items(fetches).join(fetches.select("fetch_id", "feed_url"), "fetch_id").collect():
        own, other = place(r.Categories), place([section.get(r.feed_url)])
        found = own or other or "_unknown_category_"
        wanted.add((r.fetch_id, r.position, found, own is None and found != "_unknown_category_"))
    assert {tuple(r) for r in catalog.section_fallback(spark, odd).collect()} == wanted
    assert {w[3] for w in wanted} == {True, False}
