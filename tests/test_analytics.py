"""Graph, sketch and learning reports against plain-Python versions of their rules."""

import collections
import datetime as dt
import hashlib
import math
import os
import re

import pandas as pd
import pytest

from newsmart import catalog
from newsmart.operators import graph, suggest


def _host(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", url or "")
    return (m.group(1) or None) if m else None


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def raw_pd(sf):
    return pd.read_parquet(os.path.join(sf, "raw_news.parquet"))


@pytest.fixture(scope="module")
def news_pd(sf):
    return pd.read_parquet(os.path.join(sf, "news.parquet"))


def _brute_pairs(raw_pd):
    sets = collections.defaultdict(set)
    for t, u, tags in zip(raw_pd.Title, raw_pd.Url, raw_pd.Categories):
        if t is None or u is None or tags is None:
            continue
        for tag in tags:
            if tag is not None:
                sets[(t, u)].add(tag.lower())
    counts = collections.Counter()
    for s in sets.values():
        ordered = sorted(s)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= 2}


def test_tag_pair_counts(spark, sf, raw_pd):
    got = {(r["tag_a"], r["tag_b"]): r["items"] for r in catalog.tag_pair_counts(spark, sf).collect()}
    assert got == _brute_pairs(raw_pd)


def test_tag_category_propagation(spark, sf, raw_pd):
    pairs = _brute_pairs(raw_pd)
    cm = pd.read_parquet(os.path.join(sf, "category_mapping.parquet"))
    seeds = {}
    for r, c in zip(cm.raw_category, cm.canonical_category):
        if re.search(r"[^\x00-\x20]", c) and c != "_unknown_category_":
            seeds[r] = min(c, seeds.get(r, c))
    nbrs = collections.defaultdict(list)
    for (a, b), w in pairs.items():
        nbrs[a].append((b, w))
        nbrs[b].append((a, w))
    learned = {}
    for _ in range(30):
        labels = {**seeds, **{k: v[0] for k, v in learned.items()}}
        nxt = {}
        for tag, ns in nbrs.items():
            if tag in seeds:
                continue
            score = collections.Counter()
            for n, w in ns:
                if n in labels:
                    score[labels[n]] += w
            if score:
                best = min(score.items(), key=lambda kv: (-kv[1], kv[0]))
                nxt[tag] = (best[0], best[1])
        if nxt == learned:
            break
        learned = nxt
    got = {r["tag"]: (r["suggested_category"], r["support"]) for r in catalog.tag_category_propagation(spark, sf).collect()}
    assert got == learned


def test_story_clusters(spark, sf, news_pd):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = collections.defaultdict(list)
    for h, t, u, ts in zip(news_pd.news_hash, news_pd.title, news_pd.url, news_pd.published_datetime):
        groups[("u", u)].append(h)
        if not pd.isna(ts):
            day = ts.tz_convert("UTC").date().isoformat()
            groups[("t", day, re.sub(r"(?u)^\s+|\s+$", "", t).lower())].append(h)
    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = collections.defaultdict(list)
    for h in news_pd.news_hash:
        comps[find(h)].append(h)
    expected = {}
    for members in comps.values():
        if len(members) > 1:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r["news_hash"]: (r["cluster_id"], r["cluster_size"]) for r in catalog.story_clusters(spark, sf).collect()}
    assert got == expected


def test_story_clusters_chain(spark):
    utc = dt.timezone.utc
    # Made-up rows: a and b share a URL, b and c share a title on one day, d stands alone.
    rows = [
        ("a", "One", "https://x.example/1", dt.datetime(2024, 1, 1, 1, tzinfo=utc), "c"),
        ("b", "  two ", "https://x.example/1", dt.datetime(2024, 1, 2, 1, tzinfo=utc), "c"),
        ("c", "TWO", "https://x.example/3", dt.datetime(2024, 1, 2, 9, tzinfo=utc), "c"),
        ("d", "two", "https://x.example/4", dt.datetime(2024, 1, 3, 9, tzinfo=utc), "c"),
        ("e", "Null", "https://x.example/5", None, "c"),
        ("f", "Null", "https://x.example/6", None, "c"),
    ]
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    got = sorted(tuple(r) for r in graph.story_clusters(news).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_sketches_within_tolerance(spark, sf, news_pd, raw_pd):
    news_pd = news_pd.assign(source=news_pd.url.map(_host))
    exact_sources = news_pd.dropna(subset=["source"]).groupby("canonical_category").source.nunique()
    for r in catalog.approx_distinct_sources_per_category(spark, sf).collect():
        exact = exact_sources.get(r["canonical_category"], 0)
        assert abs(r["sources_estimate"] - exact) <= 0.05 * exact
        assert r["news_total"] == (news_pd.canonical_category == r["canonical_category"]).sum()
    raw_hosts = raw_pd.assign(source=raw_pd.Url.map(_host))
    titles = raw_hosts.groupby("source", dropna=False).Title.nunique()
    for r in catalog.approx_distinct_titles_per_source(spark, sf).collect():
        exact = titles[r["source_id"]] if r["source_id"] is not None else titles[titles.index.isna()].iloc[0]
        assert abs(r["titles_estimate"] - exact) <= 0.05 * exact

    dated = news_pd.dropna(subset=["published_datetime"])
    daily = dated.groupby(["canonical_category", dated.published_datetime.dt.tz_convert("UTC").dt.date]).size()
    for r in catalog.approx_daily_count_quantiles(spark, sf).collect():
        counts = sorted(daily[r["canonical_category"]].tolist())
        assert r["days"] == len(counts)
        slack = max(1, math.floor(0.01 * len(counts)))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * len(counts))
            allowed = {counts[i - 1] for i in range(max(1, rank - slack), min(len(counts), rank + slack) + 1)}
            assert v in allowed

    tags = [t.lower() for ts in raw_pd.Categories if ts is not None for t in ts if t is not None]
    counts = collections.Counter(tags)
    n = len(tags)
    got = {r["tag"]: r["est_count"] for r in catalog.approx_top_tags(spark, sf).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(c - counts[t]) <= 0.001 * n for t, c in got.items())


def test_suggestions_beat_majority_class(spark, sf):
    news = spark.read.parquet(os.path.join(sf, "news.parquet"))
    model = suggest.train(news)
    assert model.holdout_rows > 0
    assert model.holdout_accuracy > model.baseline_share
    quarantine = spark.read.parquet(os.path.join(sf, "uncategorized_news.parquet"))
    out = suggest.suggest(model, quarantine).toPandas()
    assert len(out) == quarantine.count() and out.news_hash.is_unique
    assert set(out.suggested_category) <= set(news.select("canonical_category").distinct().toPandas().canonical_category)
    assert out.confidence.between(0, 1).all()
