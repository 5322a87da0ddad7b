import collections
import os

import pandas as pd
from frames import diff

import rules
from newsmart import catalog


def test_stream_counts_equal_batch(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    assert diff(catalog.stream_category_day_counts(spark, sf).toPandas(), catalog.category_daily_count(spark, sf).toPandas()) is None
    news = pd.read_parquet(os.path.join(sf, "news.parquet"))
    per = collections.defaultdict(lambda: [None, 0])
    for u, ts in zip(news.url, news.published_datetime):
        s = per[rules.host(u)]
        s[1] += 1
        if not pd.isna(ts) and (s[0] is None or ts > s[0]):
            s[0] = ts
    exp = pd.DataFrame([(k, v[0], v[1]) for k, v in per.items()], columns=["source_id", "last_published", "news_total"])
    assert diff(catalog.stream_source_last_seen(spark, sf).toPandas(), exp) is None


def test_line_validation_stream(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    lines = pd.read_parquet(os.path.join(sf, "raw_lines.parquet"))
    got = {(r["file_name"], r["line_no"]): (r["status"], r["reason"]) for r in catalog.stream_raw_line_validation(spark, sf).collect()}
    assert len(got) == len(lines)
    import json

    for f, n, line in zip(lines.file_name, lines.line_no, lines.line):
        head = f.split("_")[0]
        if "_" not in f or not head.isdigit():
            exp = ("ignored", None)
        else:
            try:
                obj = json.loads(line)
                ok = isinstance(obj, dict)
            except ValueError:
                ok = False
            if not ok:
                exp = ("malformed", None)
            else:
                why = rules.reason(obj.get("Title"), obj.get("Url"))
                exp = ("rejected", why) if why else ("accepted", None)
        assert got[(f, int(n))] == exp, (f, n, line[:80])


def test_partitioned_export_round_trip(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    back = catalog.news_partitioned_export(spark, sf).toPandas()
    news = pd.read_parquet(os.path.join(sf, "news.parquet"))
    assert diff(back.drop(columns=["published_date"]), news) is None
    dated = back.dropna(subset=["published_datetime"])
    stamps = dated.published_datetime
    if stamps.dt.tz is not None:
        stamps = stamps.dt.tz_convert("UTC")
    assert (dated.published_date.astype(str) == stamps.dt.date.astype(str)).all()
    assert back[back.published_datetime.isna()].published_date.isna().all()


def test_recategorize_moves_only_matching_rows(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    q = pd.read_parquet(os.path.join(sf, "uncategorized_news.parquet"))
    cm = pd.read_parquet(os.path.join(sf, "category_mapping.parquet"))
    look = rules.dictionary(zip(cm.raw_category, cm.canonical_category))
    stays = set()
    for h, ts, c in zip(q.news_hash, q.published_datetime, q.categories):
        tags = rules.decode_tags(c)
        if pd.isna(ts) or tags is None or rules.categorize(tags, look) == rules.UNKNOWN:
            stays.add(h)
    got = catalog.recategorize(spark, sf).toPandas()
    assert set(got.news_hash) == stays
    assert diff(got, q[q.news_hash.isin(stays)]) is None


def test_collect_feeds_lands_distinct_items(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    landed = catalog.collect_feeds(spark, sf).toPandas()
    items = catalog.feed_items(spark, sf).toPandas()
    keys = {(tuple(c), t, u, p) for c, t, u, p in zip(items.Categories, items.Title, items.Url, items.PublishedDateTime)}
    got = [(tuple(c), t, u, p) for c, t, u, p in zip(landed.Categories, landed.Title, landed.Url, landed.PublishedDateTime)]
    assert len(got) == len(set(got)) and set(got) == keys
    assert (landed.portion == 0).all()


def test_raw_portion_write_round_trip(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    raw = pd.read_parquet(os.path.join(sf, "raw_news.parquet"))
    newest = raw[raw.portion == raw.portion.max()]
    back = catalog.raw_portion_write(spark, sf).toPandas()
    log = pd.read_parquet(os.path.join(sf, "portion_log.parquet"))
    lines = pd.read_parquet(os.path.join(sf, "raw_lines.parquet"))
    numbers = [int(f.split("_")[0]) for f in lines.file_name if "_" in f and f.split("_")[0].isdigit()]
    expected_n = 1 + max([int(log.portion.max()), int(raw.portion.max())] + numbers)
    assert (back.portion == expected_n).all()
    assert diff(back.drop(columns=["portion"]), newest.drop(columns=["portion"])) is None


def test_timestamp_format_on_news(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    news = pd.read_parquet(os.path.join(sf, "news.parquet")).dropna(subset=["published_datetime"])
    got = {r["news_hash"]: (r["iso_text"], r["db_text"]) for r in catalog.timestamp_format(spark, sf).collect()}
    for h, ts in zip(news.news_hash, news.published_datetime):
        t = ts.tz_convert("UTC")
        base = t.strftime("%Y-%m-%dT%H:%M:%S")
        us = t.microsecond
        frac = "" if us == 0 else (f".{us // 1000:03d}" if us % 1000 == 0 else f".{us:06d}")
        assert got[h] == (base + frac + "Z", t.strftime("%Y-%m-%d %H:%M:%S") + f".{us // 1000:03d} +0000")


def test_running_counts_keep_state_across_restarts(spark, scratch):
    import datetime as dt

    from newsmart import schemas
    from newsmart.operators import marts
    from newsmart.sources.store import TableStore
    from newsmart.streaming import counts

    utc = dt.timezone.utc
    folder = os.path.join(scratch, "news_in")
    # Made-up news rows: a first file, then a later file with a late row for an old day.
    first = [(f"h{i}", f"t{i}", f"https://a.example/{i}", dt.datetime(2024, 1, 1 + i % 3, tzinfo=utc), "sport") for i in range(6)]
    second = [("h9", "t9", "https://b.example/9", dt.datetime(2024, 1, 1, tzinfo=utc), "sport"),
              ("h10", "t10", "https://b.example/10", None, "economy")]
    spark.createDataFrame(first, schemas.NEWS).write.parquet(os.path.join(folder, "part1"))
    store = TableStore(spark, "file://" + os.path.join(scratch, "store"))
    checkpoint = "file://" + os.path.join(scratch, "cp")

    def run():
        stream = spark.readStream.schema(schemas.NEWS).option("recursiveFileLookup", "true").parquet("file://" + folder)
        counts.start_publishing(counts.category_day_counts(stream), store, "daily", checkpoint).awaitTermination()

    run()
    assert store.read("daily").agg({"news_qty": "sum"}).first()[0] == 6
    spark.createDataFrame(second, schemas.NEWS).write.parquet(os.path.join(folder, "part2"))
    run()
    every = spark.createDataFrame(first + second, schemas.NEWS)
    assert diff(store.read("daily").toPandas(), marts.category_daily_count(every).toPandas()) is None
