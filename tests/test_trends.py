"""Trend reports on small made-up series."""

import datetime as dt

from newsmart.operators import trends

UTC = dt.timezone.utc


def test_anomaly_report_flags_a_silent_day(spark):
    import math

    # Made-up steady source: ten news a day for twenty days, except one silent day.
    start = dt.date(2024, 1, 1)
    rows = []
    for d in range(20):
        if d == 4:
            continue
        for k in range(10):
            rows.append((f"h{d}-{k}", "t", f"https://steady.example/{d}/{k}", dt.datetime(2024, 1, 1 + d, 9, k, tzinfo=UTC), "c"))
    news = spark.createDataFrame(rows, "news_hash string, title string, url string, published_datetime timestamp, canonical_category string")
    got = trends.source_anomaly_days(news, start, start + dt.timedelta(days=19)).collect()
    mean = 190 / 20
    sd = math.sqrt((19 * (10 - mean) ** 2 + mean ** 2) / 20)
    assert [(r["source_id"], r["published_date"], r["news_qty"]) for r in got] == [("steady.example", dt.date(2024, 1, 5), 0)]
    assert abs(got[0]["mean"] - mean) < 1e-9 and abs(got[0]["sd"] - sd) < 1e-9 and abs(got[0]["z"] + mean / sd) < 1e-9
