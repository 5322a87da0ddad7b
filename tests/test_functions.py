import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsmart import functions as fn

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


# Made-up URLs; the user info in them is not a real credential.
@pytest.mark.parametrize(
    "url,host",
    [
        ("https://www.A.example:8443/8?x=1", "www.A.example"),
        ("https://u:p@a.example/x", "a.example"),
        ("https://a_b.example/x", "a_b.example"),
        ("https://a.example/a b", "a.example"),
        ("https://пример.рф/x", "пример.рф"),
        ("http://[::1]:80/x", "[::1]"),
        ("https://a.example?x=a@b", "a.example"),
        ("urn:uuid:1", None),
        ("12345", None),
        ("https:///path", None),
        (None, None),
    ],
)
def test_url_host(spark, url, host):
    assert _one(spark, fn.url_host, url) == host


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05T10:00:00Z", dt.datetime(2024, 1, 5, 10, tzinfo=UTC)),
        ("2024-01-05T10:00:00.123Z", dt.datetime(2024, 1, 5, 10, 0, 0, 123000, tzinfo=UTC)),
        ("2024-01-05T10:00:00.123456Z", dt.datetime(2024, 1, 5, 10, 0, 0, 123456, tzinfo=UTC)),
        ("2024-01-05T13:00:00+03:00", dt.datetime(2024, 1, 5, 10, tzinfo=UTC)),
        ("Mon, 01 Jan 2024 13:00:00 +0300", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
        ("Tue, 02 Jan 2024 09:00:00 GMT", dt.datetime(2024, 1, 2, 9, tzinfo=UTC)),
        ("2 Jan 2024 09:00 UT", dt.datetime(2024, 1, 2, 9, tzinfo=UTC)),
        ("Tue, 02 Jan 2024 09:00:00 EST", dt.datetime(2024, 1, 2, 14, tzinfo=UTC)),
        ("Tue, 02 Jan 2024 09:00:00 PDT", dt.datetime(2024, 1, 2, 16, tzinfo=UTC)),
        ("", None),
        ("unknown", None),
        ("2024-02-30T10:00:00Z", None),
        ("2024-01-05T25:00:00Z", None),
        ("2024-01-05 10:00:00", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    got = _one(spark, fn.parse_timestamp, text)
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected.astimezone(UTC).replace(tzinfo=UTC)


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        row = (
            spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC),)], "ts timestamp")
            .select(
                fn.utc_date("ts").alias("d"),
                fn.utc_hour("ts").alias("h"),
                fn.weekday_name(fn.utc_date("ts")).alias("w"),
                fn.format_iso_utc("ts").alias("iso"),
                fn.format_db_text("ts").alias("db"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2024, 1, 1)
    assert row["h"] == 23
    assert row["w"] == "Mon"
    assert row["iso"] == "2024-01-01T23:59:59Z"
    assert row["db"] == "2024-01-01 23:59:59.000 +0000"


@pytest.mark.parametrize(
    "micros,iso,db",
    [
        (0, "2024-03-31T12:00:00Z", "2024-03-31 12:00:00.000 +0000"),
        (123000, "2024-03-31T12:00:00.123Z", "2024-03-31 12:00:00.123 +0000"),
        (123456, "2024-03-31T12:00:00.123456Z", "2024-03-31 12:00:00.123 +0000"),
        (5, "2024-03-31T12:00:00.000005Z", "2024-03-31 12:00:00.000 +0000"),
    ],
)
def test_timestamp_format(spark, micros, iso, db):
    ts = dt.datetime(2024, 3, 31, 12, 0, 0, micros, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(fn.format_iso_utc("ts").alias("i"), fn.format_db_text("ts").alias("d")).first()
    assert (row["i"], row["d"]) == (iso, db)


def test_pre_epoch_time_formats(spark):
    ts = dt.datetime(1969, 12, 31, 23, 30, 0, 250000, tzinfo=UTC)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(fn.format_iso_utc("ts").alias("i"), fn.utc_date("ts").alias("d")).first()
    assert row["i"] == "1969-12-31T23:30:00.250Z"
    assert row["d"] == dt.date(1969, 12, 31)


@pytest.mark.parametrize(
    "category,active",
    [("sport", True), ("", False), (" ", False), ("\t", False), (" ", True), (" \n ", False), (None, False)],
)
def test_active_category(spark, category, active):
    assert _one(spark, fn.is_active_category, category) is active


@pytest.mark.parametrize(
    "name,portion",
    [("0_news", 0), ("12_news", 12), ("6_news.tmp", 6), ("x_news", None), ("7", None), ("notes.txt", None), ("_1", None)],
)
def test_portion_number(spark, name, portion):
    assert _one(spark, fn.portion_number, name) == portion


def test_news_hash_and_tag_key(spark):
    assert _one(spark, lambda c: fn.tag_key(c), "наука") == "4d8634b1b2acb7352fc8cc242613ab85"
    row = spark.createDataFrame([("Aa", "u"), ("BB", "u")], "t string, u string").select(fn.news_hash("t", "u").alias("h")).collect()
    assert row[0]["h"] != row[1]["h"]


@pytest.mark.parametrize(
    "text,tags",
    [('["a","B "]', ["a", "B "]), ("[]", []), ("{}", None), ('["a "b""]', None), ("not json", None), ('["x",1]', None)],
)
def test_tags_from_json(spark, text, tags):
    got = _one(spark, fn.tags_from_json, text)
    assert (None if got is None else list(got)) == tags


def test_tags_to_json_round_trip(spark):
    tags = ['a "b"', "Спорт", " x", "é"]
    df = spark.createDataFrame([(tags,)], "t array<string>")
    back = df.select(fn.tags_from_json(fn.tags_to_json("t")).alias("r")).first()["r"]
    assert list(back) == tags


def test_jdbc_key_ranges_cover_the_key_space():
    from newsmart.sources.jdbc import key_range_predicates

    assert key_range_predicates("k", 1) == ["1 = 1"]
    four = key_range_predicates("k", 4)
    assert four[0] == "k < '4'" and four[-1] == "k >= 'c'" and len(four) == 4
    many = key_range_predicates("k", 32)
    assert len(many) == 32 and many[0] == "k < '08'" and many[-1] == "k >= 'f8'"


def test_landing_lines_are_one_json_object(spark):
    """Made-up lines, right and subtly wrong."""
    from newsmart.functions import is_json_object, tags_from_json

    good = ['{}', ' {"a": [1, {"b": null}]} ', '{"b":{"a":1,"a":2}}', '{"a":1,"a":2}', '{"a":"it\'s \\"x\\" \\\\"}', '{"a":"' + "\\u0416" * 5000 + '"}']
    bad = ['{"Title":"a"},"end":1}', "{'a':1}", '{"a":"b\x01"}', '{"a":1}{"a":2}', '{"a":1}]', "[1]", '"a"', "", '{"a":1', '{"a":1},{"b":2}', '{"a":1}, "x"', "{\x02}"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good
    tags = spark.createDataFrame([('["a"]',), ('["a"],"end":1}',), ("[]",), ('["a"]]',)], "t string").select(tags_from_json("t")).collect()
    assert [r[0] for r in tags] == [["a"], None, [], None]


def test_times_end_with_their_text(spark):
    from newsmart.functions import parse_timestamp

    rows = spark.createDataFrame([("2024-01-05T00:00:00Z\n",), ("Fri, 05 Jan 2024 10:00:00 GMT\n",)], "t string")
    assert [r[0] for r in rows.select(parse_timestamp("t")).collect()] == [None, None]
