"""Archives that many tasks read; the documents are made up."""

import os

from newsmart.sources import archives

OPENING = '<?xml version="1.0"?>\n<!DOCTYPE rss [<!ENTITY firm "Firm">]>\n<rss version="2.0" xmlns:m="m"><channel><title>Items of <![CDATA[<b>]]></title>\n'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_one_archive_is_read_by_many_tasks(spark, scratch):
    entry = '<item m:x="1"><title>&firm; {0}</title><guid>u{0}</guid><category>Ж</category><pubDate>Fri, 05 Jan 2024 10:00:00 GMT</pubDate></item>\n'
    _write(scratch, "a.xml", OPENING + "".join(entry.format(i) for i in range(3000)) + "</channel>\n</rss>\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        pieces = archives._pieces(spark, scratch, "rss2")
        assert spark.read.option("lineSep", "</item>").text(scratch).rdd.getNumPartitions() > 5 and pieces.count() == 3001
        items, unreadable = archives.archive_items(spark, scratch, "rss2")
        rows = [tuple(r) for r in items.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r[1:] for r in rows) == sorted((["Ж"], f"Firm {i}", f"u{i}", "2024-01-05T10:00:00Z") for i in range(3000))
    assert unreadable.count() == 0


def test_entries_that_quote_their_end_and_broken_archives(spark, scratch):
    quoted = "<item><title><![CDATA[a </item> b </item>]]></title></item>"
    _write(scratch, "q.xml", OPENING + "<item><title>1</title></item>" + quoted * 2 + "<item><title>2</title></item></channel></rss>")
    _write(scratch, "cut.xml", OPENING + "<item><title>3</title></item><item><title>4</ti")
    _write(scratch, "bad.xml", OPENING + "<item><title>5</title></item><item><title>&none;</title></item><item/></channel></rss>")
    _write(scratch, "empty.xml", OPENING + "</channel></rss>")
    items, unreadable = archives.archive_items(spark, scratch, "rss2")
    assert sorted((os.path.basename(r.file_name), r.Title) for r in items.collect()) == [("bad.xml", "5"), ("cut.xml", "3"), ("q.xml", "1"), ("q.xml", "2"), *[("q.xml", "a </item> b </item>")] * 2]
    assert {os.path.basename(r.file_name) for r in unreadable.collect()} == {"bad.xml", "cut.xml"}
