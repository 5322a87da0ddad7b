"""Feed documents in every dialect and encoding; all of them are made up."""

import base64

import pytest

from newsmart.sources import documents, feeds

ATOM = 'xmlns="http://www.w3.org/2005/Atom"'
DC = 'xmlns:dc="http://purl.org/dc/elements/1.1/"'
RDF = 'xmlns:{0}="http://www.w3.org/1999/02/22-rdf-syntax-ns#"'


def _rss(items, version="2.0", before=""):
    return f'{before}<rss version="{version}"><channel><title>t</title>{items}</channel></rss>'


@pytest.mark.parametrize(
    "text, dialect, entries",
    [
        ('<rss version="2.0"/>', "rss2", []),
        (f"<feed {ATOM}/>", "atom", []),
        (_rss("<item/>", before='<!DOCTYPE rss [<!ENTITY firm "A&amp;B">]>'), "rss2", [([], None, None, None)]),
        (_rss("<item><title>&firm; x</title></item>", before='<!DOCTYPE rss [<!ENTITY firm "Firm">]>'), "rss2", [([], "Firm x", None, None)]),
        (_rss("<item><guid/><link>u</link><category/><category>b</category></item>"), "rss2", [(["", "b"], None, "", None)]),
        (_rss("<item><title>a <b>c</b>&#33;</title><link>u</link></item>"), "rss2", [([], "a c!", "u", None)]),
        ('<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:entry><a:title><![CDATA[see <a:b> tag]]></a:title></a:entry></a:feed>', "atom", [([], "see <a:b> tag", None, None)]),
        (_rss("<item><guid>g</guid></item>", "0.91", '<!DOCTYPE rss SYSTEM "rss-0.91.dtd">'), "rss", [([], None, "g", None)]),
        (_rss("<item><title>caf&eacute;</title></item>", "0.91", '<!DOCTYPE rss SYSTEM "rss-0.91.dtd">'), "rss", [([], "café", None, None)]),
        (f'<x:RDF {RDF.format("x")} xmlns="http://purl.org/rss/1.0/" {DC}><channel/><item x:about="a"><link>l</link><dc:subject>s</dc:subject><dc:date>d</dc:date></item></x:RDF>', "rdf", [(["s"], None, "a", "d")]),
        (f'<r:RDF {RDF.format("r")} xmlns="http://my.netscape.com/rdf/simple/0.9/"><item><title>t</title><link>l</link></item></r:RDF>', "rdf", [([], "t", "l", None)]),
        (f'<feed version="0.3" xmlns="http://purl.org/atom/ns#" {DC}><entry><id>i</id><issued>d</issued><dc:subject>s</dc:subject></entry></feed>', "atom03", [(["s"], None, "i", "d")]),
    ],
)
def test_well_formed_documents(text, dialect, entries):
    assert documents.read(text) == documents.Document(dialect, entries)


@pytest.mark.parametrize(
    "text", ["", "x", _rss("") * 2, _rss("")[:-1], _rss("<item><title>&nbsp;</title></item>"), _rss("", "3"), "<html/>", "<feed><entry/></feed>", "<rss/>", _rss("\x01")]
)
def test_other_texts(text):
    assert documents.read(text) is None


def test_encodings():
    text = '<?xml version="1.0" encoding="{}"?><rss version="0.92">Новости</rss>'
    for name in ("windows-1251", "koi8-r", "utf-8"):
        assert documents.decode(text.format(name).encode(name)) == text.format(name)
    for mark, name in ((b"\xff\xfe", "utf-16-le"), (b"\xfe\xff", "utf-16-be"), (b"\xef\xbb\xbf", "utf-8"), (b"", "utf-16-le")):
        assert documents.decode(mark + text.format("koi8-r").encode(name)) == text.format("koi8-r")
    assert documents.decode(text.format("no-such").encode()) == text.format("no-such")
    assert documents.decode(text.format("utf-8").encode("koi8-r"), "koi8-r") == text.format("utf-8")
    with pytest.raises(UnicodeDecodeError):
        documents.decode(text.format("utf-8").encode("koi8-r"))


def test_older_items_and_unreadable_documents(spark):
    text = _rss("<item><title>Я</title><pubDate> Fri, 05 Jan 2024 10:00:00 +0300</pubDate></item><item/>", "0.92", '<?xml version="1.0" encoding="koi8-r"?>')
    raw = [text.encode("koi8-r"), _rss("<item/>").encode(), b"<html>", text.encode("koi8-r").replace(b"koi8-r", b"utf-8"), b""]
    rows = [(i, "f", base64.b64encode(r).decode()) for i, r in enumerate(raw)] + [(5, "f", None), (6, "f", "no base 64!")]
    fetches = spark.createDataFrame(rows, "fetch_id long, feed_url string, document string")
    assert [tuple(r) for r in feeds.older_items(fetches).orderBy("position").collect()] == [
        (0, 1, "rss", [], "Я", None, "2024-01-05T07:00:00Z"),
        (0, 2, "rss", [], None, None, None),
    ]
    found = {r.fetch_id: r.reason for r in feeds.unreadable_documents(fetches).collect()}
    assert found == {2: "not_a_feed", 3: "not_a_feed", 4: "not_a_feed", 5: "fetch_failed", 6: "not_a_feed"}
