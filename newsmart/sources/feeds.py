"""Feeds: fetching, checking and extracting items.

The feed list is spread over tasks; each task downloads its feeds on a few
threads, with a timeout, turning every failure into a row instead of an
exception. Documents are read where they lie, a batch at a time
(``sources.documents``), and each entry becomes one raw item: its category
texts in document order, its title, its URI and its publication instant as UTC
text.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from newsmart.functions import format_iso_seconds, parse_timestamp
from newsmart.session import ship_package
from newsmart.sources import documents

FETCH_RESULT = StructType(
    [
        StructField("feed_url", StringType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

FETCH_LOG = StructType(
    [
        StructField("fetch_id", LongType(), False),
        StructField("feed_url", StringType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

DOCUMENTS_AT_ONCE = 32

# Dialects that publishers are expected to serve, and those that only older ones still do.
CURRENT_DIALECTS = ("rss2", "atom")
OLDER_DIALECTS = {"rss": "rss", "rdf": "rdf", "atom03": "atom"}

_ENTRY = pa.struct([("Categories", pa.list_(pa.string())), ("Title", pa.string()), ("Url", pa.string()), ("date", pa.string())])
_ENTRIES_DDL = "array<struct<Categories: array<string>, Title: string, Url: string, date: string>>"


def _fetch_partition(batches: Iterator[pd.DataFrame], timeout: float, threads: int) -> Iterator[pd.DataFrame]:
    import urllib.error
    import urllib.request
    from concurrent.futures import ThreadPoolExecutor

    def fetch(url: str) -> tuple:
        started = dt.datetime.now(dt.timezone.utc)
        try:
            req = urllib.request.Request(url, headers={"User-Agent": "newsmart-feed-fetcher"})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                raw = resp.read()
                charset = resp.headers.get_content_charset()
                status = getattr(resp, "status", None) or 200
            return (url, started, int(status), documents.decode(raw, charset, errors="replace"), None)
        except urllib.error.HTTPError as e:
            return (url, started, int(e.code), None, f"HTTP {e.code}")
        except Exception as e:
            return (url, started, None, None, f"{type(e).__name__}: {e}")

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for batch in batches:
            rows = list(pool.map(fetch, batch["feed_url"].tolist()))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_RESULT.fields])


def fetch_feeds(feeds: DataFrame, partitions: int | None = None, timeout: float = 30.0, threads: int = 8) -> DataFrame:
    """Download every feed concurrently; each attempt gives one row, failures included.

    Land the result once (``plans.collect.collect_feeds`` does): evaluating it
    again downloads again.
    """
    ship_package(feeds.sparkSession)
    urls = feeds.select("feed_url").where(F.col("feed_url").isNotNull())
    if partitions:
        urls = urls.repartition(partitions)
    return urls.mapInPandas(lambda it: _fetch_partition(it, timeout, threads), FETCH_RESULT)


def _from_base64(document: str) -> str | None:
    """Text of a document's bytes; None if they are not in the encoding they claim."""
    try:
        return documents.decode(base64.b64decode(document, validate=True))
    except (binascii.Error, UnicodeDecodeError):
        return None


def _read(text_of: Callable[[str], str | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column, a document, by whether there was one, its dialect and its entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                texts = [raw.as_py() and text_of(raw.as_py()) for raw in part.column(part.num_columns - 1)]
                found = [documents.read(text) if text else None for text in texts]
                entries = [d and [dict(zip(_ENTRY.names, e)) for e in d.entries] for d in found]
                new = [part.column(part.num_columns - 1).is_valid(), pa.array([d and d.dialect for d in found], pa.string()), pa.array(entries, pa.list_(_ENTRY))]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + new, names=[*part.schema.names[:-1], "received", "dialect", "entries"])

    return run


def read_documents(fetches: DataFrame, kept: list[str], document: str = "body", text_of: Callable[[str], str | None] = str) -> DataFrame:
    """The ``kept`` columns of each fetch with ``received``, ``dialect`` and ``entries``.

    ``dialect`` and ``entries`` are null unless the document is complete and well-formed.
    """
    ship_package(fetches.sparkSession)
    rows = fetches.select(*kept, document)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_read(text_of), f"{kinds}, received boolean, dialect string, entries {_ENTRIES_DDL}")


def _parsed(fetches: DataFrame, *kept: str) -> DataFrame:
    """Fetches with the ``entries`` of their RSS 2.0 or Atom 1.0 document, null for anything else."""
    current = F.col("dialect").isin(*CURRENT_DIALECTS)
    return read_documents(fetches, list(kept)).withColumn("entries", F.when(current, F.col("entries")))


def _items(parsed: DataFrame, *kept: str) -> DataFrame:
    """One row per entry with its 1-based position and the raw item fields."""
    published = F.regexp_replace("e.date", r"^\s+|\s+$", "")
    return parsed.select(*kept, F.posexplode("entries").alias("pos", "e")).select(
        kept[0],
        (F.col("pos") + 1).cast("int").alias("position"),
        *kept[1:],
        "e.Categories",
        "e.Title",
        "e.Url",
        format_iso_seconds(parse_timestamp(published)).alias("PublishedDateTime"),
    )


def fetch_errors(fetches: DataFrame) -> DataFrame:
    """Fetch attempts that yield no feed document, with the reason.

    ``fetch_failed`` when there is no body; ``not_a_feed`` when the body is
    not a complete, well-formed RSS or Atom document (a cut-off document, an
    HTML error page). A well-formed feed without entries is not an error.
    """
    p = _parsed(fetches, "fetch_id", "feed_url", "http_status")
    reason = F.when(~F.col("received"), "fetch_failed").when(F.col("entries").isNull(), "not_a_feed")
    return p.select("fetch_id", "feed_url", F.col("http_status").cast("int").alias("http_status"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def feed_items(fetches: DataFrame) -> DataFrame:
    """One row per entry of every fetched RSS 2.0 or Atom 1.0 document, with its 1-based position."""
    return _items(_parsed(fetches, "fetch_id"), "fetch_id")


def older_items(fetches: DataFrame) -> DataFrame:
    """One row per entry of every RSS 0.9x, RSS 1.0 (RDF) and Atom 0.3 document.

    ``fetches`` has ``fetch_id`` and ``document``, the received bytes as Base64.
    ``dialect`` is ``rss``, ``rdf`` or ``atom``; other dialects give no rows.
    """
    names = F.create_map(*[F.lit(x) for pair in OLDER_DIALECTS.items() for x in pair])
    found = read_documents(fetches, ["fetch_id"], "document", _from_base64)
    older = found.where(F.col("dialect").isin(*OLDER_DIALECTS)).withColumn("dialect", names[F.col("dialect")])
    return _items(older, "fetch_id", "dialect")


def unreadable_documents(fetches: DataFrame) -> DataFrame:
    """Fetches of older feeds without items to read: ``fetch_failed`` without a document, else ``not_a_feed``."""
    found = read_documents(fetches, ["fetch_id", "feed_url"], "document", _from_base64).where("dialect is null")
    return found.select("fetch_id", "feed_url", F.when(F.col("received"), "not_a_feed").otherwise("fetch_failed").alias("reason"))


def entries_per_fetch(fetches: DataFrame) -> DataFrame:
    """Number of entries of every fetch that yielded a feed document (0 for an empty feed)."""
    return _parsed(fetches, "fetch_id").where("entries is not null").select("fetch_id", F.size("entries").cast("long").alias("entries"))


def feed_health(feeds: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per feed: fetch attempts, failures, last good fetch and mean entries per good fetch.

    Each document is parsed once; failures are exactly what ``fetch_errors``
    reports.
    """
    p = _parsed(fetches, "feed_url", "fetched_at")
    per_fetch = p.select("feed_url", "fetched_at", F.col("entries").isNotNull().alias("good"), F.size("entries").alias("entries"))
    good = F.col("good")
    stats = per_fetch.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~good).alias("failed"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_success"),
        F.avg(F.when(good, F.col("entries"))).alias("entries_per_fetch"),
    )
    return feeds.select("feed_url").join(stats, "feed_url", "left").select(
        "feed_url",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        "last_success",
        "entries_per_fetch",
    )


def union_items(*item_sets: DataFrame) -> DataFrame:
    """Merge the raw items of several feeds or fetch logs into one batch of distinct items."""
    merged = item_sets[0].select("Categories", "Title", "Url", "PublishedDateTime")
    for more in item_sets[1:]:
        merged = merged.unionByName(more.select("Categories", "Title", "Url", "PublishedDateTime"))
    return merged.dropDuplicates()


def run_items(fetches: DataFrame, portion: int) -> DataFrame:
    """The distinct raw items of one fetch run, tagged with their portion number.

    Items equal in all four fields (nulls equal, list order matters) appear once.
    """
    items = union_items(feed_items(fetches))
    return items.select(F.lit(int(portion)).cast("int").alias("portion"), "*")
