"""Publishers' archives: whole histories in single feed documents of any size.

An archive is read as text that ends where its entries end, so Spark splits one
file over many tasks. Each entry is then read within the archive's own opening,
which declares what the entry refers to, by the rules for fetched documents. An
entry that quotes its own end tag is cut into pieces; those are put together
again by their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmart.functions import format_iso_seconds, parse_timestamp
from newsmart.sources import feeds, fs, landing

# What ends an entry, and what closes the document after it, by dialect.
ENDS = {"rss2": ("item", "</item>", "</channel></rss>"), "atom": ("entry", "</entry>", "</feed>")}


def _pieces(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    """The archives' text from one end tag to the next, numbered within each file."""
    reader = spark.read.option("lineSep", ENDS[dialect][1])
    # Archives in different folders may have the same name, so the whole path names them.
    return landing.number_lines(landing.scan_text(reader.text(folder)).withColumn("file_name", F.col("_path")))


def _read_entries(pieces: DataFrame, heads: DataFrame, dialect: str) -> DataFrame:
    """Pieces (``file_name``, ``line_no``, ``line``) with the ``entries`` they hold; null if they can't be read on their own."""
    _, end, closing = ENDS[dialect]
    document = F.concat("head", "line", F.lit(end + closing)).alias("body")
    whole = pieces.join(heads, "file_name").select("file_name", "line_no", "line", document)
    found = feeds.read_documents(whole, ["file_name", "line_no", "line"])
    return found.select("file_name", "line_no", "line", F.when(F.col("dialect") == dialect, F.col("entries")).alias("entries"))


def archive_items(spark: SparkSession, folder: str, dialect: str) -> tuple[DataFrame, DataFrame]:
    """Items of all archives in ``folder``, and the pieces that can't be read (``file_name``, ``line_no``).

    ``dialect`` is ``rss2`` or ``atom``; element names carry no prefix. Items have
    ``file_name`` (the whole path) and the raw item fields; entries that repeat stay. The text that
    follows an archive's last entry is no entry. An archive that breaks off keeps
    what came before and is reported.
    """
    name, end, closing = ENDS[dialect]
    start = f"<{name}(?=[\\s/>])"
    pieces = fs.written(_pieces(spark, folder, dialect), "archive-pieces")
    # The opening is what stands before the first entry.
    first = pieces.where("line_no = 1")
    heads = first.select("file_name", F.regexp_extract("line", f"(?s)^(.*?){start}", 1).alias("head")).where("head != ''")
    body = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"(?s)^.*?(?={start})", "")).otherwise(F.col("line"))
    last = F.regexp_replace("line", r"\s+", "").isin(closing, "")
    read = fs.written(_read_entries(pieces.where(~last).withColumn("line", body), heads, dialect), "archive-entries")

    # Pieces of one entry: text that opens a quotation without closing it, and what follows without an entry's start.
    opened = F.regexp_like("line", F.lit(r"(?s)<!\[CDATA\[(?!.*\]\]>)"))
    cut = read.where("entries is null").where(opened | ~F.regexp_like(F.ltrim("line"), F.lit(f"^{start}")))
    run = F.col("line_no") - F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    texts = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    joined = cut.withColumn("run", run).groupBy("file_name", "run").agg(F.min("line_no").alias("line_no"), F.array_join(texts, end).alias("line"), F.max("line_no").alias("to"))
    mended = fs.written(_read_entries(joined.select("file_name", "line_no", "line"), heads, dialect), "archive-mended")

    entries = read.select("file_name", "entries").union(mended.select("file_name", "entries")).select("file_name", F.explode("entries").alias("e"))
    published = format_iso_seconds(parse_timestamp(F.regexp_replace("e.date", r"^\s+|\s+$", "")))
    items = entries.select("file_name", "e.Categories", "e.Title", "e.Url", published.alias("PublishedDateTime"))
    good = mended.where("entries is not null").join(joined.select("file_name", "line_no", "to"), ["file_name", "line_no"])
    good = good.select("file_name", F.explode(F.sequence("line_no", "to")).alias("line_no"))
    return items, read.where("entries is null").select("file_name", "line_no").join(good, ["file_name", "line_no"], "left_anti")
