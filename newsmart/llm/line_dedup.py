"""Lines that many documents repeat, found with sorted runs of line hashes.

Each batch of documents adds one run: its line hashes with the number of
documents that hold them, sorted by hash. When enough runs of equal age have
gathered, they are merged into one of the next level, so that a line is
rewritten only a logarithmic number of times and a reader merges few runs.
Batches are matched against the runs by sort-merge joins on the hash; texts
never leave their documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmart.llm.columns import set_aside
from newsmart.llm.spans import bound
from newsmart.sources import fs

MIN_DOCUMENTS = 10
# Repeated lines are dealt out in about so many shares; at most as many lines need more than one.
SHARES = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column) -> Column:
    """Per line the hash of the line without outer white space, A-Z as a-z; null for a blank line."""
    key = lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    return F.transform(_lines(F.translate(text, _UPPER, _LOWER)), lambda line: F.when(key(line) != "", F.md5(key(line))))


class LineRuns:
    """Levelled runs in a folder that all executors reach; the folder can be opened again for later batches.

    A run is a folder ``<first>-<last>-<random>`` named for the batches it
    covers. A run that lies within a larger finished one has been merged, and
    one that a stopped job left unfinished has no marker; neither is read. One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out

    def runs(self) -> dict[tuple[int, int], str]:
        """The current runs: the folder of each (first, last) batch, oldest first."""
        names = [n for n in fs.list_names(self.spark, self.folder) if fs.exists(self.spark, fs.join(self.folder, n, "_SUCCESS"))]
        found = {(int(first), int(last)): name for first, last, name in ((*n.split("-")[:2], n) for n in names)}
        inside = lambda a, b: a != b and b[0] <= a[0] and a[1] <= b[1]
        return {r: found[r] for r in sorted(found) if not any(inside(r, other) for other in found)}

    def _read(self, names: Iterable[str]) -> DataFrame:
        tables = [self.spark.read.parquet(fs.join(self.folder, name)) for name in names]
        return reduce(DataFrame.unionAll, tables).groupBy("line").agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame, first: int, last: int) -> None:
        name = f"{first}-{last}-{uuid.uuid4().hex[:8]}"
        counts.sortWithinPartitions("line").write.parquet(fs.join(self.folder, name))

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents as a run of its own, then merge runs of equal length."""
        runs = self.runs()
        number = max(runs)[1] + 1 if runs else 0
        lines = docs.select(F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line")).where("line is not null")
        self._write(lines.groupBy("line").agg(F.count("*").alias("documents")), number, number)
        while True:
            newest = dict(list(self.runs().items())[-self.fan_out :])
            if len(newest) < self.fan_out or len({last - first for first, last in newest}) > 1:
                return
            self._write(self._read(newest.values()), min(newest)[0], max(newest)[1])

    def drop_repeated(self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``docs`` without the lines that ``min_documents`` or more of the documents added so far hold.

        ``text`` keeps its other lines in order; ``n_lines`` (before) and
        ``n_dropped`` are added, replacing columns of these names. A null or
        empty text is one blank line and becomes empty; blank lines always
        stay. Rows that repeat are treated alike, each in its own right.
        """
        return set_aside(docs, ["doc_id", "text"], lambda rows: self._without_repeated(rows, min_documents), ("n_lines", "n_dropped"))

    def _without_repeated(self, docs: DataFrame, min_documents: int) -> DataFrame:
        n_lines = F.size(_lines(F.col("text"))).cast("bigint")
        runs = self.runs()
        if not runs:
            return docs.withColumns({"n_lines": n_lines, "n_dropped": F.lit(0).cast("bigint")})
        # What is dropped from a text depends on the text alone; the id spreads copies of one text over the tasks.
        ids = [F.col(c).cast("string") for c in docs.columns if c == "doc_id"]
        keyed = docs.withColumn("key", F.sha2(F.concat_ws("\n", *ids, "text"), 256))
        frequent = fs.written(self._read(runs.values()).where(F.col("documents") >= min_documents), "frequent-lines")
        # A line in many documents is dealt to several tasks, in shares of equal size.
        share_size = (frequent.agg(F.sum("documents")).first()[0] or 0) / SHARES + 1
        shares = F.ceil(F.col("documents") / F.lit(share_size)).cast("int")
        common = frequent.where(shares > 1).select("line", shares.alias("shares"))
        lines = keyed.select("key", F.posexplode(_hashes(F.col("text"))).alias("at", "line")).where("line is not null")
        lines = lines.join(F.broadcast(common), "line", "left").withColumn("share", F.pmod(F.hash("key"), F.coalesce("shares", F.lit(1))))
        wanted = frequent.select("line", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
        dropped = lines.join(wanted.hint("merge"), ["line", "share"]).groupBy("key").agg(F.collect_set("at").alias("dropped"))
        joined = keyed.join(dropped, "key", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
        left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        text = bound(_lines(F.col("text")), lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))
        return joined.withColumns({"n_lines": n_lines, "n_dropped": F.size("dropped").cast("bigint"), "text": text})


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more of them hold; see ``LineRuns.drop_repeated``.

    The documents are added in ``batches`` parts, each of which covers its
    share of all of them.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, fs.fresh_dir(spark, "line-runs"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for i in range(batches):
        runs.add(docs.where(part == i))
    return runs.drop_repeated(docs, min_documents)
