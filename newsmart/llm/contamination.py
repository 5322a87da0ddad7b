"""Benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is a window; an
item of fewer words is one window as a whole. The hashes of all windows go to
every executor as flat sorted arrays, documents are scanned for them, and each
hit is verified against the words themselves.

A set of windows is broadcast only up to a size bound; a larger benchmark is
taken in several sets, each scanned in a pass of its own over all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmart.llm import words
from newsmart.llm.columns import set_aside
from newsmart.session import ship_package
from newsmart.sources import fs

WINDOW = 13
# Characters of benchmark text that one pass broadcasts: about 160 MB in every worker.
BROADCAST_CHARS = 32_000_000
# The bit table of a set of windows has eight places for each, up to 2**26.
_FILTER_BITS = 26


class Windows:
    """The windows of a table of items (``item_id``, ``text``), to look up runs of word hashes in."""

    def __init__(self, items: pa.Table, size: int):
        ids = items.column("item_id").to_numpy()
        names, place = np.unique(ids, return_inverse=True)
        self.names = names.tolist()
        raw, offsets = words.text_bytes(items.column("text").cast(pa.large_string()).combine_chunks())
        starts, ends = words.word_spans(raw, offsets, words.PUNCTUATION)
        hashes = words.span_hashes(raw, starts, ends, words.PUNCTUATION)
        first = np.searchsorted(starts, offsets)
        self.raw, self.starts, self.ends = words.lower_case(raw), starts.astype(np.int32), ends.astype(np.int32)
        count = np.diff(first)
        item = np.repeat(np.arange(len(count), dtype=np.int32), count)
        length = np.minimum(count, size)
        # By length: sorted hashes, each window's first word and item, and a bit table that turns most runs away.
        self.by_length = {}
        for n in np.unique(length[count > 0]).tolist():
            own = np.flatnonzero(length[item] == n)
            keys = words.window_hashes(hashes[own], n)
            own = own[: len(keys)]
            whole = own + n <= first[1:][item[own]]
            keys, own = keys[whole], own[whole]
            order = np.argsort(keys, kind="stable")
            keys, own = keys[order], own[order]
            shift = np.uint64(64 - min(_FILTER_BITS, len(keys).bit_length() + 3))
            bits = np.zeros(1 << (64 - int(shift)), bool)
            bits[keys >> shift] = True
            self.by_length[n] = (keys, own.astype(np.int32), place[item[own]].astype(np.int32), bits, shift)

    def word(self, i: int) -> bytes:
        return self.raw[self.starts[i] : self.ends[i]].tobytes()

    def hits(self, hashes: np.ndarray, word_at: Callable[[int], bytes]) -> Iterator[tuple[int, int, int]]:
        """(first word, length, item) of every occurrence of a window in a run of words."""
        for length, (keys, first, item, bits, shift) in self.by_length.items():
            runs = words.window_hashes(hashes, length)
            maybe = np.flatnonzero(bits[runs >> shift])
            low, high = np.searchsorted(keys, runs[maybe], "left"), np.searchsorted(keys, runs[maybe], "right")
            for k in np.flatnonzero(low < high):
                at = int(maybe[k])
                run = [word_at(at + i) for i in range(length)]
                for found in range(low[k], high[k]):
                    if all(run[i] == self.word(first[found] + i) for i in range(length)):
                        yield at, length, int(item[found])


def _merged(ranges: set[tuple[int, int]]) -> list[int]:
    """Starts and ends in turn, without overlaps."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _scan(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each text's number of words, hit word ranges and items to what earlier passes found."""

    def of_block(part: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
        raw, offsets = words.text_bytes(part.column("text"))
        starts, ends = words.word_spans(raw, offsets, words.PUNCTUATION)
        hashes = words.span_hashes(raw, starts, ends, words.PUNCTUATION)
        first = np.searchsorted(starts, offsets)
        word_at = lambda i: words.lower_case(raw[starts[i] : ends[i]]).tobytes()
        ranges = [set(zip(r[::2], r[1::2])) for r in part.column("hit_ranges").to_pylist()]
        items = [set(r) for r in part.column("items").to_pylist()]
        for at, length, item in windows.hits(hashes, word_at):
            row = int(np.searchsorted(first, at, "right")) - 1
            if at + length <= first[row + 1]:
                ranges[row].add((int(at - first[row]), int(at - first[row]) + length))
                items[row].add(windows.names[item])
        merged = [_merged(r) for r in ranges]
        columns = {
            "n_words": pa.array(np.diff(first), pa.int64()),
            "n_hit": pa.array([sum(r[1::2]) - sum(r[::2]) for r in merged], pa.int64()),
            "hit_ranges": pa.array(merged, pa.list_(pa.int32())),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        }
        return pa.RecordBatch.from_arrays([columns.get(n, part.column(n)) for n in part.schema.names], names=part.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for part in words.blocks(batch, "text"):
                yield of_block(part, windows)

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages each text holds.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. Words
    are runs of letters, digits and non-ASCII characters, A-Z read as a-z.
    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``hit_ranges`` (where these
    lie: start and end in turn, in words), ``items``
    (item ids as text, sorted) and ``contaminated``: a twentieth of the words
    or more are hit. Columns of ``docs`` with these names are replaced.

    A null text has no words. Items without words never occur; items that
    repeat an id count as one; items without an id are found under an empty id.
    An empty benchmark leaves all documents clean.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-chars // broadcast_chars))
    names = [c for c in docs.columns if c not in ("n_words", "n_hit", "hit_ranges", "items", "contaminated")]
    found = docs.select(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<int>").alias("hit_ranges"), F.array().cast("array<string>").alias("items"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        shared = spark.sparkContext.broadcast(Windows(part.toArrow(), window))
        if i:  # let go of the windows of the pass before
            folder = fs.fresh_dir(spark, "contamination")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
        found = found.mapInArrow(_scan(shared), found.schema)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that ``find_contamination`` leaves clean, with their columns as they are."""
    return set_aside(docs, ["text"], lambda d: find_contamination(d, benchmark, window).where(~F.col("contaminated")))
