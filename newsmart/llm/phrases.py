"""Phrases of up to five words that occur together more often than their parts suggest.

A phrase's fingerprint is a polynomial over its bytes, taken from running sums
so that numpy hashes every phrase of a block in a few passes. Fingerprints are
counted in rounds (words, then pairs, then longer phrases), because a phrase is
only as frequent as the rarest phrase inside it. What passed a round is kept in
a Bloom filter of fixed size: once it fills up, later rounds count more phrases
than they need to, but none is lost.

The last scan looks only at occurrences whose fingerprint is frequent. Each is
compared with the text that its block's first occurrence points to, so that
phrases which share a fingerprint part again, and only then are phrases written
out and counted as text, first within each task. There is one task for each core,
however many parts the table has, since every task sends its own count of a phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmart.llm import words
from newsmart.session import ship_package
from newsmart.sources import fs

# No phrase runs over one of these; blanks and tabs only part words.
BREAKS = bytes([*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = BREAKS + b" \t"
# Fingerprints are counted by their first 32 bits, in buckets by the first 11, and remembered in a map of 2**28 bits (32 MB).
COUNT_BITS, BUCKET_BITS, MAP_BITS = 32, 11, 28
_IN_BUCKET = COUNT_BITS - BUCKET_BITS
# One bit of the map for each factor stands for a frequent fingerprint.
_MAP_FACTORS = (1 << BUCKET_BITS, 0x9E3779B1, 0x85EBCA77)
# Different phrases that a task adds up before it sends the rarer ones.
PHRASES_AT_ONCE = 400_000


class _Block:
    """The words of some texts, with what is needed to name any run of them."""

    def __init__(self, rows: pa.RecordBatch):
        raw, self.offsets = words.text_bytes(rows.column("text"))
        self.raw = words.lower_case(raw)
        self.starts, self.ends = words.word_spans(raw, self.offsets, SEPARATORS)
        self.row = np.searchsorted(self.offsets, self.starts, side="right") - 1
        breaks = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(np.isin(raw, np.frombuffer(BREAKS, np.uint8)), out=breaks[1:])
        self.piece = breaks[self.starts] + self.row
        self.hashes = words.span_hashes(raw, self.starts, self.ends, SEPARATORS)
        groups = rows.column("lang").dictionary_encode()
        names, cuts = words.text_bytes(groups.dictionary)
        self.lang = groups.indices.to_numpy()
        self.lang_hash = words.span_hashes(names, cuts[:-1], cuts[1:])[self.lang]

    def fingerprints(self, size: int) -> np.ndarray:
        """Of the run of ``size`` words from each word on."""
        runs = words.window_hashes(self.hashes, size)
        return words.mix(runs + self.lang_hash[self.row[: len(runs)]])

    def unbroken(self, size: int) -> np.ndarray:
        """Whether the run of ``size`` words from each word on lies in one piece."""
        count = max(0, len(self.piece) - size + 1)
        return self.piece[:count] == self.piece[size - 1 :][:count]


def _map_bits(places: np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for places of a bucket, within the bucket's own part of the map."""
    for factor in _MAP_FACTORS:
        yield places.astype(np.uint32) * np.uint32(factor) >> np.uint32(32 - MAP_BITS + BUCKET_BITS)


def _marked(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = (prints >> np.uint64(64 - COUNT_BITS)).astype(np.uint32)
    part = slots >> np.uint32(_IN_BUCKET) << np.uint32(MAP_BITS - BUCKET_BITS)
    marked = np.ones(len(prints), bool)
    for bit in _map_bits(slots & np.uint32((1 << _IN_BUCKET) - 1)):
        bit |= part
        marked &= bits[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1 == 1
    return marked


def _bucketed(sizes: list[int], least: int, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs of words of each block whose parts of the last round are all frequent, as places in buckets.

    A place takes three bytes and stands once for each occurrence, but never more
    often than is needed to be frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                block, inner = _Block(part), min(sizes) - 1
                good = _marked(shared.value, block.fingerprints(inner)) if inner else None
                found = []
                for size in sizes:
                    prints, keep = block.fingerprints(size), block.unbroken(size)
                    for i in range(size - inner + 1 if inner else 0):
                        keep &= good[i : i + len(keep)]
                    found.append(prints[keep] >> np.uint64(64 - COUNT_BITS))
                slots, counts = np.unique(np.concatenate(found), return_counts=True)
                slots = np.repeat(slots, np.minimum(counts, least)).astype("<u4")
                buckets, first = np.unique(slots >> _IN_BUCKET, return_index=True)
                places = np.ascontiguousarray((slots & (1 << _IN_BUCKET) - 1).view(np.uint8).reshape(-1, 4)[:, :3])
                offsets = (np.append(first, len(slots)) * 3).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(offsets), pa.py_buffer(places)])
                yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), packed], names=["bucket", "places"])

    return run


def _frequent(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each bucket's part of the map; rows come sorted by bucket, and a bucket's counts take 16 MB whatever it holds."""

    def marks(bucket: int, counts: np.ndarray) -> pa.RecordBatch:
        part = np.zeros(1 << MAP_BITS - BUCKET_BITS, bool)
        for bit in _map_bits(np.flatnonzero(counts >= least)):
            part[bit] = True
        return pa.RecordBatch.from_pylist([{"bucket": bucket, "places": np.packbits(part, bitorder="little").tobytes()}], pa.schema([("bucket", pa.int32()), ("places", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(1 << _IN_BUCKET, np.int64)
        for batch in batches:
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("places").to_pylist()):
                if bucket != current:
                    if current is not None:
                        yield marks(current, counts)
                    current, counts[:] = bucket, 0
                low, middle, high = np.frombuffer(packed, np.uint8).reshape(-1, 3).T.astype(np.int64)
                np.add.at(counts, low | middle << 8 | high << 16, 1)
        if current is not None:
            yield marks(current, counts)

    return run


def _written_out(longest: int, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each phrase with a frequent fingerprint: text, count and smallest document; the empty phrase counts all words."""

    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch, "text"):
                block = _Block(part)
                lengths = block.ends - block.starts
                inside = np.repeat(block.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                texts = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(block.raw[inside]))
                name = texts.dictionary_encode().indices.to_numpy()
                # Rows by ascending document, so that the smallest place is the smallest document.
                order = pc.sort_indices(part.column("doc_id")).to_numpy()
                place = np.empty(len(part), np.int64)
                place[order] = np.arange(len(part))
                of_word = place[block.row]
                good = np.ones(len(lengths) + 1, bool)
                for size in range(1, longest + 1):
                    prints = block.fingerprints(size)
                    # Both phrases that are one word shorter have to be frequent too.
                    good = block.unbroken(size) & _marked(shared.value, prints) & good[:-1] & good[1:]
                    at = np.flatnonzero(good)
                    _, first, group, counts = np.unique(prints[at], return_index=True, return_inverse=True, return_counts=True)
                    same = block.lang[block.row[at]] == block.lang[block.row[at[first][group]]]
                    for i in range(size):
                        same &= name[at + i] == name[at[first][group] + i]
                    least = np.full(len(first), len(part))
                    np.minimum.at(least, group[same], of_word[at[same]])
                    # Another phrase with the same fingerprint goes out occurrence by occurrence.
                    other = at[~same]
                    start = np.concatenate([at[first], other])
                    n = np.concatenate([np.bincount(group[same], minlength=len(first)), np.ones(len(other), np.int64)])
                    document = order[np.concatenate([least, of_word[other]])]
                    phrase = pc.binary_join_element_wise(*[texts.take(pa.array(start + i)) for i in range(size)], " ")
                    yield _phrases(part, block.row[start], phrase, n, document)
                total = np.bincount(block.row, minlength=len(part))
                every = np.arange(len(part))
                yield _phrases(part, every, pa.array([""] * len(part), pa.string()), total, every)

    return lambda batches: _added_up(of_blocks(batches))


def _added_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each phrase of a task; with more than ``PHRASES_AT_ONCE`` different ones, the rarer half goes out early."""
    pending: list[pa.RecordBatch] = []
    rows = 0
    for batch in found:
        pending.append(batch)
        rows += len(batch)
        if rows > 2 * PHRASES_AT_ONCE:
            pending = _summed(pending)
            rows = sum(map(len, pending))
            if rows > PHRASES_AT_ONCE:
                held = pa.Table.from_batches(pending)
                order = pc.sort_indices(held, [("n", "ascending")])
                yield from held.take(order[: rows // 2]).to_batches()
                pending = held.take(order[rows // 2 :]).to_batches()
                rows -= rows // 2
    if pending:
        yield from _summed(pending)


def _summed(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(batches).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum"), ("first_doc", "min")])
    return groups.select(["lang", "phrase", "n_sum", "first_doc_min"]).rename_columns(["lang", "phrase", "n", "first_doc"]).combine_chunks().to_batches()


def _phrases(part: pa.RecordBatch, row: np.ndarray, phrase: pa.Array, n: np.ndarray, document: np.ndarray) -> pa.RecordBatch:
    columns = [part.column("lang").take(pa.array(row)), phrase, pa.array(n), part.column("doc_id").take(pa.array(document))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n", "first_doc"])


def _round(rows: DataFrame, sizes: list[int], least: int, bits: np.ndarray) -> np.ndarray:
    """The map with the frequent phrases of these sizes; as much as the map's own size reaches the Spark driver."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)
    kind = "bucket int, places binary"
    buckets = rows.select("lang", "text").mapInArrow(_bucketed(sizes, least, shared), kind).repartition("bucket").sortWithinPartitions("bucket")
    bits = bits.copy()
    width = len(bits) >> BUCKET_BITS
    for bucket, found in buckets.mapInArrow(_frequent(least), kind).toPandas().itertuples(index=False):
        bits[bucket * width : (bucket + 1) * width] |= np.frombuffer(found, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in its language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A-Z is read as a-z; no phrase runs over a line end or one of ``.,;:!?``.
    Returns ``lang``, ``phrase`` (words joined by one blank), ``n`` and
    ``first_doc``, the smallest document that holds it (null if none of them has an
    id). Each language also has the empty phrase, which counts all its words.

    A null language is ``und``, a null text empty; repeated rows count each
    time; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for sizes in ([1], [2], list(range(3, max_words + 1))):
        if sizes and max(sizes) <= max_words:
            bits = _round(rows, sizes, min_count, bits)
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(_written_out(max_words, spark.sparkContext.broadcast(bits)), f"lang string, phrase string, n bigint, first_doc {kind}")
    counted = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("first_doc").alias("first_doc"))
    return counted.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two words or more by how much their words belong together.

    A phrase that occurs ``a`` times is cut where that speaks least for it, into
    parts that occur ``l`` and ``r`` times; of ``n`` words in all, its ``score`` is
    ``floor(1000 * a * n / (l * r))``. A phrase that only occurs inside one longer
    phrase is left out. Ties go to the more frequent phrase, then by its bytes.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``,
    ``score`` and ``first_doc``. Nulls and odd rows are treated as in
    ``frequent_phrases``, which reads ``docs``.
    """
    folder = fs.fresh_dir(docs.sparkSession, "phrases")
    frequent_phrases(docs, max_words, min_count).write.parquet(f"{folder}/frequent")
    known = docs.sparkSession.read.parquet(f"{folder}/frequent")
    split = F.split("phrase", " ")
    candidates = known.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), "first_doc", split.alias("w"))
    joined = lambda w, start, length: F.array_join(F.slice(w, start, length), " ")

    # Any longer phrase around one has another around it that is one word longer, and no rarer.
    shorter = F.explode(F.array(joined("w", F.lit(1), F.size("w") - 1), joined("w", F.lit(2), F.size("w") - 1)))
    around = candidates.where(F.size("w") > 2).select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = candidates.join(around, ["lang", "phrase"], "left").where("longer is null or longer < a")

    part = lambda name: known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = own.select("lang", "phrase", "a", "first_doc", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "first_doc", "k", joined("w", F.lit(1), F.col("k")).alias("l_part"), joined("w", F.col("k") + 1, F.size("w")).alias("r_part")
    )
    total = known.where("phrase = ''").select("lang", "n")
    exact = "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(total, "lang").withColumn("score", F.expr(exact))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n", "first_doc")).alias("cut")).select("lang", "phrase", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score", "first_doc")
