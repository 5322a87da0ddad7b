"""Toxicity of texts by two Kneser-Ney word models, one of toxic and one of ordinary texts.

Each model gives the probability of a word after the one before it. Pairs of
words that few texts hold fall back on the word alone, which counts by how many
different words it follows; rare words fall back on the counts of both classes
together, so they say next to nothing. An expression counts once for each text
that holds it. Words that no toxic text holds say nothing.

A text is judged by the difference of its two log-likelihoods per word, by its
most telling word and by its most telling pair; a logistic curve turns these
into a score.

Counts are a Spark table that grows with the texts. What the models say is kept
as sorted hashes: they are sent to every task while they are few, and joined
with the words of the texts beyond that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmart.llm import words
from newsmart.session import ship_package
from newsmart.sources import fs

# Texts, at most, that fit the logistic curve.
CALIBRATION_DOCUMENTS = 20_000
# Expressions that are sent to every task, at most: 32 MB.
BROADCAST_EXPRESSIONS = 2_000_000
# A word says something on its own once it follows so many words, a pair once so many texts hold it.
MIN_CONTEXTS, MIN_TEXTS = 3, 5
_WORD_DISCOUNT, _PAIR_DISCOUNT = 0.7, 0.9
_START = np.uint64(1)
_TURN = 21
# Rows of counted pairs that a task gathers before it sends them on: about 100 MB while they are sorted.
_GATHERED = 1_000_000
# Tasks, at most, that share the pairs of one word.
_SPREAD = 8
# Columns of what the curve looks at.
_MEAN, _WORD, _PAIR = _FEATURES = ("toxicity per word", "toxicity of a word", "toxicity of a pair")
_CLASSES = ("toxic", "ordinary")
_COUNTS = (*_CLASSES, "toxic_held", "ordinary_held")


def _pair_key(before, word, left: Callable, right: Callable, either: Callable, differ: Callable):
    """One hash for two: the first with the second's bits turned."""
    return differ(before, either(left(word, _TURN), right(word, 64 - _TURN)))


def _expressions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the word before each, and where each text's words start and the last end."""
    found, first = words.word_hashes(texts, words.PUNCTUATION)
    before = np.concatenate([[_START], found[:-1]]).astype(np.uint64)[: len(found)]
    before[first[:-1][np.diff(first) > 0]] = _START
    return found, before, first


def _keys(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    turn = lambda shift: lambda x, n: shift(x, np.uint64(n))
    return _pair_key(before, word, turn(np.left_shift), turn(np.right_shift), np.bitwise_or, np.bitwise_xor).view(np.int64)


def _new(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return new


def _added_up(before: np.ndarray, word: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """One row for each pair, sorted, with the sums of its counts."""
    order = np.lexsort((before, word))
    before, word = before[order], word[order]
    first = np.flatnonzero(_new(word, before))
    return [before[first], word[first], *[np.add.reduceat(n[order], first) if len(first) else n for n in counts]]


def _pairs_of(part: pa.RecordBatch) -> list[np.ndarray]:
    """How many texts of each class hold a pair of neighbouring words."""
    word, before, first = _expressions(part.column("text"))
    row = np.repeat(np.arange(len(part)), np.diff(first))
    pair, toxic = _keys(word, before), part.column("toxic").to_numpy(zero_copy_only=False) > 0
    order = np.lexsort((row, pair))
    held = order[_new(pair[order], row[order])]
    return _added_up(before[held].view(np.int64), word[held].view(np.int64), *[of[row[held]].astype(np.int64) for of in (toxic, ~toxic)])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of ``_pairs_of``, added up over as many texts as fit ``_GATHERED``, so that a common pair is few rows."""
    sent = lambda columns: pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "word", *_CLASSES])
    gathered: list[list[np.ndarray]] = []
    for batch in batches:
        for part in words.blocks(batch, "text"):
            gathered.append(_pairs_of(part))
            if sum(len(columns[0]) for columns in gathered) > _GATHERED:
                gathered = [_added_up(*map(np.concatenate, zip(*gathered)))]
                if len(gathered[0][0]) > _GATHERED // 2:
                    yield sent(gathered.pop())
    if gathered:
        yield sent(_added_up(*map(np.concatenate, zip(*gathered))))


def _counts(labelled: DataFrame) -> DataFrame:
    """Texts of each class by pair of words, for pairs in ``MIN_TEXTS`` texts or more. Where ``before`` is null, the
    different words before each word, and in ``toxic_held`` and ``ordinary_held`` how often texts hold the word.
    """
    total = lambda rows, columns: rows.agg(*[F.sum(c).alias(c) for c in columns])
    blocks = labelled.mapInArrow(_pairs, "before bigint, word bigint, toxic bigint, ordinary bigint")
    # The pairs of a word meet in few tasks, so its sums take few rows.
    blocks = blocks.withColumn("share", F.pmod("before", F.lit(_SPREAD))).repartition("word", "share")
    pairs = total(blocks.groupBy("word", "share", "before"), _CLASSES)
    row = lambda before, counts: F.struct(before.alias("before"), F.col("word").alias("word"), *[n.alias(c) for c, n in zip(_COUNTS, counts)])
    held = [F.col(c) for c in _CLASSES]
    alone = row(F.lit(None).cast("bigint"), [*[(n > 0).cast("bigint") for n in held], *held])
    pair = F.when(held[0] + held[1] >= MIN_TEXTS, row(F.col("before"), [*held, *held]))
    parts = pairs.select(F.explode(F.array(alone, pair)).alias("part")).where("part is not null")
    return fs.written(total(parts.select("part.*").groupBy("before", "word"), _COUNTS), "toxicity-counts")


def _log_ratios(counts: DataFrame) -> DataFrame | None:
    """Per ``key`` of a word or pair what it adds to the difference of the log-likelihoods, and how ``telling`` it is.

    None if a class has no words.
    """
    alone = counts.where("before is null")
    total = alone.agg(*[F.sum(c).alias(c) for c in _CLASSES], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in _CLASSES]).first()
    if not (total.toxic and total.ordinary):
        return None
    share = (F.col("toxic") + F.col("ordinary")) / F.lit(float(total.toxic + total.ordinary))
    left = lambda n, discount: F.greatest(n - F.lit(discount), F.lit(0.0))
    single = lambda c: (left(F.col(c), _WORD_DISCOUNT) + F.lit(_WORD_DISCOUNT * total[f"{c}_kinds"]) * share) / F.lit(float(total[c]))
    ratio = F.ln(F.col("toxic_p") / F.col("ordinary_p"))
    known = F.when((F.col("toxic") > 0) & (F.col("toxic") + F.col("ordinary") >= MIN_CONTEXTS), ratio).otherwise(F.lit(0.0))
    singles = alone.select("word", *_CLASSES, *[single(c).alias(f"{c}_p") for c in _CLASSES]).select("word", "toxic_p", "ordinary_p", known.alias("alone"))

    pairs = counts.where("before is not null").select("before", "word", F.col("toxic").alias("toxic_texts"), F.col("ordinary").alias("ordinary_texts"))
    kept = pairs.groupBy("before").agg(*[F.sum(f"{c}_texts").alias(f"{c}_pairs") for c in _CLASSES], *[F.sum(left(F.col(f"{c}_texts"), _PAIR_DISCOUNT)).alias(f"{c}_kept") for c in _CLASSES])
    # A word is followed as often as it is held, and at least by its known pairs; texts start with a mark that isn't held.
    followed = lambda c: F.greatest(F.coalesce(F.col(f"{c}_held"), F.lit(0)), F.col(f"{c}_pairs"), F.lit(1))
    held = alone.select(F.col("word").alias("before"), "toxic_held", "ordinary_held")
    after = kept.join(held, "before", "left").select("before", *[followed(c).alias(f"{c}_after") for c in _CLASSES], *[(1 - F.col(f"{c}_kept") / followed(c)).alias(f"{c}_rest") for c in _CLASSES])
    fallback = F.ln(F.col("toxic_rest") / F.col("ordinary_rest"))
    paired = lambda c: left(F.col(f"{c}_texts"), _PAIR_DISCOUNT) / F.col(f"{c}_after") + F.col(f"{c}_rest") * F.col(f"{c}_p")
    both = F.ln(paired("toxic") / paired("ordinary"))
    key = _pair_key(F.col("before"), F.col("word"), F.shiftleft, F.shiftrightunsigned, Column.bitwiseOR, Column.bitwiseXOR)
    rows = [
        singles.where("alone != 0").select(F.col("word").alias("key"), F.col("alone").alias("added"), F.col("alone").alias("telling")),
        after.select(F.col("before").alias("key"), fallback.alias("added"), F.lit(None).cast("double").alias("telling")),
        pairs.join(singles, "word").where("toxic_texts > 0 or alone != 0").join(after, "before").select(key.alias("key"), (both - F.col("alone") - fallback).alias("added"), both.alias("telling")),
    ]
    every = rows[0].unionAll(rows[1]).unionAll(rows[2]).groupBy("key").agg(F.sum("added").alias("added"), F.coalesce(F.max("telling"), F.lit(0.0)).alias("telling"))
    return fs.written(every.select("key", F.col("added").cast("float"), F.col("telling").cast("float")), "toxicity-model")


@dataclass
class Model:
    """The table of log ratios (none if nothing was learned) and the logistic curve over the features of a text."""

    ratios: DataFrame | None = None
    broadcast_expressions: int = BROADCAST_EXPRESSIONS
    centre: np.ndarray = field(default_factory=lambda: np.zeros(len(_FEATURES)))
    spread: np.ndarray = field(default_factory=lambda: np.ones(len(_FEATURES)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(_FEATURES) + 1))

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, held back a little so that clear cases stay finite."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        rows = np.column_stack([(features - self.centre) / self.spread, np.ones(len(features))])
        pull, self.weights = np.diag([1e-2] * features.shape[1] + [1e-4]), np.zeros(features.shape[1] + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))
            slope = (rows * (p * (1 - p))[:, None]).T @ rows + pull
            self.weights = self.weights - np.linalg.solve(slope, rows.T @ (p - toxic) + pull @ self.weights)

    def curve(self) -> Column:
        line = F.lit(float(self.weights[-1]))
        for name, centre, spread, weight in zip(_FEATURES, self.centre, self.spread, self.weights):
            line = line + (F.col(name) - F.lit(float(centre))) * F.lit(float(weight / spread))
        return 1 / (1 + F.exp(-F.greatest(F.least(line, F.lit(30.0)), F.lit(-30.0))))


def _looked_up(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill the last columns, the features, from the log ratios at hand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, added, telling = shared.value
        for batch in batches:
            for part in words.blocks(batch, "text"):
                word, before, first = _expressions(part.column("text"))
                sums, most, length = np.zeros(len(word)), [], np.diff(first)
                for wanted in (word.view(np.int64), _keys(word, before)):
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    known = keys[at] == wanted
                    sums += np.where(known, added[at], 0)
                    says = np.append(np.where(known, telling[at], 0), 0).astype(np.float64)
                    most.append(np.where(length > 0, np.maximum(np.maximum.reduceat(says, first[:-1]), 0), 0.0))
                mean = np.diff(np.concatenate([[0.0], np.cumsum(sums)])[first]) / np.maximum(length, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[: -len(_FEATURES)], *map(pa.array, [mean, *most])], names=part.schema.names)

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and pairs of each row's text, each once with the number of times it occurs, and the text's length."""
    for batch in batches:
        for part in words.blocks(batch, "text"):
            word, before, first = _expressions(part.column("text"))
            ids = part.column("row").to_numpy()
            for row, start, end in zip(ids, first[:-1], first[1:]):
                for paired, found in enumerate((word[start:end].view(np.int64), _keys(word[start:end], before[start:end]))):
                    keys, n = np.unique(found, return_counts=True)
                    columns = [np.full(len(keys), row), keys, n / max(1, end - start), np.full(len(keys), paired == 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "key", "share", "paired"])


def _with_features(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the features of each text."""
    zero = F.lit(0.0)
    if model.ratios is None or not (size := model.ratios.count()):
        return docs.withColumns(dict.fromkeys(_FEATURES, zero))
    spark = docs.sparkSession
    if size <= model.broadcast_expressions:
        table = model.ratios.toArrow().sort_by("key")
        shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("key", "added", "telling")))
        rows = docs.withColumns(dict.fromkeys(_FEATURES, F.lit(None).cast("double")))
        return rows.mapInArrow(_looked_up(shared), rows.schema)
    # Written, so that a repeated task finds the same row numbers.
    rows = fs.written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")), "toxicity-rows")
    listed = rows.select("row", F.col("doc.text").alias("text")).mapInArrow(_listed, "row bigint, key bigint, share double, paired boolean")
    most = lambda paired: F.greatest(F.max(F.when(F.col("paired") == paired, F.col("telling"))), zero)
    sums = [F.sum(F.col("share") * F.col("added")).alias(_MEAN), most(False).alias(_WORD), most(True).alias(_PAIR)]
    found = listed.join(model.ratios, "key").groupBy("row").agg(*sums)
    return rows.join(found, "row", "left").select("doc.*", *[F.coalesce(F.col(f"`{c}`"), zero).alias(c) for c in _FEATURES])


def train(labelled: DataFrame, fits: DataFrame | None = None, broadcast_expressions: int = BROADCAST_EXPRESSIONS) -> Model:
    """A model from rows of ``text`` and ``toxic`` (1 or 0).

    All texts of ``labelled`` are counted, and up to ``CALIBRATION_DOCUMENTS``
    rows of ``fits`` fit the curve; they must be others. Without ``fits``, a
    third of ``labelled`` by hash takes this part. Rows with a null in either
    column are left out. If the texts that fit the curve are all of one class,
    every score is that class; without texts it is 0.
    """
    ship_package(labelled.sparkSession)
    usable = lambda rows: rows.select(F.col("toxic").cast("int").alias("toxic"), "text").where("toxic is not null and text is not null")
    counted = usable(labelled)
    if fits is None:
        third = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
        counted, fits = counted.where(~third), counted.where(third)
    model = Model(_log_ratios(_counts(counted)), broadcast_expressions)
    known = _with_features(usable(fits).limit(CALIBRATION_DOCUMENTS), model).select("toxic", *_FEATURES).toPandas()
    toxic = known["toxic"].to_numpy(dtype=float)
    if 0 < toxic.sum() < len(toxic):
        model.fit(known[list(_FEATURES)].to_numpy(), toxic)
    else:
        model.weights[-1] = 30.0 if toxic.sum() else -30.0
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the score of each ``text`` from 0 to 1; a column of this name is replaced.

    A null text and one without words get the score of a text that says nothing.
    """
    ship_package(docs.sparkSession)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "toxicity"]
    return _with_features(docs.select(*kept), model).select(*kept, model.curve().alias("toxicity"))
