"""The language of texts by interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the two
before it. The language whose model needs the fewest bits per character wins; a
text that even this model describes far worse than the texts of its language is
rejected.

Letters are read in lower case, each as itself; everything else is a space. A
run of three letters is one 64-bit number, and a model is a few sorted arrays of
such numbers: about 30 bytes for each different run that its language has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmart.llm import words
from newsmart.llm.columns import set_aside
from newsmart.session import ship_package

UNKNOWN = "und"
# A text is rejected if it needs LIMIT_FACTOR times the bits per character that this share of its language's texts stays within.
LIMIT_QUANTILE, LIMIT_FACTOR = 0.99, 1.75
# Short texts vary more: the limit is higher by this much over the root of the length.
_SHORT_MARGIN = 2.0
# Characters of a run, and the bits that hold any one of them.
_ORDER, _BITS = 3, 21
# Letters that a model spreads over which it has never seen: about as many as there are.
_LETTERS = 1 << 17
_DISCOUNT = 0.75


def _letter(point: int) -> int:
    """The lower-case form of a letter; 0 for everything else."""
    return ord(chr(point).lower()[0]) if chr(point).isalpha() else 0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The letter of every character of the basic plane."""
    return np.array([_letter(point) for point in range(1 << 16)], np.int64)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of three characters, and where each text's runs start and the last end.

    Other characters than letters count as one space each time they part
    letters. Each text starts after two spaces of its own.
    """
    plain = pc.fill_null(texts, "").to_pylist()
    points = np.frombuffer("".join("\0\0" + t for t in plain).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in plain])])
    kind = _letters()[np.minimum(points, 0xFFFF)]
    beyond = np.flatnonzero(points > 0xFFFF)
    kind[beyond] = [_letter(int(p)) for p in points[beyond]]
    keep = kind > 0
    keep[1:] |= kind[:-1] > 0
    lead = np.concatenate([starts[:-1], starts[:-1] + 1])
    keep[lead] = True
    kind = kind[keep]
    before = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = np.zeros(len(kind), np.int64)
    codes[2:] = (kind[:-2] << 2 * _BITS) | (kind[1:-1] << _BITS) | kind[2:]
    real = np.ones(len(kind), bool)
    real[np.concatenate([before[:-1], before[:-1] + 1])] = False
    return codes[real], before - 2 * np.arange(len(before))


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    """The value of each wanted key among sorted ones."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


@dataclass
class Order:
    """Sorted runs of one length with the share that each has after its context, and contexts with what they leave to shorter runs."""

    runs: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


@dataclass
class Models:
    """Per language its orders, the shortest runs first, and its limit for rejection."""

    languages: list[str]
    orders: list[list[Order]]
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))  # bits per character


def _kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[Order]:
    """The orders of a language from the sorted codes of its runs; shorter runs count by how many characters they follow."""
    orders = []
    for length in range(_ORDER, 0, -1):
        contexts, of = np.unique(codes >> _BITS, return_inverse=True)
        seen, followers = np.bincount(of, counts), np.bincount(of)
        orders.append(Order(codes, ((counts - _DISCOUNT) / seen[of]).astype(np.float32), contexts, (_DISCOUNT * followers / seen).astype(np.float32)))
        codes, counts = np.unique(codes & ((1 << _BITS * (length - 1)) - 1), return_counts=True)
    return orders[::-1]


def _logs(orders: list[Order], codes: np.ndarray) -> np.ndarray:
    """Log2 probability of the last character of each run after the others."""
    p = np.full(len(codes), 1 / _LETTERS)
    for length, order in enumerate(orders, 1):
        run = codes & ((1 << _BITS * length) - 1)
        p = _found(order.runs, order.shares, run, 0.0) + _found(order.contexts, order.left, run >> _BITS, 1.0) * p
    return np.log2(p)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each language by block of texts."""
    for batch in batches:
        for part in words.blocks(batch, "text"):
            codes, first = _runs(part.column("text"))
            languages = part.column("lang").dictionary_encode()
            of_code = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(first))
            for i, language in enumerate(languages.dictionary.to_pylist()):
                found, n = np.unique(codes[of_code == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(n)], names=["lang", "code", "n"])


def _scored(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: Models = shared.value
        for batch in batches:
            for part in words.blocks(batch, "text"):
                codes, first = _runs(part.column("text"))
                letters = np.diff(np.concatenate([[0], np.cumsum(codes % (1 << _BITS) > 0)])[first])
                length = np.maximum(np.diff(first), 1)
                different, of = np.unique(codes, return_inverse=True)
                sums = [np.diff(np.concatenate([[0.0], np.cumsum(_logs(orders, different)[of])])[first]) for orders in models.orders]
                bits = -np.array(sums, float).reshape(len(sums), len(length)) / length
                known = (letters > 0) & (len(sums) > 0)
                best = bits.argmin(axis=0) if sums else np.zeros(len(length), int)
                lowest = bits.min(axis=0) if sums else np.full(len(length), np.inf)
                # Shares of the likelihoods, with the root of the length for its length: characters depend on one another.
                share = 1 / np.exp2((lowest - bits) * np.sqrt(length)).sum(axis=0) if sums else np.zeros(len(length))
                limits = models.limits[best] * (1 + _SHORT_MARGIN / np.sqrt(length)) if sums else np.zeros(len(length))
                names = [models.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                found = [pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0)), pa.array(lowest, mask=~known), pa.array(~known | (lowest > limits))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-4], *found], names=part.schema.names)

    return run


def train(docs: DataFrame) -> Models:
    """Models of all languages in ``lang``, from every ``text`` with one.

    Rows with a null in either column teach nothing. Each language has its own
    limit for rejection, from the bits per character of all its texts: a high
    quantile, so that a few odd texts do not move it, and a margin for texts
    that are shorter or were not learned from.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = labelled.mapInArrow(_count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    models = Models([], [])
    for language, rows in counts.sort_values(["lang", "code"]).groupby("lang"):
        models.languages.append(str(language))
        models.orders.append(_kneser_ney(rows["code"].to_numpy(), rows["n"].to_numpy()))
    models.limits = np.full(len(models.languages), np.inf)
    usual = identify(labelled, models).groupBy("lang").agg(F.percentile_approx("lang_bits", LIMIT_QUANTILE).alias("bits"))
    found = {str(row.lang): row.bits for row in usual.collect()}
    # A language without a single letter in its texts describes no text with letters.
    models.limits = np.array([LIMIT_FACTOR * (found.get(language) or 0.0) for language in models.languages])
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with the language of each ``text``.

    Adds ``lang_pred``, ``lang_score`` (0 to 1), ``lang_bits`` (bits per
    character under the best model) and ``lang_rejected``. A null text and one
    without a letter are ``und``, with score 0 and no bits, and rejected; so is
    every text if the models know no language. Columns of these names are
    replaced.
    """
    ship_package(docs.sparkSession)
    added = {"lang_pred": "string", "lang_score": "double", "lang_bits": "double", "lang_rejected": "boolean"}
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()])
    return rows.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(models)), rows.schema)


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` models trained on its ``lang`` do not reject, with their columns as they are."""
    models = train(docs)
    return set_aside(docs, ["text"], lambda d: identify(d, models).where(~F.col("lang_rejected")))
