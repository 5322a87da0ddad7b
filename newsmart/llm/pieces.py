"""Token ids of whole texts by a sentencepiece model, with the bytes that each id stands for.

Texts are normalised here: the longest entry of the model's character map that
matches decides, other characters stay, and each character written remembers
which bytes of the text it came from. The model then only cuts normalised text
into pieces, and every piece is projected back to its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from newsmart.llm import words
from newsmart.session import ship_package

_BLANK, _VISIBLE_BLANK = 0x20, 0x2581
# Normaliser settings of a model definition: no blank in front, blanks neither merged nor replaced.
# Settings at the end of a definition win over earlier ones.
_PLAIN = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _bytes_each(points: np.ndarray) -> np.ndarray:
    """Length of each character in UTF-8."""
    return 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)


class Normalizer:
    """Rewrites texts as the model asks and keeps track of where each character came from."""

    def __init__(self, model: bytes):
        library = SentencePieceNormalizer(model_proto=model)
        try:
            self.entries = dict(library.decompile())
        except RuntimeError:  # the model has no character map
            self.entries = {}
        self.longest: dict[str, int] = {}
        for source in self.entries:
            self.longest[source[0]] = max(self.longest.get(source[0], 0), len(source))
        self.begins = re.compile("[" + re.escape("".join(self.longest)) + "]") if self.longest else None
        self.blank = ord(library.normalize("a b").strip("▁ ")[1])
        self.leads = library.normalize("a") != "a"
        self.merges = library.normalize("a  b") == library.normalize("a b")
        if library.normalize("a").startswith("a") and self.leads:
            raise ValueError("models that write the added blank behind the text are not supported")

    def _mapped(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Where entries of the map match, from left to right, the longest one each time."""
        at = 0
        while found := self.begins.search(text, at):
            at = found.start()
            for length in range(self.longest[text[at]], 0, -1):
                if (new := self.entries.get(text[at : at + length])) is not None and at + length <= len(text):
                    yield at, at + length, new
                    at += length
                    break
            else:
                at += 1

    def normalize(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of the normalised text, and where the bytes behind each one start and end."""
        points = _code_points(text)
        ends = np.cumsum(_bytes_each(points))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        if self.begins and self.begins.search(text):
            parts, at = [], 0
            for low, high, new in self._mapped(text):
                written = _code_points(new)
                parts += [(points[at:low], starts[at:low], ends[at:low]), (written, np.full(len(written), starts[low]), np.full(len(written), ends[high - 1]))]
                at = high
            parts.append((points[at:], starts[at:], ends[at:]))
            points, starts, ends = (np.concatenate(column) for column in zip(*parts))
        if self.merges:
            blank = points == _BLANK
            keep = ~(blank & np.concatenate([[True], blank[:-1]])) if len(blank) else ~blank
            if keep.any() and blank[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            points, starts, ends = points[keep], starts[keep], ends[keep]
        if self.leads and len(points):
            points, starts, ends = (np.concatenate([[first], rest]) for first, rest in ((_BLANK, points), (starts[0], starts), (starts[0], ends)))
        return np.where(points == _BLANK, self.blank, points).astype(np.uint32), starts, ends


class Encoder:
    def __init__(self, model: bytes):
        self.normalizer = Normalizer(model)
        self.processor = SentencePieceProcessor(model_proto=model + _PLAIN)
        size = self.processor.vocab_size()
        if not any(map(self.processor.is_byte, range(size))):
            raise ValueError("the model must spell unknown characters as bytes")
        # Bytes that a piece takes of the normalised text.
        self.lengths = np.array([1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).encode()) for i in range(size)])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids and the first and last bytes, end exclusive, that each id stands for."""
        made = [self.normalizer.normalize(text) for text in texts]
        plain = [points.tobytes().decode("utf-32-le") for points, _, _ in made]
        first, last = self.processor.bos_id(), self.processor.eos_id()
        for text, (points, starts, ends), ids in zip(texts, made, self.processor.encode(plain, num_threads=1, return_type="numpy")):
            size = int(ends[-1]) if len(ends) else len(text.encode())
            character = np.repeat(np.arange(len(points)), _bytes_each(points))
            to = np.cumsum(self.lengths[ids])
            spans = np.zeros((len(ids) + 2, 2), np.uint32)
            spans[1:-1, 0] = starts[character[to - self.lengths[ids]]]
            spans[1:-1, 1] = ends[character[to - 1]]
            spans[-1] = size
            yield np.concatenate([[first], ids, [last]]).astype("<u4"), spans


def _encoded(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            for part in words.blocks(batch, "text"):
                found = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                ids, spans = zip(*((i.tobytes(), s.astype("<u4").tobytes()) for i, s in found))
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(ids, pa.binary()), pa.array(spans, pa.binary())], names=part.schema.names)

    return run


def _decoded(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for part in words.blocks(batch, "token_ids"):
                ids = [np.frombuffer(x or b"", "<u4").astype(np.int32) for x in part.column("token_ids").to_pylist()]
                texts = pa.array([processor.decode(i) if len(i) else "" for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=part.schema.names)

    return run


def _shared_model(docs: DataFrame, model_file: str):
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, ``token_spans`` and ``n_tokens``.

    ``model_file`` lies on the machine that runs the Spark driver. The ids are
    those that the model gives for the whole ``text``, begin and end ids
    included, packed as little-endian unsigned 32-bit integers. ``token_spans``
    holds two such integers for each id: where its bytes start in the UTF-8
    text, and where they end (exclusive). Ids that spell one character byte by
    byte all have that character's span; the begin and end ids have empty ones.

    A null or empty text has the begin and the end id. Existing columns of these
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "token_spans", "n_tokens")]
    rows = docs.select(*kept, *[F.lit(None).cast("binary").alias(c) for c in ("token_ids", "token_spans")])
    rows = rows.mapInArrow(_encoded(_shared_model(docs, model_file)), rows.schema)
    return rows.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that the model gives for ``token_ids``.

    Null ids give an empty text. An existing column ``decoded`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in encoded.columns if c != "decoded"]
    rows = encoded.select(*kept, F.lit(None).cast("string").alias("decoded"))
    return rows.mapInArrow(_decoded(_shared_model(encoded, model_file)), rows.schema)
