"""Token ids of whole documents, encoding repeated text once.

A rolling hash over the last few words decides where a text is cut, so equal
passages give equal chunks wherever they stand. Chunks seen before are taken
from a bounded memory, others are put together from their words, and only new
words reach the tokenizer, many in one text. Where two chunks meet, the words on both sides are
encoded together; if that differs from what the chunks give, the chunks are
merged and encoded as one, until the joins agree.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsmart.llm import words
from newsmart.session import ship_package

# Words that decide on a cut, and the mean number of words between cuts (a power of two).
CUT_WORDS, CHUNK_WORDS = 3, 64
# Text bytes encoded at once: the arrays over them and the new texts of a block take many times that.
BLOCK_BYTES = 1 << 18
# Texts whose ids a worker remembers, in each of two generations.
MEMORY_WORDS, MEMORY_CHUNKS, MEMORY_JOINS = 150_000, 10_000, 20_000
# New words that reach the tokenizer in one text.
WORDS_AT_ONCE = 1000
# One character of each kind that may behave in its own way beside white space.
_KINDS = ["a", "Z", "7", ".", "'", "'s", "-", "\u00e9", "\u0301", "\u00df", "\u044f", "\u8a9e", "\u200b", "\u00a0", "\U0001f600"]


class Memory(dict):
    """A dictionary that forgets what was not asked for in a while."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.old = size, {}

    def missing(self, keys: set[bytes]) -> set[bytes]:
        """The keys that are not known; the others can be looked up until the next call."""
        if len(self) > self.size:
            self.old = dict(self)
            self.clear()
        # Not by set operations: those would run over all that is remembered.
        unknown = {k for k in keys if k not in self}
        again = {k for k in unknown if k in self.old}
        self.update((k, self.old[k]) for k in again)
        return unknown - again


class Encoder:
    """Gives the ids that the tokenizer gives for a whole text, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words, self.chunks, self.joins = Memory(MEMORY_WORDS), Memory(MEMORY_CHUNKS), Memory(MEMORY_JOINS)
        self.by_words = self._white_space_parts_words()
        self.lengths = self._text_lengths(json.loads(definition)["model"])

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _white_space_parts_words(self) -> bool:
        """Whether words can be encoded one by one, tried on every pair of kinds of characters."""
        alone = dict(zip(_KINDS, self._encode([k.encode() for k in _KINDS])))
        tried = [(a, b, s) for a in _KINDS for b in _KINDS for s in (" ", "\n", "\t", "  ", "\r\n", " \x0b\x0c")]
        return self._encode([f"{s}{a}{s}{b}{s}".encode() for a, b, s in tried]) == [alone[a] + alone[b] for a, b, _ in tried]

    def _text_lengths(self, model: dict) -> np.ndarray | None:
        """Bytes of normalised text behind each id, or None if an id may stand for less than it spells."""
        if not self.by_words or model["type"] != "BPE" or model.get("unk_token") or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            return None
        if any(self._spelled(chr(c)) != 1 for c in range(128) if c not in words.WHITE_SPACE):
            return None
        vocabulary, suffix = self.tokenizer.get_vocab(), model.get("end_of_word_suffix") or ""
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            lengths[i] = len(token.removesuffix(suffix))
        return lengths

    def _spelled(self, word: str) -> int:
        """Bytes that ids have to spell; white space beyond ASCII becomes blanks, which they do not."""
        normalizer = self.tokenizer.normalizer
        return len((normalizer.normalize_str(word) if normalizer else word).replace(" ", "").encode())

    def _encode_words(self, new: list[bytes]) -> list[bytes]:
        """Ids of words, encoded in one text and parted where the ids have spelled a word."""
        if self.lengths is None:
            return self._encode(new)
        found = []
        for low in range(0, len(new), WORDS_AT_ONCE):
            some = new[low : low + WORDS_AT_ONCE]
            ids = self._encode([b" ".join(some)])[0]
            each = self.lengths[np.frombuffer(ids, "<u4")]
            spelled, wanted = np.cumsum(each), np.cumsum([len(w) if w.isascii() else self._spelled(w.decode()) for w in some])
            at = np.searchsorted(spelled, wanted)
            # No id spells more than its text, so if all lengths agree, so does every part.
            if each.all() and len(spelled) and spelled[-1] == wanted[-1] and (spelled[at] == wanted).all():
                ends = ((at + 1) * 4).tolist()
                found += [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]
            else:
                found += self._encode(some)
        return found

    def _learn_words(self, keys: set[bytes]) -> None:
        new = list(self.words.missing(keys))
        self.words.update(zip(new, self._encode_words(new)))

    def _learn_chunks(self, chunks: set[bytes]) -> None:
        new = self.chunks.missing(chunks)
        if not self.by_words:
            self.chunks.update(zip(new, self._encode(list(new))))
            return
        split = {c: c.split() for c in new}
        self._learn_words(set().union(*split.values()))
        ids = self.words.__getitem__
        self.chunks.update((c, b"".join(map(ids, w))) for c, w in split.items())

    def encode(self, texts: pa.Array) -> list[bytes]:
        raw, offsets = words.text_bytes(texts)
        starts, ends = words.word_spans(raw, offsets, words.WHITE_SPACE)
        first = np.searchsorted(starts, offsets)
        decides = words.window_hashes(words.span_hashes(raw, starts, ends), CUT_WORDS) % np.uint64(CHUNK_WORDS) == 0
        last = np.flatnonzero(decides) + CUT_WORDS - 1  # the word that a cut follows
        data, split, joins = raw.tobytes(), [], []
        for row, (low, high) in enumerate(zip(first[:-1], first[1:])):
            cuts = last[np.searchsorted(last, low + CUT_WORDS - 1) : np.searchsorted(last, high - 1)]
            at = [int(offsets[row]), *ends[cuts].tolist(), int(offsets[row + 1])]
            split.append([data[a:b] for a, b in zip(at[:-1], at[1:])])
            # Each cut with the word before it and the word after it.
            joins.append([(data[starts[c] : ends[c]], data[ends[c] : ends[c + 1]]) for c in cuts.tolist()])
        self._learn_chunks({c for chunks in split for c in chunks})
        agree = self._agreeing({j for row in joins for j in row})
        return [self._joined(chunks, [agree[j] for j in row]) for chunks, row in zip(split, joins)]

    def _agreeing(self, joins: set[tuple[bytes, bytes]]) -> dict[tuple[bytes, bytes], bool]:
        """Whether the words on both sides of a cut give the same ids together as apart."""
        new = list(self.joins.missing(joins))
        together = self._encode([b"".join(j) for j in new])
        if self.by_words:
            self._learn_words({side.strip() for j in new for side in j})
            apart = [self.words[left.strip()] + self.words[right.strip()] for left, right in new]
        else:
            apart = map(bytes.__add__, *(self._encode([j[i] for j in new]) for i in (0, 1)))
        self.joins.update((j, t == a) for j, t, a in zip(new, together, apart))
        return {j: self.joins[j] for j in joins}

    def _joined(self, chunks: list[bytes], agree: list[bool]) -> bytes:
        if all(agree):
            return b"".join(map(self.chunks.__getitem__, chunks))
        merged = [chunks[0]]
        for chunk, fits in zip(chunks[1:], agree):
            if fits:
                merged.append(chunk)
            else:
                merged[-1] += chunk
        return b"".join(self._encode(merged))


def _encoded(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = Encoder(definition.value)
        for batch in batches:
            for part in words.blocks(batch, "text", BLOCK_BYTES):
                ids = pa.array(encoder.encode(part.column("text")), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=part.schema.names)
        pa.default_memory_pool().release_unused()  # Spark keeps the worker for later stages

    return run


class Decoder:
    """Gives the text that the tokenizer gives for packed ids, special tokens included."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        tokens = [None] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())

    def decode(self, packed: pa.Array) -> pa.Array:
        rows = [np.frombuffer(x or b"", "<u4") for x in packed.to_pylist()]
        ids = np.concatenate(rows)
        # Definitions without a decoder only put blanks between tokens; ids without a token are left to the library.
        if self.tokenizer.decoder is None and ids.max(initial=0) < len(self.tokens):
            found = self.tokens.take(pa.array(ids))
            if not found.null_count:
                offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), found), " ")
        return pa.array(self.tokenizer.decode_batch([r.tolist() for r in rows], skip_special_tokens=False), pa.string())


def _decoded(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        decoder = Decoder(definition.value)
        for batch in batches:
            for part in words.blocks(batch, "token_ids"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoder.decode(part.column("token_ids"))], names=part.schema.names)

    return run


def _shared_definition(docs: DataFrame, tokenizer_file: str):
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    ``tokenizer_file`` is a definition of the ``tokenizers`` library on the
    machine that runs the Spark driver. The ids are those it gives for the whole
    ``text``, without added special tokens, padding or truncation. A null or
    empty text has no tokens. Existing columns of these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "n_tokens")]
    rows = docs.select(*kept, F.lit(None).cast("binary").alias("token_ids"))
    rows = rows.mapInArrow(_encoded(_shared_definition(docs, tokenizer_file)), rows.schema)
    return rows.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text the tokenizer gives for ``token_ids``, special tokens included.

    Null ids give an empty text. An existing column ``decoded`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in encoded.columns if c != "decoded"]
    rows = encoded.select(*kept, F.lit(None).cast("string").alias("decoded"))
    return rows.mapInArrow(_decoded(_shared_definition(encoded, tokenizer_file)), rows.schema)
