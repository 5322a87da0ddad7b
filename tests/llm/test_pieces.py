"""Piece ids against the sentencepiece library itself."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from newsmart.llm import pieces

TEXTS = [
    None, "", " ", "  a  b ", "▁x", "a\x00b", "<s> </s> <unk>", "\n\n x\ty\r\n", "ﬁ Å １ ㍿ a", "\U0001f600\U0001f468‍\U0001f469",
    "日本　語 ", "ｶﾞ 가", "word " * 20_000, "x" * 30_000, "́́a", "tie", "tie",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_spans_and_round_trip(docs_of, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    encoded = pieces.encode(docs_of(TEXTS, extra="token_ids token_spans decoded points"), model_file)
    for row in pieces.decode(encoded, model_file).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids) and row.points == "own"
        raw, before = text.encode(), 0
        for i, (start, end) in zip(ids, np.frombuffer(row.token_spans, "<u4").reshape(-1, 2).tolist()):
            piece = library.id_to_piece(i)
            if not library.is_control(i) and not library.is_byte(i):
                assert raw[start:end].decode().replace(" ", "▁") in (piece, piece[1:])
            assert before <= end and start <= end
            before = end
        assert before == len(raw)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("settings", [(True, True, True), (True, False, True), (False, True, True), (True, True, False)])
def test_character_map_equals_the_library(rule, settings):
    names = ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces")
    library = SentencePieceNormalizer(rule_name=rule, **dict(zip(names, settings)))
    own = pieces.Normalizer(library.serialized_model_proto())
    for text in TEXTS[1:]:
        points, starts, ends = own.normalize(text)
        assert points.tobytes().decode("utf-32-le") == library.normalize(text)
        assert len(points) == len(starts) == len(ends) and (starts <= ends).all() and (np.diff(starts) >= 0).all()
