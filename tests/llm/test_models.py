"""Token ids against the tokenizer itself; learned models by what they get right on texts they have not seen."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsmart.llm import bpe, language, toxicity


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_text_equal_the_tokenizers(docs_of, tokenizer_file, name):
    file = tokenizer_file.replace("word_bpe_49k.json", name)
    draw = random.Random(8)
    pieces = ["the", "Ünïcode", "don't", "'s", "<|endoftext|>", "́", "12", "...", " ", "　x", "\U0001f600", "é", "passage"]
    texts = [None, "", " ", "\n\n a", "word " * 20_000, "x" * 30_000]
    texts += ["".join(draw.choice(pieces) + draw.choice((" ", "\n", "  ", "\t", "")) for _ in range(300)) for _ in range(60)]
    texts += [texts[10] + " " + texts[11]] * 3
    tokenizer = Tokenizer.from_file(file)
    encoded = bpe.encode(docs_of(texts, extra="ids"), file)
    for r in bpe.decode(encoded, file).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False) and r["text"] == texts[r.doc_id]


def _sentences(letters, count, seed):
    """Made-up languages: words from the letters given."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(4, 40))) for _ in range(count)]


def test_languages_of_unseen_texts(spark):
    kinds = {"aa": "aaeeiirst", "bb": "oouunmlkj", "cc": "éèàaceilr"}
    known = [(t, lang) for lang, letters in kinds.items() for t in _sentences(letters, 60, 1)] + [(None, "aa"), ("???", "bb"), ("ooo", None)]
    models = language.train(spark.createDataFrame(known, "text string, lang string"))
    unseen = [(t, lang) for lang, letters in kinds.items() for t in _sentences(letters, 40, 2)]
    odd = [(None, "und"), ("", "und"), ("12 ?!", "und")]
    rows = language.identify(spark.createDataFrame(unseen + odd, "text string, expected string"), models).collect()
    assert sum(r.lang_pred == r.expected for r in rows) >= 0.98 * len(rows)
    assert all(r.lang_rejected == (r.expected == "und") and 0 <= r.lang_score <= 1 for r in rows)
    assert all(r.lang_pred == "und" for r in rows if r.expected == "und")


def test_texts_of_other_languages_are_rejected(spark):
    """Made-up languages; one text in the wrong one does not open the door to others like it."""
    kinds = {"aa": ["ta", "ne", "ri", "se"], "bb": ["lo", "mu", "kon", "jul"]}
    known = [(t, lang) for lang, syllables in kinds.items() for t in _sentences(syllables, 300, 1)]
    models = language.train(spark.createDataFrame([(_sentences("vwxyzqgdp", 1, 5)[0], "aa"), *known], "text string, lang string"))
    unseen = [(t, False) for syllables in kinds.values() for t in _sentences(syllables, 100, 2)]
    unseen += [(t, True) for t in _sentences("vwxyzqgdp", 100, 2) + _sentences(["pra", "ghe", "wix", "dov"], 100, 2)]
    rows = language.identify(spark.createDataFrame(unseen, "text string, other boolean"), models).collect()
    assert all(r.lang_rejected == r.other for r in rows)


def test_letters_of_every_script_count_as_themselves(spark):
    """Made-up languages of the same word shapes, each in letters of its own, some beyond the basic plane."""
    kinds = {"el": "αβγδε", "ru": "абвгд", "ka": "აბგდე", "zh": "的一是不了", "ad": "\U0001e922\U0001e923\U0001e924\U0001e925"}
    known = [(t, lang) for lang, letters in kinds.items() for t in _sentences(letters, 30, 1)]
    models = language.train(spark.createDataFrame(known, "text string, lang string"))
    unseen = [(t.upper(), lang) for lang, letters in kinds.items() for t in _sentences(letters, 20, 2)]
    unseen += [(t, "other") for t in _sentences("אבגדה", 20, 2)]
    for r in language.identify(spark.createDataFrame(unseen, "text string, expected string"), models).collect():
        assert r.lang_rejected if r.expected == "other" else (r.lang_pred == r.expected and not r.lang_rejected)


def test_models_without_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string, toxic int")
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {(r.lang_pred, r.lang_score) for r in language.identify(texts, language.train(empty)).collect()} == {("und", 0.0)}
    assert all(r.toxicity < 0.01 for r in toxicity.score(texts, toxicity.train(empty)).collect())


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults among ordinary words mark the toxic texts."""

    def rows(seed):
        draw = random.Random(seed)
        for i, text in enumerate(_sentences("abcdefgh", 400, seed)):
            toxic = i % 4 == 0
            insult = draw.choice(["zonkhead", "zonkheads", "VRULLT"])
            yield text + (" " + insult + " " + text[:9] if toxic else ""), int(toxic)

    model = toxicity.train(spark.createDataFrame([*rows(1), (None, 1), ("x", None)], "text string, toxic int"))
    found = toxicity.score(spark.createDataFrame([*rows(2), (None, 0), ("", 0), ("?", 0)], "text string, toxic int"), model).collect()
    assert sum((r.toxicity >= 0.3) == r.toxic for r in found) >= 0.97 * len(found)
    assert all(0 <= r.toxicity <= 1 for r in found)


def test_phrases_of_ordinary_words_are_toxic(spark):
    """Made-up texts: the words are ordinary apart and toxic one after the other. A joined model scores like a broadcast one."""

    def rows(seed):
        draw = random.Random(seed)
        for i, text in enumerate(_sentences("abcdefgh", 600, seed)):
            toxic = i % 3 == 0
            yield f"{text} {'get lost' if toxic else draw.choice(['lost get', 'get it lost'])} {text[:9]}", int(toxic)

    labelled = spark.createDataFrame([*rows(1)], "text string, toxic int")
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows(2), (None, 0), ("", 0)])], "id int, text string, toxic int")
    found, joined = ({r.id: r for r in toxicity.score(texts, toxicity.train(labelled, broadcast_expressions=n)).collect()} for n in (10**6, 0))
    assert sum((r.toxicity >= 0.3) == r.toxic for r in found.values()) >= 0.97 * len(found)
    assert found.keys() == joined.keys() and all(abs(r.toxicity - joined[i].toxicity) < 1e-3 for i, r in found.items())


def test_pipeline_stages(spark, scratch):
    texts = _sentences("aaeeiirst", 30, 3)
    shared = "subscribe to our letter"
    rows = [(i, t + "\n" + shared, "aa", 0, "own") for i, t in enumerate(texts)]
    passage = " ".join(_sentences("oounmlk", 1, 4)[0].split() * 4)
    rows += [(100, texts[0] + "\n" + shared, "aa", 0, "own"), (101, None, "aa", 0, "own"), (102, passage, "aa", 0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, n_words string")
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert all(r.n_tokens > 0 and r.n_chars == len(texts[r.doc_id]) and r.n_words == "own" for r in found)
