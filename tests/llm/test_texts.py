"""Operators that look at each text on its own, against plain loops over made-up texts."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsmart.llm import bpe, contamination, fingerprints, licenses, line_dedup, personal_data, sharding

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text or "") if holds(m[0])]


def test_personal_data(docs_of):
    draw = random.Random(7)
    # Made-up addresses and numbers, then random texts of the characters they consist of.
    texts = [None, "", "a@b.c_d@e.f \U0001f600 x@y.org", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", "é 4111 1111 1111 1111", "+1 (415) 555-0100 +49-30 1234567.", "a" * 50_000, "a.b" * 9000 + "@x" + ".y" * 9000]
    texts += ["".join(draw.choice(kind) for _ in range(300)) for kind in ("ab1234 .@+-()é_,", "0123456789 -", "+123 .") for _ in range(150)]
    found = {r.doc_id: [tuple(s)[:3] for s in r.found if s.kind != "iban"] for r in personal_data.find_personal_data(docs_of(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [_personal(t) for t in texts]


def test_account_numbers_and_context(docs_of):
    """The published example number of a British account, and the same with a wrong digit."""
    rows = personal_data.find_personal_data(docs_of(["account GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "GB82WEST12345698765432"], extra="found2 row")).collect()
    spans = {r.doc_id: r.found for r in rows}
    assert [(s.kind, s.start, s.end) for s in spans[0]] == [("iban", 8, 35)] and spans[1] == []
    assert spans[0][0].score > spans[2][0].score and {r.row for r in rows} == {"own"}


def test_account_numbers_end_where_their_country_says(docs_of):
    """Published example numbers, followed by capitals and digits."""
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    after = ["", " Please pay", " BIC COBADEFFXXX", " 2024", " A", ", " + numbers[0]]
    texts = [n + a for n in numbers for a in after]
    found = {r.doc_id: [(s.start, s.end) for s in r.found if s.kind == "iban"] for r in personal_data.find_personal_data(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        size = len(numbers[i // len(after)])
        assert found[i] == [(0, size)] + [(size + 2, len(text))] * (", " in text)


def _phrases(text):
    words, starts, labels = WORD.findall(_lower(text)), [], set()
    for phrase, label in licenses.PHRASES.items():
        phrase = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        starts += at
        labels |= {label} if at else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels)


def test_license_phrases(docs_of):
    draw = random.Random(5)
    pieces = ["CC", "by", "cc-by", "All rights", "reserved", "\n", "general", "Public", "LICENSE", "é", "ccé", ".", "x"]
    texts = [None, "", "cc by " * 5000] + [draw.choice((" ", "/", "")).join(draw.choice(pieces) for _ in range(60)) for _ in range(200)]
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(docs_of(texts, extra="label")).collect()}
    assert [found[i] for i in range(len(texts))] == [_phrases(t) for t in texts]


def test_license_rules_and_suppression(docs_of):
    texts = ["Licensed under the Apache License, Version 2.0.", "the MIT License", "CC BY-NC-SA 4.0", "GNU Lesser General Public License v2.1", "gpl is not enough", "SPDX-License-Identifier: MIT"]
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(docs_of(texts)).collect()}
    assert [labels[i] for i in range(6)] == [["apache-2.0"], ["mit"], ["cc-by", "cc-by-nc-sa-4.0"], ["gpl", "lgpl-2.1"], [], ["spdx"]]


def _shortest(parts):
    """Texts that a parsed pattern matches: one for each choice of its alternatives, without what may be left out."""
    texts = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                own = [chr(value)]
            case "IN":
                own = [chr(value[0][1][1] if str(value[0][0]) == "RANGE" else value[0][1])]
            case "BRANCH":
                own = [t for branch in value[1] for t in _shortest(branch)]
            case "SUBPATTERN":
                own = _shortest(value[3])
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                own = [t * value[0] for t in _shortest(value[2])] if value[0] else [""]
            case "ASSERT_NOT":
                own = [""]
        texts = [t + o for t in texts for o in own]
    return texts


def test_every_license_rule_is_tried_on_its_own_wording():
    for label, _, keywords, pattern in licenses._rules():
        for text in _shortest(re._parser.parse(pattern)):
            assert re.search(pattern, text), (label, text)
            assert all(k in text.lower() for k in keywords.split("+")), (label, text)


def test_license_statement_without_other_keywords(docs_of):
    assert licenses.scan_licenses(docs_of(["No part of this publication may be reproduced."])).first().labels == ["no-redistribution"]


def test_licenses_named_without_a_version(docs_of):
    expected = {
        "Licensed under the Business Source License": ["busl", "licensed"], "Server Side Public License": ["sspl"], "released under the GPL.": ["gpl"],
        "Licensed under the Mozilla Public License": ["licensed", "mpl"], "available under the Very New Open Model License": ["licensed"], "an LGPL licensed library": ["lgpl"],
    }
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(docs_of(list(expected))).collect()}
    assert [labels[i] for i in range(len(expected))] == list(expected.values())


def _contaminated(text, items, size):
    words, hit, names = WORD.findall(_lower(text)), set(), set()
    for name, item in items:
        item = WORD.findall(_lower(item))
        length = min(size, len(item))
        windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit |= set(range(i, i + length))
                names.add(str(name))
    return len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("broadcast_chars", [10**6, 200])
def test_contamination(spark, docs_of, broadcast_chars):
    draw = random.Random(2)
    text = lambda n: draw.choice((" ", ", ")).join(draw.choice(["a", "B", "ç", "d1"]) for _ in range(n))
    items = [(i, text(draw.randint(0, 9))) for i in range(30)] + [(3, text(6)), (40, None), (41, "Only here")]
    texts = [None, "", "only-HERE", "word " * 60 + "only here"] + [text(draw.randint(1, 40)) for _ in range(150)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs_of(texts, extra="hits"), benchmark, window=5, broadcast_chars=broadcast_chars)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == [_contaminated(t, items, 5) for t in texts]


def test_clean_documents_stay_as_they_are(spark, docs_of):
    benchmark = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    docs = docs_of(["The quick, brown fox!", "a fox", None], extra="n_words contaminated")
    assert sorted(contamination.drop_contaminated(docs, benchmark).collect()) == sorted(r for r in docs.collect() if r.doc_id)
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_repeated_lines(spark, docs_of, scratch):
    draw = random.Random(4)
    lines = ["Menu", " menu\t", "MENU", "", " ", "É", "é", "a\rb", *[f"line {i}" for i in range(12)]]
    texts = [None, "", "\n", "menu\n" * 3000] + ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 8))) for _ in range(60)]
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    held = [{key(line) for line in (t or "").split("\n")} for t in texts]
    often = {k for k in set().union(*held) if k and sum(k in h for h in held) >= 10}
    expected = [[line for line in (t or "").split("\n") if key(line) not in often] for t in texts]
    found = line_dedup.drop_repeated_lines(docs_of(texts, extra="line key share n_lines"), 10, batches=5).collect()
    assert all((r.line, r.key, r.share) == ("own",) * 3 for r in found)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found}
    assert often and [got[i] for i in range(len(texts))] == [((t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(e), "\n".join(e)) for t, e in zip(texts, expected)]


def test_runs_are_merged_and_reopened(spark, docs_of, scratch):
    docs = docs_of(["same\nown"])
    for _ in range(6):
        line_dedup.LineRuns(spark, scratch, fan_out=2).add(docs)
    runs = line_dedup.LineRuns(spark, scratch, fan_out=2)
    assert list(runs.runs()) == [(0, 3), (4, 5)]
    assert runs.drop_repeated(docs, 6).first().text == "" and runs.drop_repeated(docs, 7).first().text == "same\nown"


def test_fingerprints(docs_of):
    draw = random.Random(1)
    base = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    near = base[:390] + ["other"] * 10
    texts = [" ".join(base), " ".join(near), " ".join(reversed(base)), " ".join(base), "", None, "x"]
    found = fingerprints.fingerprint(docs_of(texts, extra="row hash n")).collect()
    assert all((r.row, r.hash, r.n) == ("own",) * 3 for r in found)
    f = {r.doc_id: r.fingerprint for r in found}
    distance = lambda a, b: ((f[a] ^ f[b]) & (2**64 - 1)).bit_count()
    assert f[0] == f[3] and f[4] == f[5] and distance(0, 1) < 12 < distance(0, 2)


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(6)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [draw.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for v in values for _ in range(10)]
    rows = spark.createDataFrame([(signed(v),) for v in values] * 2, "fingerprint long")
    found = {(r.fingerprint, r.found, r.distance) for r in fingerprints.within_radius(rows, rows, 3).collect()}
    assert found == {(signed(a), signed(b), (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_near_fingerprints_are_counted(spark):
    rows = [(0, 7), (1, 7), (2, 6), (3, 0), (4, -1), (5, None), (None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    near = {r.doc_id: r.n_near for r in fingerprints.count_near(docs, F.col("doc_id") != 1, 2).collect()}
    assert near == {0: 4, 1: None, 2: 5, 3: 2, 4: 1, 5: None, None: None}


def test_shards(spark, scratch):
    rows = [(i if i % 3 else 7, f"text {i}" if i % 5 else None, i) for i in range(900)] + [(None, "x", -1)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").withColumnRenamed("slot", "own")
    placed = sharding.shard(docs, shards=6, bucket_bytes=500)
    got = placed.collect()
    assert sorted(r.own for r in got) == sorted(r[2] for r in rows)
    for s in range(6):
        assert sorted(r.slot for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    assert len({(r.doc_id, r["shard"]) for r in got}) == len({r.doc_id for r in got})
    assert all(r.grown_shard in (r["shard"], 6) for r in got) and any(r.grown_shard == 6 for r in got)
    sharding.write_shards(placed, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == len(rows)
    assert sharding.shard(docs.limit(0)).count() == 0


def test_token_ids_take_little_text_at_once(monkeypatch):
    sizes = []

    class Encoder:
        def __init__(self, definition):
            pass

        def encode(self, texts):
            sizes.append(sum(map(len, texts.to_pylist())))
            return [b""] * len(texts)

    monkeypatch.setattr(bpe, "Encoder", Encoder)
    batch = pa.record_batch([pa.array(["x" * 1000] * 1000), pa.nulls(1000, pa.binary())], names=["text", "token_ids"])
    assert sum(map(len, bpe._encoded(SimpleNamespace(value=""))(iter([batch])))) == 1000
    assert sum(sizes) == 1_000_000 and max(sizes) <= 1 << 18


def test_new_words_reach_the_tokenizer_in_few_texts(tokenizer_file, monkeypatch):
    """Made-up words, among them some that the tokenizer rewrites, parts or spells as a special token."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder, library = bpe.Encoder(definition), Tokenizer.from_str(definition)
    plain = [f"Word{i}'s({i})" + "éé語"[i % 4 :] for i in range(3000)]
    odd = ["a\u00a0b", "\u2003", "\u0130x", "<|endoftext|>", "x<|endoftext|>y", "\ufb01", "\u0301", "\U0001f600"]
    sent, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.append(len(texts)) or encode(texts))
    for new in (plain, odd, [], [*plain[:50], *odd]):
        expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(new, add_special_tokens=False)]
        assert encoder._encode_words([w.encode() for w in new]) == expected
        if new is plain:
            assert sum(sent) <= 3


def test_decoded_text_is_that_of_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = [[], [5, 49407, 300], [1, 10_000_000, 2], list(range(2000))]
    packed = pa.array([None, *(np.array(r, "<u4").tobytes() for r in rows)], pa.binary())
    expected = Tokenizer.from_str(definition).decode_batch([[], *rows], skip_special_tokens=False)
    decoder = bpe.Decoder(definition)
    assert decoder.decode(packed).to_pylist() == expected
    assert decoder.decode(packed.slice(0, 3)).to_pylist() == expected[:3]
