"""Fingerprints, chat formatting, repeated spans, quality rules, mixing and license notices on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import format_conversations, parse, read_conversations, render
from skyledger.llm.licenses import TEMPLATES, find_notices, whole_texts
from skyledger.llm.mixing import mix_to_targets
from skyledger.llm.quality_rules import quality_scores
from skyledger.llm.repeated_spans import remove_repeated_spans, sentences, spans
from skyledger.llm.spots import ANCHORS, as_text, fingerprint, likeness
from skyledger.llm.token_frames import encoder, standard_tokenizer

TEXT = "doc_id long, text string"


def invented(rng, n):
    return "".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(n))


def test_fingerprints_equal_a_plain_walk(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["the", "Of", "la", "und", invented(rng, 2), invented(rng, 3) + ","]) for _ in range(60))) for i in range(30)]
    rows += [(90, None), (91, ""), (92, "no anchors here"), (93, "the"), (94, "the end"), (95, "x" * 50_000)]
    got = {r.doc_id: r for r in spark.createDataFrame(rows, TEXT).select("doc_id", fingerprint(F.col("text")).alias("f"), as_text(fingerprint(F.col("text"))).alias("s")).collect()}
    for doc, text in rows[:30]:
        words = text.lower().replace(",", "").split()
        chains = set()
        for i, w in enumerate(words):
            content = [x for x in words[i:] if x not in ANCHORS][:2]
            if w in ANCHORS and len(content) == 2:
                chains.add(" ".join(content))
        want = spark.createDataFrame([(c,) for c in chains], "c string").select(F.hash("c")).collect() if doc < 3 else None
        assert len(got[doc].f) == len(chains) and (want is None or sorted(x[0] for x in want) == got[doc].f)
    assert got[90].s == got[91].s and all(len(r.f) > 0 and len(r.s) == 8 * len(r.f) for r in got.values())
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([1], [1]), ([1], list(range(50)))], "a array<int>, b array<int>")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0]


def test_edited_copies_without_anchors_stay_alike(spark):
    rng = random.Random(5)
    # Random words and characters, made up for the test.
    texts = [[invented(rng, 4) + " " for _ in range(60)], [rng.choice("абвгдежз") * 3 + invented(rng, 2) + " " for _ in range(60)]]
    texts += [[chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(200)], [invented(rng, 4) + " | " for _ in range(9)]]
    rows = [("".join(t), "".join(t[: len(t) * 3 // 4] + t[: len(t) // 4]), "".join(invented(rng, 4) + " " for _ in t)) for t in texts]
    f = lambda c: fingerprint(F.col(c))
    got = spark.createDataFrame(rows, "a string, b string, c string").select(likeness(f("a"), f("b")), likeness(f("a"), f("c"))).collect()
    assert all(near > 0.5 and far < 0.1 for near, far in got)


def test_turns_with_control_strings_come_back(spark):
    rng = random.Random(6)
    parts = ["[ROLE]", "[/ROLE]", "</s>", "[\\ROLE]", "<", "/s>", "</", "\\", "[/", "ROLE]", "é\n", " "]
    strings = ["", *("".join(rng.choice(parts) for _ in range(rng.randrange(8))) for _ in range(300))]
    for role, text in zip(strings, reversed(strings)):
        out, a, b = render(role, text)
        assert parse(out + out) == [(role, text)] * 2 and 0 < a <= b
    rows = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate([*strings[:20], None])]
    turns = read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert {(r.turn, r.role, r.content) for r in turns} == {(i, r or "", t or "") for _, i, r, t in rows}
    assert all(r.learnt == (r.content if r.role == "assistant" else None) for r in turns)


def test_only_the_first_of_repeated_spans_stays(spark):
    rng = random.Random(8)
    line = lambda: " ".join(invented(rng, 3) for _ in range(7)) + ". "
    own = [[line() for _ in range(4)] for _ in range(5)]
    passage = [line() for _ in range(8)]
    one = " ".join(invented(rng, 3) for _ in range(60)) + ". "
    texts = ["".join(own[0] + passage), "".join(passage + own[1]), "".join(own[2][:2] + passage + passage + own[2][2:]), "".join(own[3]) + one, one + "".join(own[4]), None, "", "Hm. " * 3, "Hm. " * 3]
    assert all("".join(sentences(t)) == t for t in texts if t) and not list(spans(sentences("Hm. " * 3)))
    got = remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), TEXT).withColumns({"span": F.lit(1), "Covered": F.lit(2)})).orderBy("doc_id").collect()
    want = [texts[0], "".join(own[1]), "".join(own[2]), texts[3], "".join(own[4]), None, "", texts[7], texts[8]]
    assert [r.text for r in got] == want and got[1].removed_sentences == 8 and all(r.Covered == 2 for r in got)
    assert remove_repeated_spans(spark.createDataFrame([], TEXT)).count() == 0


def test_repeats_inside_long_sentences_are_removed(spark):
    rng = random.Random(12)
    new = lambda n, gap=" ": gap.join(invented(rng, 3) for _ in range(n))
    passage, table = new(60), new(60, " | ")
    # Random characters, made up for the test.
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n))
    chinese, unbroken = "".join(han(12) + "。" for _ in range(6)), han(200)
    texts = [f"{new(3)} {x} {new(30)}" for x in (passage, table)] + [han(5) + "。" + chinese, han(3) + unbroken + han(30)]
    texts += [f"{new(7)} {x} {new(25)}" for x in (passage, table)] + [han(9) + "。" + chinese + han(8), han(7) + unbroken + han(20)]
    assert all("".join(sentences(t)) == t for t in texts)
    got = [r.text for r in remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), TEXT)).orderBy("doc_id").collect()]
    assert got[:4] == texts[:4] and got[6] == texts[6].replace(chinese, "")
    for i, own, rest in (4, 32, 20), (5, 32, 20), (7, 27, 20):
        left = len(got[i]) if i == 7 else len(got[i].replace("|", " ").split())
        assert own <= left <= own + rest


def test_quality_on_held_out_texts(spark):
    rng = random.Random(9)
    good = lambda: " ".join(invented(rng, rng.randrange(1, 4)) for _ in range(80)) + "."
    bad = lambda: rng.choice([(invented(rng, 2) + " ") * 70, good().upper().replace(" ", "!! ")])
    rows = [(i, good() if i % 3 else bad()) for i in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    scored = quality_scores(spark.createDataFrame(rows, TEXT), labels).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert {r.score for r in quality_scores(spark.createDataFrame(rows[:3], TEXT), labels.limit(0)).collect()} == {1.0}


def test_mix_reaches_shares_without_losing_documents(spark):
    rng = random.Random(10)
    words = {d: [invented(rng, 3) for _ in range(12)] for d in "ab"}
    rows = [(i, " ".join(rng.choice(words["a" if i % 5 else "b"]) for _ in range(50)), i) for i in range(400)] + [(999, None, 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, TEXT + ", copy long").withColumns({c: F.lit("clash") for c in ("domain", "rate", "rated", "tokens", "p")})
    labels = spark.createDataFrame([(i, "a" if i % 5 else "b") for i in range(0, 400, 2)], "doc_id long, domain string")
    result = mix_to_targets(docs, labels, {"a": 0.5, "b": 0.5}).collect()
    assert {tuple(r) for r in result} == {tuple(r) for r in docs.collect()}
    mixed = [r.doc_id for r in result]
    count = Counter("a" if i % 5 else "b" for i in mixed if i is not None and i < 400)
    assert set(mixed) == {r[0] for r in rows} and abs(count["b"] / count["a"] - 1) < 0.1
    assert mix_to_targets(docs.limit(0), labels, {"a": 1.0}).count() == 0


def test_shares_are_those_of_token_ids(spark):
    rng = random.Random(11)
    common = "the of and to in is was for that with on it as by at from are be or this".split()
    rare = [invented(rng, 6) for _ in range(20)]
    rows = [(i, " ".join(rng.choice(rare if i % 4 == 0 else common) for _ in range(50))) for i in range(400)]
    labels = spark.createDataFrame([(i, "ab"[i % 4 == 0]) for i in range(400)], "doc_id long, domain string")
    ids = Counter()
    encode = encoder(standard_tokenizer())
    for r in mix_to_targets(spark.createDataFrame(rows, TEXT), labels, {"a": 0.5, "b": 0.5}).collect():
        ids["ab"[r.doc_id % 4 == 0]] += len(encode([r.text])[0]) + 1
    assert abs(ids["b"] / ids["a"] - 1) < 0.05


@pytest.mark.parametrize("name", sorted(TEMPLATES))
def test_notices_are_found_with_their_spans(spark, name):
    changed = TEMPLATES["GPL-3.0"].replace("the GNU", "the well known GNU")
    rows = [(1, f"qa qe qi. {TEMPLATES[name].upper()} qo qu"), (2, None), (3, "the license"), (4, changed)]
    found = {r.doc_id: r for r in find_notices(spark.createDataFrame(rows, TEXT)).collect()}
    assert set(found) == {1, 4} and found[1].license == name and found[1].coverage == 1 and found[1].first_word == 3
    assert found[4].license == "GPL-3.0" and found[4].coverage == 1


def test_variants_and_whole_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."
    cases = [("CC-BY-4.0", "Licensed under CC BY 4.0"), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("GPL-2.0", gnu)]
    cases += [("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.")]
    cases += [x for x in whole_texts() if x[0] in ("MIT text", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")]
    found = find_notices(spark.createDataFrame([(i, f"qa qe {t} qo") for i, (_, t) in enumerate(cases)], TEXT)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(cases)}
    assert all(r.end_word - r.first_word > 100 for r in found if r.doc_id > 3)
