"""Similarity classes against a comparison of all pairs."""

import random
import re

import pytest

from skyledger.llm import set_join
from skyledger.llm.components import connected_components
from skyledger.llm.set_join import near_duplicates, similarity_classes


def ngrams(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def all_pairs(rows):
    sets = {d: ngrams(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def made_rows():
    """Invented texts: edited copies at all distances, chains of copies of copies, and passages in many texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 5)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 8, 20, 60, 250]))]
        if rng.random() < 0.6:
            base[2:2] = passage
        for _ in range(14):
            texts.append(" ".join(base))
            source = base if rng.random() < 0.7 else base[:]
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.06]) else word() for w in source]
            base = copy if rng.random() < 0.5 else base
            texts.append("\n".join(copy))
    texts += [None, "", " \t\n", "a b", "A  B", "a b c d e", "A b c d\x0be", "\x1c", "x" * 3000, "x" * 3000, " ".join(passage), "a b " * 5000]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize("sample", [1, 1000])
def test_classes_equal_all_pairs_whatever_the_sample(spark, monkeypatch, sample):
    rows = made_rows()
    monkeypatch.setattr(set_join, "SAMPLE_EVERY", sample)
    monkeypatch.setattr(set_join, "GROUP_ROWS", 5)
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("signature", set_join.F.lit("other column"))
    assert found(similarity_classes(documents)) == all_pairs(rows)


def test_table_equals_all_pairs(spark, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    assert found(near_duplicates(spark, sf_dir)) == all_pairs(rows)


def test_only_texts_of_pairs_are_shuffled(spark):
    documents = spark.range(-3000, 3000).selectExpr("id as doc_id", "concat('text ', id) as text")
    wanted = documents.filter("doc_id % 50 = 0").select("doc_id")
    kept = {r.doc_id: r.text for r in set_join.likely_among(documents, wanted.union(wanted)).collect()}
    assert kept.items() >= {(d, f"text {d}") for d in range(-3000, 3000, 50)} and len(kept) < 130


def test_empty_table(spark):
    assert similarity_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_loops_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (200, 300), (200, 301), (7, 7), (None, 5)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 102), 100), **dict.fromkeys((200, 300, 301), 200)}
