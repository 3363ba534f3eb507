"""Benchmark search against a plain search for every window in every text."""

import hashlib
import random
import re

from skyledger.llm.contamination import contamination_report, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(x) for x in owners if x is not None}
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def made_rows():
    """Invented words from a small vocabulary, so that windows repeat and overlap."""
    rng = random.Random(5)
    vocabulary = ["the", "Of", "é", "x1", "Zu", "ÄB", "ab", "a", "ba", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 3, 0, 25])]
    items += [(7, None), (None, text(11)), (0, items[1][1]), (9, items[0][1])]
    documents = [(i, text(rng.randrange(60)) + items[i % 7][1] + text(rng.randrange(40))) for i in range(40)]
    long = text(3000)
    documents += [(100, None), (101, ""), (102, "... !"), (103, items[0][1]), (104, long + items[0][1] + long), (105, "q" * 50_000)]
    documents += [(106, items[2][1][:-3]), (107, items[3][1].upper())]
    return documents, items


def test_report_equals_plain_search(spark, tmp_path):
    documents, items = made_rows()
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r[0]: tuple(r[1:6]) for r in contamination_report(spark, str(tmp_path)).collect()}
    assert got == plain(documents, items)


def test_benchmark_in_several_parts_gives_the_same(spark, monkeypatch):
    documents, items = made_rows()
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(find_benchmark_text(docs, bench).drop("text").collect(), key=str)
    monkeypatch.setattr("skyledger.llm.contamination.PASS_BYTES", 300)
    assert sorted(find_benchmark_text(docs, bench).drop("text").collect(), key=str) == whole


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "kept", 7)], "doc_id long, text string, items string, n_chars long")
    none = spark.createDataFrame([], "item_id long, text string")
    row = find_benchmark_text(docs, none).collect()[0]
    assert (row.n_words, row.spans, row["items"], row.n_chars) == (3, [], [], 7)
    assert find_benchmark_text(docs.limit(0), none).count() == 0
