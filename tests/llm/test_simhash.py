"""SimHash fingerprints and classes against plain versions that look at every pair."""

import random
import re

import numpy as np
import pytest
import xxhash

from skyledger.llm.simhash import close_pairs, fingerprint_links, simhash_classes


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, radius=4):
    root = {k: k for k in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in ids}


def test_classes_equal_those_of_all_pairs(spark):
    """Invented texts: copies, edited copies, chains of edits, short, empty and very long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 6)))
    texts = [None, "", " \n\t", "A b", "a  B", "a b c d", "\x1c x", "É é", "w " * 30000, "w " * 300]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 40, 900]))]
        for _ in range(8):
            texts.append(" ".join(base).upper() if rng.random() < 0.2 else "\n".join(base))
            base[rng.randrange(len(base))] = word()
    rows = list(enumerate(texts, start=-3))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in plain_classes(prints).items()}
    docs = spark.createDataFrame([(t, i, "x", None) for i, t in rows], "text string, doc_id long, bits string, component_id int").repartition(5)
    found = simhash_classes(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected
    assert len(found) == len(rows)
    assert len({c for _, c in expected.values()}) < len(rows) - 40


def test_large_groups_are_divided_without_losing_links(spark):
    rng = random.Random(8)
    start, prints = rng.getrandbits(64), set()
    for _ in range(3000):
        prints.add(start ^ sum(1 << rng.randrange(40) for _ in range(rng.randrange(1, 6))) % 2**64)
    prints |= {rng.getrandbits(64) for _ in range(300)}
    prints = {k: p for k, p in enumerate(sorted(prints))}
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints.values()], "bits long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(rows, group=256).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    number = {p: k for k, p in prints.items()}
    root = dict.fromkeys(prints)
    near = {k: set() for k in prints}
    for a, b in links:
        near[number[a]].add(number[b])
        near[number[b]].add(number[a])
    for k in prints:
        todo = [k] if root[k] is None else []
        while todo:
            x = todo.pop()
            if root[x] is None:
                root[x] = k
                todo += near[x]
    assert root == plain_classes(prints)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([200, 65, 2, 2])
    prints = rng.integers(0, 2**64, sizes.sum(), dtype=np.uint64)
    prints[3:200:7] = prints[0] ^ (np.uint64(1) << rng.integers(0, 64, len(prints[3:200:7]), dtype=np.uint64))
    prints[-1] = prints[-2]
    a, b = close_pairs(prints, sizes, radius)
    found = set(zip(a.tolist(), b.tolist()))
    assert all(int(prints[x] ^ prints[y]).bit_count() <= radius for x, y in found)
    first = np.cumsum(sizes) - sizes
    for start, n in zip(first, sizes):
        group = {int(i): int(prints[i]) for i in range(start, start + n)}
        root = plain_classes(group, radius)
        near = {x: y for x, y in found if start <= x < start + n}
        assert bool(near) == (len(set(root.values())) < n)


def test_empty_table(spark):
    out = simhash_classes(spark.createDataFrame([], "doc_id long, text string"))
    assert out.columns == ["doc_id", "fingerprint", "component_id"] and out.count() == 0
