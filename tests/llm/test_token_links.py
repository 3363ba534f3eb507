"""Token alignment against a plain walk over both token rows."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from skyledger.llm.token_links import Tokens, align_tokens, byte_alphabet, groups_of

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = byte_alphabet()

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    found, counts = [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, piece(i)) for i in b.encode(text)]
            if b"".join(t for _, t in left) == b"".join(t for _, t in right) == (" " + text).encode():
                ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (left, right)]
                groups = [([], []) for _ in ends[0] & ends[1]]
                common = sorted(ends[0] & ends[1])
                for k, side in enumerate((left, right)):
                    at = 0
                    for i, t in side:
                        at += len(t)
                        groups[bisect_left(common, at)][k].append(i)
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        found.append((doc_id, groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for doc_id, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links))
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((doc_id, *sizes, digest, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)))
    return sorted(out, key=repr)


def test_equals_a_plain_walk(spark):
    """Invented texts in several scripts, with odd white space, special strings, ties and repeated rows."""
    rng = random.Random(2)
    words = "the of Straße 東京都 Москва naïve <|endoftext|> </s> <unk> x=1; 12345 ''' 🙂🙂 don't".split(" ") + ["\n\n", "\t", "  ", "é" * 9]
    texts = [None, "", " ", "\n", "  two", "a" * 3000, "=" * 5000, "​﻿", "ﬁ ½", "한" * 700, "🙂" * 900, "a ▁ b", "a \x00 b"]
    texts += [rng.choice(["", " "]).join(rng.choices(words, k=rng.choice([2, 30, 4000]))) for _ in range(60)]
    rows = [*enumerate(texts), (None, "the of"), (3, "the of"), (3, "the of")]
    table = spark.createDataFrame([(t, i, 1, "x") for i, t in rows], "text string, doc_id long, chunk int, pairs string").repartition(6)
    found = sorted((tuple(r) for r in align_tokens(table, *FILES).collect()), key=repr)
    assert found == plain(rows)
    assert sum(r[1] > 0 for r in found) > 50


def test_no_documents(spark):
    out = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert out.count() == 0 and "count_sum" in out.columns


def test_lanes_do_not_change_groups():
    rng = np.random.default_rng(4)
    sides = []
    ends = np.sort(rng.choice(np.arange(1, 90_000), 500, replace=False))
    for _ in range(2):
        own = np.unique(np.concatenate((ends, rng.integers(1, 90_000, 20_000), [90_000])))
        lengths = np.diff(own, prepend=0)
        sides.append(Tokens(np.arange(len(lengths)), np.array([len(lengths)]), lengths))
    groups = groups_of(*sides, size=10**6)
    assert (groups_of(*sides, size=50) == groups).all()
    common = np.intersect1d(*(np.cumsum(s.lengths) for s in sides))
    assert (np.cumsum(sides[0].lengths)[groups[1] - 1] == common).all()
