"""Align the tokens that two tokenizers make of the same text.

Both token rows end at byte offsets of the text.  Offsets where both end cut the
tokens into groups, and within a group every token of one side is linked with every
token of the other.  How many documents link a pair of ids says how far one
vocabulary's token can stand for the other's.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.words import slices
from skyledger.sources.tables import materialize, read_table

#: How byte-level tokenizers cut text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer documents advance in several places at once, this many tokens apart.
LANE = 512
#: Bytes of text that are aligned at once.
CHUNK = 2 << 20


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible, or one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokens(NamedTuple):
    """Token ids of some texts in a row, how many each text has, and their lengths in bytes."""

    ids: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Aligner:
    """Both tokenizers with the bytes of all their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"] for x in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        # Ids in the order of the merges let the faster library make the same tokens.
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError(f"the ids of {byte_file} don't follow its merges")
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = range(self.piecewise.get_piece_size())
        text = self.piecewise.id_to_piece
        self.bytes_b = [bytes([int(text(i)[3:5], 16)]) if self.piecewise.is_byte(i) else text(i).replace("▁", " ").encode() for i in pieces]
        self.lengths = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        #: How each token is written in a list of groups, within its side of a group and at the end of it.
        self.written = [f"{i}{end}".encode() for table, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(table)) for end in ends]

    def encode(self, texts: list[str | None]) -> tuple[Tokens, Tokens]:
        """Tokens of both sides; none for texts that are empty or that a side doesn't keep byte by byte."""
        sides: tuple[list, list] = ([], [])
        for text in texts:
            a, b = [], []
            if text:
                a, b = self.bytewise.encode_ordinary(f" {text}"), self.piecewise.encode(text, num_threads=1)
                whole = f" {text}".encode()
                if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                    a, b = [], []
            sides[0].append(np.array(a, np.int64))
            sides[1].append(np.array(b, np.int64))
        return tuple(
            Tokens(ids := np.concatenate(side), np.array([len(x) for x in side]), lengths[ids]) for side, lengths in zip(sides, self.lengths)
        )


def lanes(a: Tokens, b: Tokens, end_a: np.ndarray, end_b: np.ndarray, size: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Where to start: each document, and within long ones the common token ends next to every ``size`` tokens."""
    first_a, first_b = np.cumsum(a.counts) - a.counts, np.cumsum(b.counts) - b.counts
    full = a.counts > 0
    probe = np.arange(size, len(a.ids), size)[:, None] + np.arange(min(16, size))
    probe = np.minimum(probe, len(a.ids) - 1)
    at_b = np.minimum(np.searchsorted(end_b, end_a[probe]), len(end_b) - 1)
    common = end_b[at_b] == end_a[probe]
    hit, which = np.flatnonzero(common.any(axis=1)), common.argmax(axis=1)
    start_a = np.concatenate((first_a[full], probe[hit, which[hit]] + 1))
    start_b = np.concatenate((first_b[full], at_b[hit, which[hit]] + 1))
    start_a, one = np.unique(start_a, return_index=True)
    inside = start_a < len(a.ids)
    return start_a[inside], start_b[one][inside]


def groups_of(a: Tokens, b: Tokens, size: int = LANE) -> np.ndarray:
    """Groups in order, as rows: where each starts and ends among the tokens of A, then of B.

    Every lane points at one token of each side.  A step moves all lanes at once:
    where the tokens end alike the group is put out and both pointers advance, else
    the one whose token ends first.  Finished lanes are taken out.
    """
    end_a, end_b = np.cumsum(a.lengths), np.cumsum(b.lengths)
    if not len(end_a):
        return np.zeros((4, 0), np.int64)
    i, j = lanes(a, b, end_a, end_b, size)
    stop = np.append(i[1:], len(end_a))
    state, found = np.stack([i, i, j, j, stop]), []  # start of the group and pointer on both sides, end of the lane
    while state.shape[1]:
        here_a, here_b = end_a[state[1]], end_b[state[3]]
        state[1] += here_a <= here_b
        state[3] += here_b <= here_a
        cut = np.flatnonzero(here_a == here_b)
        if len(cut):
            done = state[:, cut]
            found.append(done[:4])
            state[0, cut], state[2, cut] = done[1], done[3]
            if (done[1] == done[4]).any():
                state = state[:, state[0] < state[4]]
    out = np.concatenate(found, axis=1)
    return out[:, np.argsort(out[0])]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of runs that begin at ``starts``, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def links_of(a: np.ndarray, b: np.ndarray, groups: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each text and how often each is linked: text, id of A, id of B, links.

    In a long group, whose text both sides cut quite differently, equal ids are counted before they are paired.
    """
    n_a, n_b = groups[1] - groups[0], groups[3] - groups[2]
    short = n_a * n_b <= 256
    of_a = _runs(groups[0, short], n_a[short])
    partners = np.repeat(n_b[short], n_a[short])
    columns = [np.repeat(np.repeat(texts[short], n_a[short]), partners), np.repeat(a[of_a], partners)]
    columns += [b[_runs(np.repeat(groups[2, short], n_a[short]), partners)], np.ones(partners.sum(), np.int64)]
    parts = [columns]
    for k in np.flatnonzero(~short):
        (x, n), (y, m) = (np.unique(ids[s:e], return_counts=True) for ids, s, e in ((a, *groups[:2, k]), (b, *groups[2:, k])))
        parts.append([np.full(len(x) * len(y), texts[k]), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(n, m).ravel()])
    text, x, y, n = map(np.concatenate, zip(*parts))
    order = np.lexsort((y, x, text))
    text, x, y, n = text[order], x[order], y[order], n[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(x, prepend=-1) != 0) | (np.diff(y, prepend=-1) != 0))
    return text[new], x[new], y[new], np.add.reduceat(n, new) if len(new) else n


aligner = functools.lru_cache(maxsize=1)(Aligner)

COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())]
    + [("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """One list for each of ``n`` owners; ``owners`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), pa.array(values, pa.int64()))


def _aligned(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One row for each document, and after each chunk one that lists its distinct pairs and the documents that link each.

    The documents name pairs by their place in the list of their chunk.
    """
    both, chunk = aligner(*files), TaskContext.get().partitionId() << 32
    for batch in slices(batches, target=CHUNK):
        a, b = both.encode(batch.column("text").to_pylist())
        groups = groups_of(a, b)
        first_a, first_b = (np.concatenate(([0], np.cumsum(x.counts))) for x in (a, b))
        text = np.searchsorted(first_a, groups[0], side="right") - 1
        n_groups = np.bincount(text, minlength=batch.num_rows)
        n_links = np.bincount(text, weights=(groups[1] - groups[0]) * (groups[3] - groups[2]), minlength=batch.num_rows).astype(np.int64)

        # Every token's place in the list of groups, where A's tokens of a group come before B's.
        codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
        codes[np.arange(len(a.ids)) + np.repeat(groups[2], groups[1] - groups[0])] = 2 * a.ids
        codes[np.arange(len(b.ids)) + np.repeat(groups[1], groups[3] - groups[2])] = 2 * (b.ids + len(both.bytes_a))
        codes[groups[1] - 1 + groups[2]] += 1
        codes[groups[3] - 1 + groups[1]] += 1
        ends = (first_a + first_b).tolist()
        written = [b"".join(map(both.written.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(ends, ends[1:])]
        digests = [hashlib.sha256(x).hexdigest() if x else "" for x in written]

        owner, x, y, times = links_of(a.ids, b.ids, groups, text)
        pairs, place, documents = np.unique(x << 32 | y, return_inverse=True, return_counts=True)
        numbers = [a.counts, b.counts, n_groups, n_links]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(batch.num_rows, chunk)), batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string())]
            + [_lists(v, owner, batch.num_rows) for v in (place, times)],
            schema=ALIGNED,
        )
        summary = {"chunk": chunk, "pairs": pairs, "times": documents}
        yield pa.RecordBatch.from_pylist([summary], schema=ALIGNED)
        chunk += 1


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up what the pairs of each document count; the counts of a chunk's pairs come before its documents."""
    known: dict[str, np.ndarray] = {}
    for batch in batches:
        heads = np.flatnonzero(batch.column("n_a").is_null().to_numpy(zero_copy_only=False))
        for start, end in zip([-1, *heads], [*heads, batch.num_rows]):
            if start >= 0:
                counts, best = (batch.column(c).slice(start, 1).flatten().to_numpy() for c in ("pairs", "times"))
                known = {"counts": counts, "best": best}
            rows = batch.slice(start + 1, end - start - 1)
            if not rows.num_rows:
                continue
            place, times = (rows.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            lengths = rows.column("pairs").value_lengths().to_numpy()
            sums = []
            for weight in (known["best"], known["counts"]):
                total = np.concatenate(([0], np.cumsum(weight[place] * times)))
                ends = np.cumsum(lengths)
                sums.append(pa.array(total[ends] - total[ends - lengths], pa.int64()))
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), *sums], [*names, "n_best", "count_sum"])


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text under a byte-level (A) and a piece tokenizer (B).

    A gets the text after a space, which B adds on its own; special tokens in a text
    are plain text.  Returns per document ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair occurs in as many documents as any
    pair of the same A id), ``count_sum`` (for all links the documents that link the
    pair) and ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros
    and an empty digest.  Repeated and null ids are rows like any other, and
    repeated rows count as documents of their own.  Other columns are not read.  An
    empty table gives an empty result.  Both files must be readable on every executor.

    Documents are aligned in chunks of bounded size.  Only the distinct pairs of a
    chunk are counted and get their counts back, so a pair that every document links
    travels once for each chunk.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    files = (byte_file, piece_file)
    schema = f"chunk long, {COLUMNS}, pairs array<long>, times array<long>"
    aligned = materialize(rows.mapInArrow(lambda batches: _aligned(batches, files), schema), "aligned")

    listed = aligned.filter("n_a is null").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("chunk", "x.*")
    counts = listed.groupBy("pairs").agg(F.sum("times").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.withColumn("best", (F.col("documents") == highest).cast("long"))
    back = listed.select("chunk", "pairs").join(counts, "pairs").groupBy("chunk")
    back = back.agg(F.sort_array(F.collect_list(F.struct("pairs", "documents", "best"))).alias("x"))
    back = back.select("chunk", F.col("x.documents").alias("pairs"), F.col("x.best").alias("times"))
    together = aligned.filter("n_a is not null").unionByName(back, allowMissingColumns=True)
    return (
        together.repartition("chunk").sortWithinPartitions("chunk", F.col("n_a").isNotNull())
        .mapInArrow(_weighed, f"{COLUMNS}, n_best long, count_sum long")
    )


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents under byte_bpe_50k.json and piece_bpe_32k.model of ``tokenizer_dir``, by default TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, tables_dir, "documents"), *files)
