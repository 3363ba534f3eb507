"""Words of whole text columns as 64-bit codes, computed with numpy on Arrow buffers.

A text column of an Arrow batch is one run of UTF-8 bytes.  Both word rules used
here (letters and digits; anything but white space) can be told from single
bytes, so words are found and hashed without making a Python string of any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(word_bytes: list[int]) -> np.ndarray:
    """A random-looking code for each byte that words are made of, 0 for bytes between words; A-Z count as a-z."""
    codes = np.zeros(256, dtype=np.uint64)
    lower = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
    codes[word_bytes] = mix(lower[word_bytes].astype(np.uint64) + np.uint64(1))
    return codes


#: 0-9, a-z and everything outside ASCII.
ALPHANUMERIC = byte_codes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = byte_codes([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])


class Words(NamedTuple):
    """Codes of all words of some texts in order; text i has the words first[i] to first[i + 1]."""

    codes: np.ndarray
    first: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null counts as empty) and where each text starts, with the end at last."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return buffer[starts[0] : starts[-1]], starts - starts[0]


def words_of(texts: pa.Array, codes: np.ndarray = ALPHANUMERIC) -> Words:
    """The words of every text, whole; work memory is bounded by a block, not by the longest text.

    A word's code is a polynomial over its bytes, taken from running sums.  Blocks
    end between words, or inside a word only where that word alone fills a block.
    """
    buffer, starts = text_buffer(texts)
    if not len(buffer):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    found, begins, at = [], [], 0
    while at < len(buffer):
        end = min(at + BLOCK, len(buffer))
        if end < len(buffer):
            between = np.flatnonzero(codes[buffer[at:end]] == 0)
            while not len(between) and end < len(buffer):
                end = min(end + BLOCK, len(buffer))
                between = np.flatnonzero(codes[buffer[at:end]] == 0)
            if end < len(buffer):
                end = at + int(between[-1]) + 1
        value = codes[buffer[at:end]]
        inside = value != 0
        edge = np.zeros(len(value) + 1, dtype=bool)
        edge[starts[np.searchsorted(starts, at) : np.searchsorted(starts, end, side="right")] - at] = True
        edge[0] = edge[-1] = True
        begin = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        stop = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        total = np.zeros(len(value) + 1, dtype=np.uint64)
        np.cumsum(value * _power(len(value)), out=total[1:])
        found.append(mix((total[stop] - total[begin]) * _inverse(len(value) + 1)[begin]))
        begins.append(begin + at)
        at = end
    return Words(np.concatenate(found), np.searchsorted(np.concatenate(begins), starts))


_TABLES = {"power": _powers(_BASE, BLOCK + 1), "inverse": _powers(_BASE_INVERSE, BLOCK + 1)}


def _power(n: int) -> np.ndarray:
    return _TABLES["power"][:n] if n <= BLOCK + 1 else _powers(_BASE, n)


def _inverse(n: int) -> np.ndarray:
    return _TABLES["inverse"][:n] if n <= BLOCK + 1 else _powers(_BASE_INVERSE, n)


def shingles(words: Words, size: int) -> Words:
    """Codes of all runs of ``size`` words of each text; a text of fewer words, but not none, is one run."""
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(runs)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(first[-1], dtype=np.uint64)
    for k in range(size):
        here = k < length
        if here.all():
            out = out * np.uint64(_BASE) + words.codes[start + k]
        else:
            out[here] = out[here] * np.uint64(_BASE) + words.codes[start[here] + k]
    return Words(mix(out + length.astype(np.uint64)), first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", target: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``target`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + target, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
