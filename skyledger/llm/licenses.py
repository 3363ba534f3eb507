"""Find license notices in documents, also slightly changed ones."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import Words, shingles, slices, words_of
from skyledger.sources.tables import read_table

#: Short notices of common licenses.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
GNU = {
    "GPL": ("General", "GPL", ("1", "2", "3")),
    "LGPL": ("Lesser General", "LGPL", ("2.1", "3")),
    "LGPL-": ("Library General", "LGPL", ("2",)),
    "AGPL": ("Affero General", "AGPL", ("3",)),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMED = {
    "Apache-1.1": "Apache License, Version 1.1", "Apache-2.0": "Apache License, Version 2.0", "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0", "EPL-1.0": "Eclipse Public License, version 1.0", "EPL-2.0": "Eclipse Public License, version 2.0",
    "BSL-1.0": "Boost Software License, Version 1.0", "MIT": "MIT License", "ISC": "ISC License", "Zlib": "zlib License",
    "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
}
#: Words that tell variants of a license apart: a notice has the same ones as its template.
TELLING = "nc noncommercial commercial sa sharealike nd noderivatives noderivs lesser library affero v1 v2 v3 gplv2 gplv3 lgplv2 lgplv3 agplv3 apache mozilla eclipse boost mit isc zlib bsd".split() + [str(i) for i in range(10)]
#: Pairs of these words alone don't lead to a notice.
COMMON = "a an and any are as at by either for free in is it modify of on or or/and published terms that the this to under version with you can your".split()


def usual_notices() -> list[tuple[str, str]]:
    """License and text of the notices that licenses are usually named with."""
    out = list(TEMPLATES.items())
    for kind, short, versions in GNU.values():
        for v in versions:
            name, gnu = f"{short}-{v if '.' in v else v + '.0'}", f"GNU {kind} Public License"
            out += [(name, f"Licensed under the {gnu}, version {v}"), (name, f"Licensed under the {gnu} v{v}"), (name, f"Licensed under the {short}v{v}")]
            for work in "program", "library":
                out.append((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {gnu} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."))
    for short, long in CREATIVE_COMMONS.items():
        for v in "1.0", "2.0", "2.5", "3.0", "4.0":
            region = {"4.0": "International", "3.0": "Unported"}.get(v, "Generic")
            out += [(f"CC-{short}-{v}", f"Licensed under CC {short} {v}"), (f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {long} {v} {region} License")]
    return out + [(name, f"{verb} under the {title}") for name, title in NAMED.items() for verb in ("Licensed", "Released")]


def whole_texts() -> list[tuple[str, str]]:
    """License and text of the whole licenses in ``license_texts``."""
    return [(f.stem, f.read_text(encoding="utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


#: Templates of more words are whole texts, found by runs of so many words.
LONG, LONG_GRAM = 70, 8
#: Fingerprints are codes of so many words; of each window of so many, the smallest is kept.
GRAM, WINDOW = 2, 2
#: Words by which an aligned notice may be longer or shorter than its template.
BAND = 4
COVERAGE = 0.8


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest code in each window; equal runs keep equal codes wherever they stand."""
    if len(grams) <= WINDOW:
        return np.array([int(np.argmin(grams))]) if len(grams) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - np.argmin(windows[:, ::-1], axis=1))


def align(text: np.ndarray, template: np.ndarray) -> tuple[int, int, int]:
    """Most template words found in order in ``text``, near the diagonal, and the span from first to last of them.

    Of equally good alignments the shortest span wins, then the first.
    """
    width = len(text) - len(template)
    best = {j: (0, 0, 0) for j in range(-1, len(text))}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i - BAND), min(len(text), i + width + BAND + 1)):
            options = [best.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0))]
            if text[j] == word:
                n, start, _ = best.get(j - 1, (0, 0, 0))
                options.append((n + 1, start if n else j, j + 1))
            row[j] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        best = {**best, **row}
    return max(best.values(), key=lambda o: (o[0], o[1] - o[2]))


def align_long(text: np.ndarray, template: np.ndarray) -> tuple[int, int, int]:
    """As ``align``, for whole licenses: runs of at least three equal words count."""
    blocks = [b for b in SequenceMatcher(None, template.tolist(), text.tolist(), autojunk=False).get_matching_blocks() if b.size >= 3]
    return (sum(b.size for b in blocks), blocks[0].b, blocks[-1].b + blocks[-1].size) if blocks else (0, 0, 0)


def find_notices(documents: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``coverage`` and the word span ``first_word`` to ``end_word``.

    Winnowed fingerprints of the templates form an inverted index; where a
    document has one of them, the words around it are aligned with that template.
    A notice is reported if at least ``coverage`` of the template's words are
    found, and if it has the same telling words (version, NC, Lesser) as the
    template.  By default the usual notices and whole texts of common licenses
    are searched.  Where notices overlap, the one with most matched words is reported.

    Words are letters and digits, A-Z as a-z.  Null, empty and short texts have
    no notices.  Repeated rows are reported each; other columns are ignored.
    """
    known = sorted(set(usual_notices() + whole_texts() if templates is None else templates.items()))
    names = [name for name, _ in known]
    words = words_of(pa.array([text for _, text in known], pa.string()))
    pattern = [words.codes[a:b] for a, b in zip(words.first, words.first[1:])]
    telling, common = (words_of(pa.array([" ".join(w)])).codes for w in (TELLING, COMMON))
    told = [set(p[np.isin(p, telling)].tolist()) for p in pattern]
    short, long = shingles(words, GRAM), shingles(words, LONG_GRAM)
    index, long_index = [], {}
    for t, own_words in enumerate(pattern):
        if len(own_words) > LONG:
            for q, code in enumerate(long.codes[long.first[t] : long.first[t + 1]].tolist()):
                long_index.setdefault(code, []).append((t, q))
            continue
        own = short.codes[short.first[t] : short.first[t + 1]]
        index += [(int(own[p]), t, int(p)) for p in winnow(own) if not np.isin(own_words[p : p + GRAM], common).all()]
    index.sort()
    entry = np.array([x[0] for x in index], dtype=np.uint64)
    long_entry = np.array(sorted(long_index), dtype=np.uint64)

    def search(codes: np.ndarray, own: np.ndarray) -> list[tuple]:
        at = np.flatnonzero(np.isin(own, entry))
        tried, found = set(), []
        for p in at.tolist():
            low, high = np.searchsorted(entry, own[p], side="left"), np.searchsorted(entry, own[p], side="right")
            for _, t, q in index[low:high]:
                if (t, p - q) in tried:
                    continue
                tried.add((t, p - q))
                start = max(0, p - q - BAND)
                near = codes[start : p - q + len(pattern[t]) + BAND]
                if np.isin(pattern[t], near).sum() < coverage * len(pattern[t]):
                    continue
                n, a, b = align(near, pattern[t])
                if n >= coverage * len(pattern[t]) and set(near[a:b][np.isin(near[a:b], telling)].tolist()) == told[t]:
                    found.append((n, a + start, b + start, t))
        runs = shingles(Words(codes, np.array([0, len(codes)])), LONG_GRAM).codes if len(codes) > LONG // 2 else own[:0]
        ends: dict[int, int] = {}
        failed: dict[int, list[int]] = {}
        for p in np.flatnonzero(np.isin(runs, long_entry)).tolist():
            for t, q in long_index[int(runs[p])]:
                slack = 20 + len(pattern[t]) // 10
                if p < ends.get(t, 0) or any(abs(p - q - d) <= slack // 2 for d in failed.get(t, ())):
                    continue
                start, end = max(0, p - q - slack, ends.get(t, 0)), p - q + len(pattern[t]) + slack
                n, a, b = align_long(codes[start:end], pattern[t])
                if n >= coverage * len(pattern[t]):
                    found.append((n, a + start, b + start, t))
                    ends[t] = b + start
                else:
                    failed.setdefault(t, []).append(p - q)
        kept = []
        for n, a, b, t in sorted(found, key=lambda x: (-x[0], x[2] - x[1], x[1], x[3])):
            if all(b <= c or a >= d for _, c, d, _ in kept):
                kept.append((n, a, b, t))
        return kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            counts = np.diff(words.first)
            grams: Words = shingles(words, GRAM)
            hits = np.concatenate(([0], np.cumsum(np.isin(grams.codes, entry))))[grams.first]
            rows = []
            for i in np.flatnonzero((np.diff(hits) > 0) & (counts >= GRAM)).tolist():
                codes, own = words.codes[words.first[i] : words.first[i + 1]], grams.codes[grams.first[i] : grams.first[i + 1]]
                rows += [(batch.column("doc_id")[i].as_py(), names[t], n / len(pattern[t]), a, b) for n, a, b, t in search(codes, own)]
            kinds = pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names=["doc_id", "license", "coverage", "first_word", "end_word"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, license string, coverage double, first_word long, end_word long")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All license notices in the documents."""
    return find_notices(read_table(spark, tables_dir, "documents"))
