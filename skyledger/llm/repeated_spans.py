"""Remove passages that repeat across a corpus, sentence by sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import free_name
from skyledger.llm.words import slices
from skyledger.sources.tables import read_table

#: A span is the shortest run with at least so many sentences and so many words.
SENTENCES, WORDS = 3, 15
#: Longer sentences are cut into parts.
LONGEST = 20
#: Of so many words in a row at least one ends a part; so many words of parts count as a sentence.
PART = 10
#: Chinese, Japanese, Thai, Lao, Burmese and Khmer are written without spaces; two of their characters count as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ENDS = ".!?\n。！？｡।॥؟۔።"
SENTENCE = re.compile(rf"[^{ENDS}]*(?:[{ENDS}]+\s*|$)")
WORD = re.compile(rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*")
SPACED_WORD = re.compile(r"\S+\s*")
CHARACTER = re.compile(f"[{UNSPACED}]")


def has_unspaced(text: str) -> bool:
    return not text.isascii() and CHARACTER.search(text) is not None


def half_words(text: str, unspaced: bool) -> int:
    """Twice the number of words."""
    if not unspaced:
        return 2 * len(text.split())
    characters = len(CHARACTER.findall(text))
    return characters + 2 * len(CHARACTER.sub(" ", text).split())


def part_ends(words: list[str]) -> list[int]:
    """Where to cut a long sentence: after the word that, with the one before it, has the smallest hash nearby.

    So equal passages are cut alike wherever they stand in their sentences.
    """
    plain = "\n".join(words).lower().split()
    codes = list(map(xxhash.xxh3_64_intdigest, map(" ".join, zip(["", *plain], plain))))
    ends, least = [], -1
    for i in range(PART - 1, len(codes)):
        if least <= i - PART:
            near = codes[i : i - PART if i >= PART else None : -1]
            least = i - near.index(min(near))
        elif codes[i] < codes[least]:
            least = i
        else:
            continue
        ends.append(least + 1)
    return ends


def sentences(text: str) -> list[str]:
    """Pieces that make up the text again when joined: sentences, and parts of long ones."""
    out = []
    unspaced = has_unspaced(text)
    for sentence in SENTENCE.findall(text):
        # Counting spaces takes less time than splitting and rules out most sentences.
        if (unspaced or sum(map(sentence.count, " \t\xa0")) >= LONGEST) and half_words(sentence, unspaced) > 2 * LONGEST:
            lead = len(sentence) - len(sentence.lstrip())
            words = (WORD if unspaced else SPACED_WORD).findall(sentence, lead)
            cuts = [0, *(e for e in part_ends(words) if e < len(words)), len(words)]
            parts = ["".join(words[a:b]) for a, b in zip(cuts, cuts[1:])]
            out += [sentence[:lead] + parts[0], *parts[1:]]
        elif sentence:
            out.append(sentence)
    return out


def spans(pieces: list[str]) -> Iterator[tuple[int, int, int]]:
    """Code, first and last piece of the shortest span from each piece on and of the shortest up to each piece.

    Together they cover a repeated passage to its last piece.  Case and spacing don't count.
    """
    plain = [" ".join(p.lower().split()) for p in pieces]
    index = [i for i, p in enumerate(plain) if p]
    unspaced = has_unspaced("".join(plain))
    sizes = [half_words(plain[i], True) if unspaced else 2 * plain[i].count(" ") + 2 for i in index]
    ended = [plain[i][-1] in ENDS or "\n" in pieces[i] for i in index[:-1]] + [True]
    # A sentence counts as one whatever its length, parts of a long one by their words.
    shares = [2 * PART if whole else n for whole, n in zip((a and b for a, b in zip([True, *ended], ended)), sizes)]
    start, held, share, fresh = 0, 0, 0, 0
    for end in range(len(index)):
        held += sizes[end]
        share += shares[end]
        if share < 2 * PART * SENTENCES or held < 2 * WORDS:
            continue
        while share - shares[start] >= 2 * PART * SENTENCES and held - sizes[start] >= 2 * WORDS:
            held -= sizes[start]
            share -= shares[start]
            start += 1
        for first in range(min(fresh, start), start + 1):
            yield xxhash.xxh3_64_intdigest("\n".join(plain[i] for i in index[first : end + 1])) - (1 << 63), index[first], index[end]
        fresh = start + 1


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [(d, *s) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) if t for s in spans(sentences(t))]
        columns = list(zip(*rows)) or [()] * 4
        kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "span", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch], spans_in: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, removed = [], []
        for text, covered in zip(batch.column("text").to_pylist(), batch.column(spans_in).to_pylist()):
            drop = {i for s in covered or () for i in range(s["first"], s["last"] + 1)}
            texts.append("".join(p for i, p in enumerate(sentences(text)) if i not in drop) if drop else text)
            removed.append(len(drop))
        batch = batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))
        yield batch.drop_columns([spans_in]).append_column("removed_sentences", pa.array(removed, pa.int64()))


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """Remove the sentences that lie in a span which occurs earlier, in this document or one with a smaller id.

    Sentences end at ``.``, ``!``, ``?``, their like in other scripts or a line's
    end; long ones are cut where their words say so.  Every run of several
    consecutive sentences is hashed, and equal runs are brought together over the
    whole corpus; the first one stays.  Returns the documents with ``text``
    shortened and ``removed_sentences`` added (replaced, if it exists).

    Null texts stay null, texts shorter than a span stay as they are, and a
    document may become empty.  ``doc_id`` must be unique; documents without it
    are kept unread.  Very common spans are summed up before the shuffle.
    """
    documents = documents.drop("removed_sentences")
    spans_in = free_name(documents, "covered")
    found = documents.filter("doc_id is not null").select("doc_id", "text").mapInArrow(_spans, "doc_id long, span long, first int, last int")
    repeated = found.groupBy("span").agg(F.min(F.struct("doc_id", "first")).alias("keep"), F.count("*").alias("n")).filter("n > 1")
    later = found.join(repeated.select("span", "keep"), "span").filter(F.struct("doc_id", "first") > F.col("keep"))
    covered = later.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias(spans_in))
    joined = documents.join(covered, "doc_id", "left").select(*documents.columns, spans_in)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", removed_sentences long"
    return joined.mapInArrow(lambda batches: _cut(batches, spans_in), schema)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
