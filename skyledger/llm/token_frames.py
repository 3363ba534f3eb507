"""Token ids of documents in files whose parts can be read alone.

A file is a row of independent zstandard frames, each with a checksum and the
32-bit little-endian ids of whole documents.  Two skippable frames follow: the
documents with their numbers of ids, and at the end the seek table of the
zstandard seekable format (sizes and checksum of every frame).  Any zstandard tool
decompresses such a file; a reader of a few documents decompresses their frames.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.shards import ShardFile, file_system, in_shards, one_file_a_task, write_files
from skyledger.llm.words import slices
from skyledger.sources.tables import new_scratch_dir, read_table

#: UTF-8 bytes of the documents in one file.
SHARD_BYTES = 32 << 20
#: A frame is closed once it holds so many ids.
FRAME_IDS = 1 << 16
END_ID = 1

SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(1 << 63)


#: A full stop or comma that ends a word; the tokenizer always splits there.
WORD_END = re.compile(r"[.,](?<=[^\W_][.,])(?=[ \n])")


def pieces(text: str) -> list[str]:
    """Parts of a text that are encoded on their own, so that few different ones are left.

    White space, and a full stop or comma after a letter or digit, end a part.
    The tokenizer ignores case, so A-Z become a-z, but not where the text may
    hold one of its control strings, in which case counts.
    """
    if "<|" not in text:
        text = text.encode().lower().decode()
    return WORD_END.sub(r" \g<0>", text).replace("\n", " ").split(" ")


class Numbered(dict):
    """Numbers strings in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class Encoder:
    """Encode texts with a tokenizer that never joins text across white space, each distinct part once.

    The memory of parts is emptied when it holds ``most`` ids.
    """

    def __init__(self, tokenizer_file: str, most: int = 4_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = Numbered()
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row and how many each has.

        Words of letters alone are encoded as one text, which takes less time,
        and told apart by the ids that end a word.
        """
        if all(map(str.isalpha, parts)):
            ids = np.array(self.tokenizer.encode(" ".join(parts), add_special_tokens=False).ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(parts):
                return ids, np.diff(ends, prepend=0)
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(coded), np.uint32), np.array([len(x) for x in coded])

    def learn(self) -> None:
        new, self.known.new = self.known.new, []
        order = sorted(range(len(new)), key=lambda i: new[i].isalpha())
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(new), np.int64)
        for i in range(0, len(new), 200):
            some = order[i : i + 200]
            coded, n = self.encode_parts([new[k] for k in some])
            ids.append(coded)
            counts[some] = n
        ends = np.concatenate(([0], np.cumsum(counts[order])))
        begin = np.zeros(len(new), np.int64)
        begin[order] = ends[:-1]
        self.ids = np.concatenate([self.ids, _gather(np.concatenate(ids), begin, counts)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each part of the texts begin, how many they are, and how many each text has."""
        if len(self.ids) > self.most:
            self.forget()
        words = [pieces(text) for text in texts]
        ends = np.cumsum([0, *map(len, words)])
        entry = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(words)), np.int64, count=ends[-1])
        self.learn()
        begin, count = self.first[entry], self.first[entry + 1] - self.first[entry]
        total = np.concatenate(([0], np.cumsum(count)))
        return begin, count, np.diff(total[ends])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        begin, count, lengths = self.look_up(texts)
        return _gather(self.ids, begin, count), lengths


def _gather(ids: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ids that start at ``begin``, one after the other."""
    total = np.concatenate(([0], np.cumsum(count)))
    return ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each worker process, as the next task meets the same words."""
    return Encoder(tokenizer_file)


def standard_tokenizer() -> str:
    """word_bpe_49k.json in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class FrameWriter:
    def __init__(self, file: ShardFile, frame_ids: int = FRAME_IDS, level: int = 3):
        self.frame_ids, self.file, self.packer = frame_ids, file, zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.held, self.n_held, self.frames, self.documents = [], 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids)))
        self.file.records += 1
        self.file.amount += len(ids)
        if self.n_held >= self.frame_ids:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            data = np.concatenate(self.held).astype("<u4").tobytes()
            packed = self.packer.compress(data)
            self.file.out.write(packed)
            self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            self.held, self.n_held = [], 0

    def close(self) -> dict:
        self.end_frame()
        documents = zstandard.ZstdCompressor(level=3).compress(np.array(self.documents, dtype="<i8").tobytes())
        self.file.out.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(documents) + 4) + documents + struct.pack("<I", len(documents) + 4))
        table = b"".join(struct.pack("<III", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.file.out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)
        return self.file.close()


class FrameReader:
    """Documents of one file; ``source`` is seekable."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        source.seek(size - 9)
        n, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("no seek table at the end")
        source.seek(size - 9 - 12 * n - 12)
        length = struct.unpack("<I", source.read(4))[0]
        source.seek(8, 1)
        self.frames = np.frombuffer(source.read(12 * n), dtype="<u4").reshape(n, 3).astype(np.int64)
        source.seek(size - 9 - 12 * n - 8 - length)
        documents = zstandard.ZstdDecompressor().decompress(source.read(length - 4))
        self.documents = np.frombuffer(documents, dtype="<i8").reshape(-1, 2)
        self.at = np.concatenate(([0], np.cumsum(self.frames[:, 0])))
        self.first_id = np.concatenate(([0], np.cumsum(self.frames[:, 1]))) // 4
        self.first = np.concatenate(([0], np.cumsum(self.documents[:, 1])))
        self.open, self.ids = -1, None

    def frame(self, k: int) -> np.ndarray:
        if self.open != k:
            self.source.seek(int(self.at[k]))
            data = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.frames[k, 0])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[k, 2]:
                raise ValueError(f"frame {k} is damaged")
            self.open, self.ids = k, np.frombuffer(data, dtype="<u4")
        return self.ids

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of the i-th document; only its frame is decompressed."""
        k = int(np.searchsorted(self.first_id, self.first[i], side="right")) - 1
        start = int(self.first[i] - self.first_id[k])
        return self.frame(k)[start : start + int(self.documents[i, 1])]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, frame_ids: int = FRAME_IDS) -> DataFrame:
    """Encode whole texts and write their ids to ``folder`` in ascending ``doc_id`` order; returns the manifest.

    ``end_id`` is appended to every document, so that null and empty texts have
    one id.  Documents without an id come first; repeated rows are all written.
    Other columns are ignored.  An empty table gives an empty manifest.
    ``tokenizer_file`` must be readable on every executor.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = in_shards(rows, "doc_id", F.octet_length("text") + 8, SHARD_BYTES, "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, out, shard = encoder(tokenizer_file), None, None
        for batch in slices(batches):
            ids, counts = encode(batch.column("text").to_pylist())
            ids, counts, at = np.insert(ids, np.cumsum(counts), end_id), counts + 1, 0
            for number, doc_id, n in zip(batch.column("shard").to_pylist(), batch.column("doc_id").to_pylist(), counts.tolist()):
                if number != shard:
                    if out:
                        yield out.close()
                    out, shard = FrameWriter(ShardFile(folder, f"tokens-{number:06d}.zst"), frame_ids), number
                out.add(doc_id, ids[at : at + n])
                at += n
        if out:
            yield out.close()

    return write_files(dealt, folder, write)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: its id, how many ids stand before it in all files, their number and CRC-32."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(f"{path}/{row['name']}") as file:
                    reader = FrameReader(file)
                    crc = [zlib.crc32(np.ascontiguousarray(reader[i]).tobytes()) for i in range(len(reader.documents))]
                    ids = [None if x == NO_ID else x for x in reader.documents[:, 0].tolist()]
                    columns = [ids, reader.first[:-1] + row["start"], reader.documents[:, 1], crc]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return one_file_a_task(manifest).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report where each one lies in the files."""
    return tokenized(read_table(spark, tables_dir, "documents"))


def tokenized(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` to a fresh shared folder, by default with word_bpe_49k.json in TOKENIZER_DIR, and read them back."""
    folder = new_scratch_dir(documents.sparkSession, "tokens")
    return read_token_files(write_token_files(documents, folder, tokenizer_file or standard_tokenizer()), folder)
