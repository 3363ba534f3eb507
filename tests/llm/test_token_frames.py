"""Token files against a plain encoding of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from skyledger.llm import token_frames
from skyledger.llm.token_frames import Encoder, FrameReader, read_token_files, tokenize_documents, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Invented texts with odd white space, marks that combine, and strings with a meaning to the tokenizer."""
    rng = random.Random(1)
    parts = ["a", "It's", "'s", "é", "é", "́", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "ΑΣ", "İ", "日本", "12", "<|endoftext|>", "<|", "!?", "\r\n", "ﬁ", "👩‍👩‍👧"]
    return [None, "", " ", "\n\n"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(400)]


def test_encoder_equals_whole_texts():
    whole, encode = Tokenizer.from_file(FILE), Encoder(FILE, most=50)
    rows = [t or "" for t in texts()]
    for some in (rows[:200], rows[200:], rows[:3]):
        ids, counts = encode(some)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in some]


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_frames, "SHARD_BYTES", 4000)
    rows = list(zip(random.Random(2).sample(range(-(10**12), 10**12), 404), texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    whole, start, want = Tokenizer.from_file(FILE), 0, []
    for doc_id, text in sorted(rows):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in tokenize_documents(spark, str(tmp_path)).collect()) == want


def test_single_documents_and_other_readers(spark, tmp_path):
    rows = [(None, "first"), (1, "a b c " * 10), (1, "a b c " * 10), (2, None)]
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/t", FILE, frame_ids=20)
    assert [r.doc_id for r in read_token_files(manifest, f"{tmp_path}/t").orderBy("start").collect()] == [None, 1, 1, 2]
    path = f"{tmp_path}/t/{manifest.first().name}"
    with open(path, "rb") as file:
        reader = FrameReader(file)
        assert len(reader.frames) == 3 and reader[3].tolist() == [1] and len(reader[1]) == 31
        all_ids = np.concatenate([reader[i] for i in range(4)]).tobytes()
    with open(path, "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == all_ids
    data = bytearray(open(path, "rb").read())
    data[12] ^= 1
    open(path, "wb").write(data)
    with open(path, "rb") as file, pytest.raises((ValueError, zstandard.ZstdError)):
        FrameReader(file)[0]
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", FILE)
    assert read_token_files(none, f"{tmp_path}/none").count() == 0
