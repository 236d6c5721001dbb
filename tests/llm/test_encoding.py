"""Encoding agrees with the tokenizers library, and files, packing and shared chunks
keep every id. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientele.llm import bpe, chunk_reuse, packing, token_files

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = [
    "", " ", "\n\n  a", "it's 12,5 o'clock\tnow", "naïve — Ærø  x  y", "x\x1c y\x85 z", "é ́a", "日本語 の text。 ok",
    "a<|endoftext|>b", "<|startoftext|> x", "a" * 300, "-" * 90 + "'s", "😀 ok\r\n\r\nnext", "ΟΔΟΣ İstanbul ǅ",
]
PASSAGE = " ".join(f"word{i * i % 97} and{i}" for i in range(1200))
TEXTS = [*ODD, None, "same", "same", "start " + PASSAGE, PASSAGE + " end", "mid-" + PASSAGE[7:] + "dle"]


def flat(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)


def check(encoder, texts):
    ids, at = encoder.encode(*flat(texts))
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoder_equals_library(path):
    encoder = bpe.PieceEncoder(path)
    for _ in range(2):  # the second time from memory
        check(encoder, [*ODD, PASSAGE])


ENCODERS = [bpe.PieceEncoder(BYTES), bpe.PieceEncoder(WORDS)]
CHARACTERS = st.sampled_from([*"abZ  \n\n\t019'’.,-<|>", "'s", "é", " ", " ", "́", "\x1c", "\x85", "ß", "中", "。", "😀"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(CHARACTERS, max_size=30).map("".join), min_size=1, max_size=5))
def test_encoder_equals_library_on_any_text(texts):
    for encoder in ENCODERS:
        check(encoder, texts)


def documents(spark, texts=TEXTS):
    rows = [(None if i == 3 else 5 if i == 4 else i, t, i) for i, t in enumerate(texts)]  # a null and a repeated id
    return spark.createDataFrame(rows, "doc_id long, text string, length int")


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch_dir):
    token_files.write_token_files(documents(spark), f"{scratch_dir}/t", BYTES)
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/t", with_ids=True).collect(), key=lambda r: r.start)
    want = sorted([*ids_of(BYTES, t), 0] for t in TEXTS)
    assert sorted(r.ids for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    keys = [r.doc_id for r in rows]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_token_files_of_no_texts(spark, scratch_dir):
    token_files.write_token_files(documents(spark, []), f"{scratch_dir}/t", BYTES)
    assert token_files.read_token_files(spark, f"{scratch_dir}/t").count() == 0


def test_ranks_of_three_bytes():
    ranks, lengths = np.array([0, 255, 256, 70_000, 1 << 23], np.uint32), np.array([2, 0, 3])
    control, data = token_files.pack_ranks(ranks, lengths, 3)
    assert token_files.unpack_ranks(control, data, lengths, 3).tolist() == ranks.tolist()


def test_packing_keeps_pieces_and_capacity(spark):
    docs = documents(spark)
    rows = packing.pack(packing.pieces(docs, BYTES, 512), packing.Capacity(512, 512, 512 * 512)).collect()
    total = sum(len(ids_of(BYTES, t)) + 1 for t in TEXTS)
    assert sum(r.length for r in rows) == total
    by = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by.get(r.sequence_id, 0)
        by[r.sequence_id] = r.offset + r.length
    assert max(by.values()) <= 512 and len(by) == -(-total // 512)
    assert packing.pack(packing.pieces(documents(spark, []), BYTES, 512)).count() == 0


def test_best_fit_obeys_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    bins, _ = packing.best_fit(lengths, packing.Capacity(100, 4, 4000))
    for b in range(bins.max() + 1):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 4000


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_shared_chunks_give_the_library_s_ids(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = chunk_reuse.encode_shared(documents(spark), path, with_ids=True).collect()
    want = [ids_of(path, t) for t in TEXTS]
    assert sorted(r.ids for r in rows) == sorted(want)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    said = {tuple(ids): tokenizer.decode(ids, skip_special_tokens=False) for ids in want}
    for r in rows:
        assert r.decoded == said[tuple(r.ids)] and r.decoded_sha256 == digest(r.decoded.encode())
        assert r.ids_sha256 == digest(np.array(r.ids, "<u4").tobytes())


def test_chunks_are_the_same_in_other_texts():
    found = []
    for text in TEXTS[-3:-1]:
        raw, at = flat([text])
        start = chunk_reuse.chunk_starts(raw, at)
        found.append({raw[a:b].tobytes() for a, b in zip(start, [*start[1:], len(raw)])})
    assert found[0] & found[1]
