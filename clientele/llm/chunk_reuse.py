"""Byte-pair encoding in which documents share the work on passages they share.

A rolling hash cuts texts where their content says so, thus a passage falls into the
same chunks wherever it stands. Chunks that several texts hold are encoded once, by the
text that owns them, and handed to the others. As a cut may fall inside a word, the
ends of a chunk are encoded again together with what surrounds them, up to the places
where the ids are sure to agree. Ids and decoded texts equal the tokenizer's own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.blocks import blocks, mix, multipliers, range_hashes, runs
from clientele.llm.bpe import PieceEncoder, encoder, piece_starts
from clientele.session import materialize

#: Bytes that decide about a cut, and the average length of a chunk: 2 ** 11 bytes.
_STEPS, _MASK = (1, 2, 4, 8, 16), np.uint32((1 << 11) - 1)
_GEAR = mix(np.arange(256, dtype=np.uint64) + np.uint64(99)).astype(np.uint32)
_FACTORS = multipliers(1 << 12, 21), multipliers(1 << 12, 22)


def chunk_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks start in the flat text: at every row, and where the hash of the 32
    bytes before says so. Characters stay whole."""
    rolling = _GEAR[raw]
    for i, step in enumerate(_STEPS):
        before = rolling[:-step].copy()
        rolling[step:] += before * np.uint32(2 * 7919 * i + 0x9E3779B1)
    cut = np.flatnonzero((rolling[:-1] >> np.uint32(16) & _MASK) == 0) + 1
    cut = cut[(raw[cut] & 0xC0) != 0x80]
    row = np.searchsorted(at, cut, "right") - 1
    return np.unique(np.concatenate([at[:-1][at[:-1] < len(raw)], cut[cut - at[row] >= 32]]))


def _marks(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(digest, chunks) of each text: first and last byte and a 128-bit hash of each
    chunk. Texts with a special token's string have none; they are encoded whole."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = list(encoder(tokenizer).special)
        for batch, raw, at in blocks(batches, "text"):
            start = chunk_starts(raw, at)
            end = np.append(start[1:], len(raw))
            first = np.searchsorted(start, at)
            hashes = np.stack(range_hashes(raw, start, *_FACTORS), 1) if len(start) else np.zeros((0, 2), np.uint64)
            row = np.repeat(np.arange(len(at) - 1), np.diff(first))
            digest = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(np.arange(0, 16 * len(start) + 1, 16, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(hashes))])
            chunk = pa.StructArray.from_arrays([pa.array((start - at[row]).astype(np.int32)), pa.array((end - at[row]).astype(np.int32)), digest], names=["start", "end", "hash"])
            chunks = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), chunk)
            data = raw.tobytes()
            if any(s in data for s in special):
                plain = pa.array([not any(s in data[a:b] for s in special) for a, b in zip(at, at[1:])])
                chunks = pc.if_else(plain, chunks, pa.scalar([], chunks.type))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), chunks], names=["digest", "chunks"])

    return rows.mapInArrow(mark, "digest binary, chunks array<struct<start:int,end:int,hash:binary>>")


def _encoded(encode: PieceEncoder, raw: np.ndarray, parts: list[tuple[int, int]]) -> list[np.ndarray]:
    """The ids of some ranges of the flat text."""
    if not parts:
        return []
    start, end = np.array(parts, np.int64).T
    ids, at = encode.encode(raw[runs(start, end - start)], np.concatenate([[0], np.cumsum(end - start)]))
    return np.split(ids, at[1:-1])


def joined(encode: PieceEncoder, raw: np.ndarray, at: np.ndarray, given: list[list[tuple[int, int, np.ndarray]]]) -> list[np.ndarray]:
    """The ids of each row, of which some chunks (start, end, ids), in order, are
    `given`.

    Between its first and last piece start a chunk's ids are the text's own. Its ends
    are encoded alone, to know how many ids to take off, and then together with what
    adjoins them. A chunk whose ids don't agree with those of its ends counts as not
    given."""
    if not any(given):
        return _encoded(encode, raw, list(zip(at[:-1], at[1:])))
    sure = np.append(piece_starts(raw, at[:-1][at[:-1] < len(raw)]), len(raw))
    tips, inner = [], []
    for row, chunks in enumerate(given):
        for start, end, ids in chunks:
            a, b = at[row] + start, at[row] + end
            i, j = sure[np.searchsorted(sure, a)], sure[np.searchsorted(sure, b, "right") - 1]
            if i < j:
                tips += [(a, i), (j, b)]
                inner.append((row, i, j, ids))
    ends = _encoded(encode, raw, tips)
    gaps: list[tuple[int, int]] = []
    parts: list[list] = [[] for _ in given]  # numbers of gaps, and ids between them
    place = at[:-1].tolist()
    for (row, i, j, ids), head, tail in zip(inner, ends[::2], ends[1::2]):
        stop = len(ids) - len(tail)
        if len(head) <= stop and (ids[: len(head)] == head).all() and (ids[stop:] == tail).all():
            parts[row] += [len(gaps), ids[len(head) : stop]]
            gaps.append((place[row], i))
            place[row] = j
    for row, last in enumerate(place):
        parts[row].append(len(gaps))
        gaps.append((last, at[row + 1]))
    between = _encoded(encode, raw, gaps)
    return [np.concatenate([between[p] if isinstance(p, int) else p for p in row]) for row in parts]


def _decoder(tokenizer: str):
    """From an array of ids to the decoded text in UTF-8, as `Tokenizer.decode` has it
    with all special tokens."""
    known = encoder(tokenizer).tokenizer
    if known.decoder is not None:
        return lambda ids: known.decode(ids.tolist(), skip_special_tokens=False).encode()
    vocabulary = known.get_vocab(with_added_tokens=True)
    names = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        names[i] = name.encode()
    return lambda ids: b" ".join(map(names.__getitem__, ids.tolist()))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed, since all of them are shuffled once."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch, raw, at in blocks(batches, "text"):
        data = memoryview(raw.tobytes())
        packed = pa.array([codec.compress(data[a:b], asbytes=True) for a, b in zip(at.tolist(), at[1:].tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(np.diff(at)), packed], names=["digest", "size", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of the texts that `_packed` compressed."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            b = batch.slice(i, 500)
            texts = [codec.decompress(z, n, asbytes=True) for z, n in zip(b.column("packed").to_pylist(), b.column("size").to_pylist())]
            whole = b.append_column("text", pa.array(texts, pa.large_binary()).cast(pa.large_string()))
            yield from blocks(iter([whole]), "text")


def encode_shared(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) for every row of `docs`, and if wanted
    the ids and the decoded text. The digests are those of the ids as little-endian
    32-bit integers and of the decoded text in UTF-8.

    A null text counts as empty. Rows of equal texts are encoded once; keys may be null
    or repeat."""
    width = np.dtype("<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
    whole = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), F.coalesce(F.unhex(F.sha2(whole, 256)), F.lit(b"")).alias("digest"))
    marks = _marks(rows.select("digest", "text"), tokenizer).select("digest", F.explode("chunks").alias("c"))
    marks = materialize(marks.select("digest", "c.*"))
    held = marks.groupBy("hash").agg(F.min("digest").alias("owner"), F.max("digest").alias("other")).where("owner <> other").select("hash", "owner")
    shared = materialize(marks.join(held, "hash").distinct())
    packed = rows.select("digest", "text").mapInArrow(_packed, "digest binary, size long, packed binary")
    packed = packed.withColumn("digest", F.coalesce("digest", F.lit(b"")))  # never null: both joins below then share one shuffle
    texts = packed.groupBy("digest").agg(F.min(F.struct("size", "packed")).alias("t")).select("digest", "t.*")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch, raw, at in _unpacked(batches):
            chunks = batch.column("chunks").to_pylist()
            parts = [(at[r] + c["start"], at[r] + c["end"]) for r, own in enumerate(chunks) for c in own]
            ids = [i.astype(width).tobytes() for i in _encoded(encode, raw, parts)]
            yield pa.RecordBatch.from_arrays([pa.array([c["hash"] for own in chunks for c in own], pa.binary()), pa.array(ids, pa.binary())], names=["hash", "ids"])

    owned = shared.where("digest = owner").groupBy("hash").agg(F.min(F.struct("digest", "start", "end")).alias("c")).select("hash", "c.*")
    owned = owned.groupBy("digest").agg(F.collect_list(F.struct("start", "end", "hash")).alias("chunks"))
    encoded = texts.join(owned, "digest").select("size", "packed", "chunks").mapInArrow(own, "hash binary, ids binary")
    given = shared.join(encoded, "hash").groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "end", "ids"))).alias("chunks"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(tokenizer), _decoder(tokenizer)
        for batch, raw, at in _unpacked(batches):
            known = [[(c["start"], c["end"], np.frombuffer(c["ids"], width)) for c in own or []] for own in batch.column("chunks").to_pylist()]
            ids = [i.astype("<u4") for i in joined(encode, raw, at, known)]
            said = [decode(i) for i in ids]
            columns = [batch.column("digest"), pa.array([len(i) for i in ids], pa.int64())]
            columns += [pa.array([hashlib.sha256(x).hexdigest() for x in xs]) for xs in (ids, said)]
            if with_ids:
                columns += [pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64())), pa.array([s.decode() for s in said])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["digest", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * with_ids
    schema = "digest binary, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<bigint>, decoded string" * with_ids
    results = texts.join(given, "digest", "left").mapInArrow(finish, schema)
    return rows.select("key", "digest").join(results, "digest").drop("digest").withColumnRenamed("key", key)
