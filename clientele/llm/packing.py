"""Packing tokenized texts into sequences of a fixed length by vector best-fit.

Every sequence has three capacities: tokens, texts and attention cost (the sum of
squared lengths). Pieces are placed from the longest down; each goes where, under all
three constraints, the least is left afterwards, by the weighted norm of the residual
capacities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.blocks import blocks
from clientele.llm.bpe import encoder
from clientele.session import materialize

#: Pieces packed together; more need more time for each, fewer leave more gaps.
TOGETHER = 30_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most. The defaults for texts and attention cost leave
    the number of tokens as the only limit that binds."""

    tokens: int = 2048
    texts: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


def pieces(docs: DataFrame, tokenizer: str, length: int, key: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """Cut the ids of every text, with the id `end` after them, into pieces of at most
    `length`: (key, piece, start, length, ids_crc32). Only longer texts are cut, and only
    their first piece may be shorter. A null text counts as empty and is one piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        tail = np.array([end], "<u4").tobytes()
        for batch, raw, at in blocks(batches, "text"):
            ids, starts = encode(raw, at)
            total = np.diff(starts) + 1
            n = -(-total // length)
            row = np.repeat(np.arange(len(total)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            short = total - (n - 1) * length  # the first piece
            start = np.where(piece > 0, short[row] + (piece - 1) * length, 0)
            size = np.where(piece > 0, length, short[row])
            data = memoryview(ids.astype("<u4")).cast("B")
            a = 4 * (starts[row] + start)
            b = np.minimum(a + 4 * size, 4 * starts[row + 1])
            last = piece == n[row] - 1
            crc = [zlib.crc32(tail, zlib.crc32(data[i:j])) if z else zlib.crc32(data[i:j]) for i, j, z in zip(a.tolist(), b.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(crc, pa.int64())],
                names=["key", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[key].dataType.simpleString()
    cut_up = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")
    return cut_up.withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there. Pieces longer than a bin, or costlier,
    are an error."""
    size = np.array([capacity.tokens, capacity.texts, capacity.attention], float)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / size
    if (need > 1).any():
        raise ValueError("a piece is larger than a sequence may be")
    weight = np.array(capacity.weights)
    bins, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number, used = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = need.min(0, initial=1) - 1e-12
    for step, i in enumerate(order):
        if step % 512 == 0:  # bins that no further piece fits leave the search
            alive = np.flatnonzero((left[:open_] >= least).all(1))
            for a in (left, number, used):
                a[: len(alive)] = a[alive]
            open_ = len(alive)
        rest = left[:open_] - need[i]
        fits = (rest >= -1e-12).all(1)
        norm = np.where(fits, (rest * rest) @ weight, np.inf)
        b = int(norm.argmin()) if open_ else -1
        if b < 0 or not fits[b]:
            b, open_ = open_, open_ + 1
            left[b], number[b], used[b] = 1, made, 0
            made += 1
        bins[i], place[i] = number[b], used[b]
        left[b] -= need[i]
        used[b] += lengths[i]
    return bins, place


def pack(cut_up: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length`. A full piece is a
    sequence of its own, numbered where it lies; the rest is dealt out at random to groups
    of some `TOGETHER` pieces, each packed by best fit. The pieces are written to the
    checkpoint folder first, as their number sets the number of groups. Repeated rows are
    pieces of their own, pieces of one length go in any order, and no pieces give no rows.
    Pieces longer than a sequence, or costlier, are an error."""
    kept = materialize(cut_up)
    length = F.col("length")
    full = (length == capacity.tokens) & (length * length <= capacity.attention) & F.lit(capacity.texts >= 1)
    short = kept.where(~full)
    parts = max(1, round(short.count() / TOGETHER))
    names = kept.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        bins, place = best_fit(rows["length"].to_numpy(), capacity)
        part = rows["_part"][0].as_py()
        out = rows.select(names).append_column("sequence_id", pa.array((part << 40) + bins)).append_column("offset", pa.array(place))
        yield from out.to_batches()

    schema = kept.schema.add("sequence_id", "long").add("offset", "long")
    dealt = short.withColumn("_part", F.pmod(F.xxhash64(*names), F.lit(parts)).cast("int")).repartitionById(parts, "_part")
    alone = kept.where(full).withColumns({"sequence_id": F.lit(1 << 62) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return dealt.mapInArrow(fill, schema).unionByName(alone)
