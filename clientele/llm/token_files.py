"""Token ids in compact files, and reading them back.

Ids are replaced by their rank in the corpus, so that the 256 most frequent ones take a
single byte and all others two, or three where the vocabulary is larger than two bytes
tell apart. The lengths stand apart from the values, a bit for each id in control bytes,
and a table lookup by control byte gives those of eight ids at once. The files are
Parquet, a row for each text; a second folder holds the ids by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.blocks import blocks, runs
from clientele.llm.bpe import encoder

#: For each control byte, which of its eight ids are long.
_LONG = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(bool)


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary array whose rows are consecutive byte ranges of `data`."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _offsets(column: pa.LargeBinaryArray) -> np.ndarray:
    buffer = column.buffers()[1]
    return np.frombuffer(buffer, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)


def _flat(column: pa.Array) -> np.ndarray:
    """The bytes of a binary column without nulls, one row after the other."""
    column = column.cast(pa.large_binary())
    at, data = _offsets(column), column.buffers()[2]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)


def _sums(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def pack_ranks(ranks: np.ndarray, lengths: np.ndarray, wide: int) -> tuple[pa.Array, pa.Array]:
    """Control bytes and value bytes of texts with so many ranks each, given one after
    the other; ranks from 256 on take `wide` bytes, little-endian."""
    long = ranks >= 256
    at = _sums(np.where(long, wide, 1))
    data = np.zeros(at[-1], np.uint8)
    data[at[:-1]] = ranks & 255
    for i in range(1, wide):
        data[at[:-1][long] + i] = ranks[long] >> np.uint32(8 * i) & 255
    control = _sums(-(-lengths // 8))
    bits = np.zeros(8 * control[-1], bool)
    bits[runs(8 * control[:-1], lengths)] = long
    return _binary(np.packbits(bits, bitorder="little"), control), _binary(data, at[_sums(lengths)])


def unpack_ranks(control: pa.Array, data: pa.Array, lengths: np.ndarray, wide: int) -> np.ndarray:
    """The ranks that `pack_ranks` packed."""
    long = _LONG[_flat(control)].ravel()[runs(8 * _sums(-(-lengths // 8))[:-1], lengths)]
    at, values = _sums(np.where(long, wide, 1))[:-1], _flat(data)
    ranks = values[at].astype(np.uint32)
    for i in range(1, wide):
        ranks[long] |= values[at[long] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def _width(vocabulary: int) -> int:
    """Bytes of a long rank."""
    return 2 if vocabulary <= 1 << 16 else 3


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 0) -> None:
    """Encode every text, append the id `end`, and write them to `path`/texts in files
    by ascending `key`, an integer, and the ids by rank to `path`/ranks. Null keys come
    first and rows of one key in any order; a null text counts as empty.

    Texts are encoded once: their ids go to `path`/ids, are counted there, then ranked
    and packed before the shuffle by key. `path` must be new and on storage that the
    whole cluster shares."""
    spark = docs.sparkSession
    width = np.dtype("<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).encode
        for batch, raw, at in blocks(batches, "text"):
            ids, starts = ids_of(raw, at)
            size = np.diff(starts)
            out = np.full(len(ids) + len(size), end, width)
            out[runs(starts[:-1] + np.arange(len(size)), size)] = ids
            column = _binary(out.view(np.uint8), width.itemsize * (starts + np.arange(len(starts))))
            yield pa.RecordBatch.from_arrays([batch.column("key"), column], names=["key", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.mapInArrow(encode, "key long, ids binary").write.option("compression", "zstd").parquet(f"{path}/ids")
    stored = spark.read.parquet(f"{path}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_flat(batch.column("ids")).view(width), minlength=len(total))
            found[: len(total)] += total
            total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counts = stored.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = counts["id"].to_numpy()[np.lexsort((counts["id"].to_numpy(), -counts["n"].to_numpy()))]  # no more than the vocabulary
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids}), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    wide, parts = _width(len(ids)), max(1, stored.rdd.getNumPartitions())
    cuts_at = [i / parts for i in range(1, parts)]
    bounds = np.array(stored.approxQuantile("key", cuts_at, 0.1 / parts) if cuts_at else [], float)
    bounds = np.unique(np.clip(bounds, -(2.0**63), 2.0**63 - 1024).astype(np.int64))
    shared = spark.sparkContext.broadcast((rank, bounds))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, cuts = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                b = batch.slice(start, 1000)
                lengths = np.diff(_offsets(b.column("ids").cast(pa.large_binary()))) // width.itemsize
                control, data = pack_ranks(table[_flat(b.column("ids")).view(width)], lengths, wide)
                part = np.searchsorted(cuts, b.column("key").fill_null(-(2**63)).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), b.column("key"), pa.array(lengths), control, data], names=names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sums = before + _sums(batch.column("n").to_numpy())
            before = int(sums[-1])
            yield batch.append_column("before", pa.array(sums[:-1]))

    names = ["part", "key", "n", "control", "data"]
    schema = "part int, key long, n long, control binary, data binary"
    dealt = stored.mapInArrow(pack, schema).repartitionById(len(bounds) + 1, "part").sortWithinPartitions("key")
    dealt.mapInArrow(place, schema + ", before long").write.option("compression", "none").parquet(f"{path}/texts")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The texts in `path`: key, start (ids of all texts before it), n_tokens, the
    CRC-32 of the ids as little-endian 32-bit integers and, if wanted, the ids."""
    texts = spark.read.parquet(f"{path}/texts")
    ranks = spark.read.parquet(f"{path}/ranks").toArrow()
    ids = np.zeros(ranks.num_rows, np.uint32)
    ids[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()
    sizes = texts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toArrow()  # a row for each file
    first = np.zeros(int(np.max(sizes["part"].to_numpy(), initial=0)) + 1, np.int64)
    first[sizes["part"].to_numpy()] = _sums(sizes["n"].to_numpy())[:-1]
    shared, wide = spark.sparkContext.broadcast((ids, first)), _width(len(ids))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, part_start = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                b = batch.slice(start, 1000)
                n = b.column("n").to_numpy()
                found = lookup[unpack_ranks(b.column("control"), b.column("data"), n, wide)].astype("<u4")
                at, data = _sums(n), memoryview(found).cast("B")
                crc = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
                begins = part_start[b.column("part").to_numpy()] + b.column("before").to_numpy()
                columns = [b.column("key"), pa.array(begins), b.column("n"), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["key", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<bigint>" * with_ids
    return texts.mapInArrow(decode, schema).withColumnRenamed("key", key)
