"""Text columns as flat byte arrays, in blocks of bounded size, for numpy work
inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (one more
    entry than rows). A null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string()) if column.null_count else column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive slices of the batches, each with the flat bytes and row starts of
    its text `column`. A slice holds at most `limit` bytes, or one longer row."""
    for batch in batches:
        raw, at = flat(batch.column(column))
        row, n = 0, len(at) - 1
        while row < n:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row), raw[at[row] : at[end]], at[row : end + 1] - at[row]
            row = end


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges start, start + 1, ... of the given lengths, one
    range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def range_hashes(raw: np.ndarray, starts: np.ndarray, *factors: np.ndarray, counted: np.ndarray | None = None) -> list[np.ndarray]:
    """64-bit hashes of byte ranges, one array for each array of factors. `starts`
    begin at 0 and each range ends at the next start; only bytes that are `counted`
    matter. Each byte is weighted by its place in the range; past the length of the
    factors the weights repeat, scaled by the number of the repeat."""
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in factors]
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    value, n = raw.astype(np.uint64) + np.uint64(1), len(factors[0])
    if counted is not None:
        value *= counted
    if lengths.max() > n:
        value *= (2 * (place // n) + 1).astype(np.uint64)
        place %= n
    out = []
    for f in factors:
        weight = f[place]
        weight *= value
        out.append(mix(np.add.reduceat(weight, starts)))
    return out


def lowered(raw: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 letters in lower case; lengths stay."""
    out = _LOWER[raw]
    accented = np.flatnonzero(raw[:-1] == 0xC3) + 1
    out[accented] += np.where((raw[accented] < 0x9F) & (raw[accented] != 0x97), 32, 0).astype(np.uint8)
    return out


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def add_columns(df: DataFrame, text: str, fields: StructType, worker: Callable[[], Callable]) -> DataFrame:
    """`df` with new columns made from its text column in blocks. `worker()` runs once
    in each task and returns the function from (flat bytes, row starts) to the new
    columns' arrays. A column of `df` with the name of a new one is replaced."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new]
    names = [f.name for f in kept]
    target = to_arrow_schema(StructType([*kept, *fields]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = worker()
        for batch, raw, at in blocks(batches, text):
            made = make(raw, at)
            columns = [batch.column(n) for n in names] + [x if isinstance(x, pa.Array) else pa.array(x, target.field(len(names) + i).type) for i, x in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *fields.names])

    return df.mapInArrow(run, StructType([*kept, *fields]))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, one table after the other, of batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            v = c.to_numpy(zero_copy_only=False)
            changed[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start].as_py() for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
