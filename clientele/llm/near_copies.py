"""Near copies among texts, by order MinHash.

A text's shingles are its runs of five words, each labelled with how often it occurred
before, so that repeats count. A sketch holds the labels with the smallest hashes, in
the order in which they stand in the text; texts that are a few edits apart share some
of their sketches. Texts with a common sketch are compared in full, by aligning their
shingles in order within a band.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from clientele.llm.blocks import add_columns, groups, lowered, mix, multipliers, range_hashes
from clientele.llm.components import components
from clientele.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text and shingles in each. Texts of similarity 0.8 share a sketch with
#: probability 1 - (1 - 0.8 ** 4) ** 16 = 0.9998.
SKETCHES, SHINGLES = 16, 4
#: Texts compared in one task; larger groups are dealt out as pairs of such blocks.
BLOCK = 1024

_BYTE_FACTORS = multipliers(64, 11), multipliers(64, 12)
_ORDER = multipliers(1 << 12, 13)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(0x80, 256)]] = True
_MOST = np.uint64(2**64 - 1)


def words_of(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and each row's first word."""
    low = lowered(raw)
    inside = _WORD[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = at[:-1][at[:-1] < len(raw)]
    first[rows] |= inside[rows]
    start = np.flatnonzero(first)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    edge = np.append(start, len(raw))
    hashes = range_hashes(low[edge[0] :], start - edge[0], _BYTE_FACTORS[0], counted=inside[edge[0] :])[0]
    return hashes, np.searchsorted(start, at)


def labels_of(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingles of each row and where they start. A row of fewer than five
    words has one shingle, a row without words none."""
    size = np.diff(at)
    n = np.where(size > 0, np.maximum(size - WORDS + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(n)), n)
    first = np.arange(out[-1]) - out[row] + at[row]
    label = np.zeros(len(first), np.uint64)
    for i, f in enumerate(multipliers(WORDS, 14)):
        there = first + i < at[row + 1]
        label += np.where(there, words[np.minimum(first + i, len(words) - 1)], np.uint64(0)) * f
    label = mix(label)
    own = label ^ mix(row.astype(np.uint64))  # apart by row
    order = np.argsort(own, kind="stable")
    again = np.flatnonzero(own[order][1:] == own[order][:-1]) + 1
    if len(again):
        run = np.arange(len(again)) - np.flatnonzero(np.append(True, np.diff(again) > 1))[np.cumsum(np.append(True, np.diff(again) > 1)) - 1]
        label[order[again]] = mix(label[order[again]] + (run + 1).astype(np.uint64))
    return label, out


def sketches_of(label: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Order MinHash: for each row its SKETCHES hashes, 0 where it has no shingle."""
    held = np.flatnonzero(np.diff(at) > 0)
    out = np.zeros((len(at) - 1, SKETCHES), np.uint64)
    if not len(held):
        return out
    start, size = at[held], np.diff(at)[held]
    for s, factor in enumerate(multipliers(SKETCHES, 15)):
        value = label * factor
        place = np.full((len(held), SHINGLES), len(label))
        for j in range(SHINGLES):
            least = np.minimum.reduceat(value, start)
            found = np.flatnonzero(value == np.repeat(least, size))
            row = np.searchsorted(start, found, "right") - 1
            there = least[row] < _MOST
            place[row[there], j] = found[there]
            value[found] = _MOST
        place.sort(1)  # the order in the text
        picked = np.append(label, np.uint64(0))[place]
        out[held, s] = mix((picked * multipliers(SHINGLES, 16)).sum(1, dtype=np.uint64) + np.uint64(s)) | np.uint64(1)
    return out


def aligned(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two texts by their labelled shingles: those that an alignment in
    order pairs, as a share of all. Pairs further from the diagonal than texts of the
    similarity `least` can shift are outside the band."""
    order = np.argsort(b)
    found = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    place = order[found]
    there = b[place] == a
    band = (len(a) + len(b)) * (1 - least) / (1 + least) + 1
    place = place[there & (np.abs(place - np.arange(len(a))) <= band)]
    if len(place) > 1 and (np.diff(place) < 0).any():  # the longest increasing run of places
        tails: list[int] = []
        for p in place.tolist():
            i = bisect_left(tails, p)
            tails[i : i + 1] = [p]
        common = len(tails)
    else:
        common = len(place)
    return common / (len(a) + len(b) - common)


def links_in(texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of texts, given by labelled shingles, that join all those which chains of
    similar pairs connect. Every pair that could be similar is compared, unless other
    pairs connect it already."""
    n, size = len(texts), np.array([len(t) for t in texts])
    ids = np.unique(np.concatenate(texts), return_inverse=True)[1]
    start = np.cumsum(size) - size
    group, links = np.arange(n), []
    common = np.bincount(ids)
    typical = np.add.reduceat(common[ids], start) / size  # texts that share most come first: they connect the others
    marked = np.zeros(len(common), bool)
    for i in np.argsort(-typical, kind="stable"):
        own = ids[start[i] : start[i] + size[i]]
        marked[own] = True
        both = np.add.reduceat(marked[ids], start, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero((both >= SIMILARITY * (size + size[i] - both)) & (group != group[i])):
            if group[i] != group[j] and aligned(texts[i], texts[j]) >= SIMILARITY:
                group[group == group[j]] = group[i]
                links.append((int(i), int(j)))
        if (group == group[0]).all():
            break
    return links


def _fingerprint(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """128 bits for each row's sequence of words, as two numbers."""
    size = np.diff(at)
    place = np.arange(len(words)) - np.repeat(at[:-1], size)
    out = np.zeros((2, len(size)), np.uint64)
    held = size > 0
    for i, seed in enumerate((17, 18)):
        weight = mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(seed << 40)) | np.uint64(1)
        out[i, held] = np.add.reduceat(words * weight, at[:-1][held]) if held.any() else 0
    return mix(out + size.astype(np.uint64))


def _digests(words: np.ndarray, at: np.ndarray) -> pa.Array:
    both = np.ascontiguousarray(_fingerprint(words, at).T).view(np.uint8).ravel()
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(np.arange(0, 16 * len(at), 16, dtype=np.int32)), pa.py_buffer(both)])


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `_digest`, equal for texts of the same words in the same order."""
    fields = StructType().add("_digest", BinaryType())
    return add_columns(docs, text, fields, lambda: lambda raw, at: [_digests(*words_of(raw, at))])


def _sketched(docs: DataFrame, text: str) -> DataFrame:
    fields = StructType().add("_digest", BinaryType()).add("_sketches", ArrayType(LongType()))

    def make(raw: np.ndarray, at: np.ndarray):
        words, first = words_of(raw, at)
        found = sketches_of(*labels_of(words, first)).view(np.int64)
        offsets = np.arange(0, found.size + 1, SKETCHES, dtype=np.int32)
        return [_digests(words, first), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))]

    return add_columns(docs, text, fields, lambda: make).drop(text)


def _words(docs: DataFrame, text: str) -> DataFrame:
    fields = StructType().add("_digest", BinaryType()).add("_words", BinaryType())

    def make(raw: np.ndarray, at: np.ndarray):
        words, first = words_of(raw, at)
        short = (words >> np.uint64(32)).astype(np.uint32)
        data = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(4 * first.astype(np.int64)), pa.py_buffer(short)])
        return [_digests(words, first), data.cast(pa.binary())]

    return add_columns(docs.select(text), text, fields, lambda: make).drop(text)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, `_digest`, component, copies): for every row the smallest key among the
    texts that chains of near copies connect to its own, and how many rows have exactly
    its words.

    Texts are near copies if their aligned five-word shingles are at least 0.8 of all.
    Case and punctuation don't count. Texts without words, null ones included, are
    copies of nothing: their component is their own key. Null keys are ignored for the
    component unless all are null. Runs at call time; large groups are compared in
    blocks, and each distinct text once for each set of texts that share a sketch."""
    sketched = materialize(_sketched(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text"))
    worded = F.element_at("_sketches", 1) != 0
    distinct = sketched.where(worded).groupBy("_digest").agg(F.min("_key").alias("_least"), F.count("*").alias("copies"), F.min("_sketches").alias("_sketches"))
    distinct = materialize(distinct)
    members = distinct.select("_digest", F.posexplode("_sketches").alias("band", "sketch"))
    shared = members.groupBy("band", "sketch").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("_digest")).alias("set")).where("n > 1")
    once = shared.groupBy("n", "set").agg(F.min(F.struct("band", "sketch")).alias("s")).select("n", "s.*")  # the same texts often share several
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    group = members.join(once, ["band", "sketch"]).withColumn("part", F.pmod(F.xxhash64("_digest", F.lit(7)), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    placed = group.select("_digest", "band", "sketch", "part", other.alias("other")).select(
        "_digest", F.xxhash64("band", "sketch", F.least("part", "other"), F.greatest("part", "other")).alias("group")
    )
    placed = placed.groupBy("_digest").agg(F.collect_set("group").alias("groups"))  # at most SKETCHES, times a large group's blocks
    texts = _words(docs.select(F.col(text).alias("_text")), "_text").groupBy("_digest").agg(F.min("_words").alias("_words"))
    rows = texts.join(placed, "_digest").select("_digest", "_words", F.explode("groups").alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in groups(batches, ["group"]):
            if found.num_rows < 2:
                continue
            data = [np.frombuffer(w, np.uint32).astype(np.uint64) for w in found["_words"].to_pylist()]
            at = np.concatenate([[0], np.cumsum([len(w) for w in data])])
            label, start = labels_of(np.concatenate(data), at)
            pairs = links_in(np.split(label, start[1:-1]))
            if pairs:
                digest = found["_digest"].combine_chunks()
                yield pa.RecordBatch.from_arrays([digest.take(pa.array([p[i] for p in pairs])) for i in (0, 1)], names=["a", "b"])

    links = rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a binary, b binary")
    found = components(links)
    least = found.join(distinct, found["node"] == distinct["_digest"]).groupBy("component").agg(F.min("_least").alias("_first"))
    joined = found.join(least, "component").select(F.col("node").alias("_digest"), "_first")
    classes = distinct.join(joined, "_digest", "left").select("_digest", "copies", F.coalesce("_first", "_least").alias("component"))
    some = sketched.where(worded).select("_key", "_digest").join(classes, "_digest")
    none = sketched.where(~worded).select("_digest", "_key", F.lit(1).cast("long").alias("copies"), F.col("_key").alias("component"))
    return some.unionByName(none).select(F.col("_key").alias(key), "_digest", "component", "copies")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near copies, that with the smallest key.
    Texts without words stay. Of rows that repeat a key with the same words, one stays."""
    names = docs.columns
    found = near_copies(docs, key, text)
    # One column for words and key: the join and the removal of repeats share a shuffle,
    # over which the copies of a frequent text spread.
    row = F.concat("_digest", F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))
    kept = found.where(F.col(key).eqNullSafe(F.col("component"))).select(row.alias("_row")).distinct()
    return with_digest(docs, text).withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*names)
