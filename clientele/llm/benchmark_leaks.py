"""Passages of benchmark items in documents, found by Wu-Manber search.

Words are runs of letters, digits and characters outside ASCII; A-Z count as lower case.
Every ten consecutive words of an item are a test string, and so are all words of a
shorter item. The search looks at the words of a text in blocks of two. A shift table
says how far no test string can end after a block, so the search jumps over most of a
text. Where the shift is 0, the hash of that last block picks the bucket of test strings
to try, the hash of the words before it those in the bucket that are worth comparing, and
the words themselves decide.

Many places of many texts are searched at once, each by a cursor of its own, so that every
step is one numpy operation over all cursors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientele.llm.blocks import blocks, flat, mix, multipliers, range_hashes, runs
from clientele.session import materialize

#: Words of a test string.
WINDOW = 10
#: Words of benchmark items that one pass over the documents searches for. They and
#: their tables take about 100 bytes a word in each Python worker.
PASS_WORDS = 1_000_000
#: Words of an item that stay together; longer items are cut into overlapping parts.
PART_WORDS = 4096
#: Words of a text that one cursor searches.
STRETCH = 64

_PAIRS_AT_ONCE = 1 << 22
_FACTORS = multipliers(64, 13)
_PLACES = multipliers(WINDOW, 14)
_BUCKET = np.uint64(0xFFFFFFFF00000000)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """The words of a block of texts, one text after the other."""

    letters: np.ndarray  # their bytes without anything between
    at: np.ndarray  # each word's place in them, and their end
    hashes: np.ndarray
    rows: np.ndarray  # each text's first word, and the number of words
    places: np.ndarray  # each word's first byte in the texts


def words_of(raw: np.ndarray, starts: np.ndarray) -> Words:
    """Split texts, given as flat UTF-8 bytes with each row's start, into words."""
    inside = _WORD_BYTE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = starts[:-1][starts[:-1] < len(raw)]
    first[begins] = inside[begins]
    places = np.flatnonzero(first)
    letters = _LOWER[raw[inside]]
    at = np.append((np.cumsum(inside) - 1)[places], len(letters))
    return Words(letters, at, range_hashes(letters, at[:-1], _FACTORS)[0], np.searchsorted(places, starts), places)


def same_words(a: Words, a_ends: np.ndarray, b: Words, b_ends: np.ndarray, length: int) -> np.ndarray:
    """Whether the `length` words that end at each place of `a` are those of `b`."""
    a_starts, b_starts = a_ends - length + 1, b_ends - length + 1
    same = np.ones(len(a_ends), bool)
    for place in range(1, length + 1):
        same &= a.at[a_starts + place] - a.at[a_starts] == b.at[b_starts + place] - b.at[b_starts]
    rest = np.flatnonzero(same)
    if len(rest):
        sizes = a.at[a_ends[rest] + 1] - a.at[a_starts[rest]]
        equal = a.letters[runs(a.at[a_starts[rest]], sizes)] == b.letters[runs(b.at[b_starts[rest]], sizes)]
        same[rest] = np.logical_and.reduceat(equal, np.cumsum(sizes) - sizes)
    return same


class TestSet:
    """Test strings of `length` words each, with the tables to search for them. `ends` are
    the last words of the strings among `words`, `items` their items."""

    __test__ = False

    def __init__(self, words: Words, length: int, ends: np.ndarray, items: np.ndarray):
        self.words, self.length, self.block = words, length, min(2, length)
        self.bits = min(24, max(10, (len(ends) * length).bit_length() + 3))
        keys = self.keys(words.hashes, ends)
        order = np.lexsort((items, keys))
        ends, keys, self.items = ends[order], keys[order], items[order]
        new = np.ones(len(ends), bool)
        new[1:] = ~same_words(words, ends[1:], words, ends[:-1], length)
        first = np.flatnonzero(new)
        self.ends, self.sorted_keys, self.first = ends[first], keys[first], np.append(first, len(ends))
        self.shifts = np.full(1 << self.bits, length - self.block + 1, np.uint8)
        for shift in range(length - self.block, -1, -1):
            self.shifts[self.slots(words.hashes, self.ends - shift)] = shift

    def last_block(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = hashes[ends] * _PLACES[0]
        return mix(last + hashes[ends - 1] * _PLACES[1]) if self.block == 2 else mix(last)

    def slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.last_block(hashes, ends) >> np.uint64(64 - self.bits)).astype(np.int64)

    def keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bucket, from the last block, and in it the hash of the words before."""
        before = np.zeros(len(ends), np.uint64)
        for place in range(self.block, self.length):
            before += hashes[ends - place] * _PLACES[place]
        return (self.last_block(hashes, ends) & _BUCKET) | (mix(before) >> np.uint64(32))

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each place where a test string ends in the texts, as (word, string)."""
        found = [np.zeros((2, 0), np.int64)]
        n = len(text.hashes)
        cursor = np.arange(self.length - 1, n, STRETCH)
        stop = np.minimum(cursor + STRETCH, n)
        while len(cursor):
            shift = self.shifts[self.slots(text.hashes, cursor)]
            possible = cursor[shift == 0]
            if len(possible):
                found.append(self.confirm(text, possible))
            cursor = cursor + np.maximum(shift, 1)
            going = cursor < stop
            cursor, stop = cursor[going], stop[going]
        return tuple(np.concatenate(found, axis=1))

    def confirm(self, text: Words, ends: np.ndarray) -> np.ndarray:
        """Compare the strings of each place's bucket with the words there."""
        keys = self.keys(text.hashes, ends)
        low, high = np.searchsorted(self.sorted_keys, keys, "left"), np.searchsorted(self.sorted_keys, keys, "right")
        ends, tried = np.repeat(ends, high - low), runs(low, high - low)
        start_of_text = text.rows[np.searchsorted(text.rows, ends, "right") - 1]
        found = np.stack([ends, tried])[:, start_of_text <= ends - self.length + 1]
        return found[:, same_words(text, found[0], self.words, self.ends[found[1]], self.length)]

    def items_of(self, rows: np.ndarray, strings: np.ndarray) -> np.ndarray:
        """The distinct pairs (row, item), as row << 32 | item, of pairs (row, string)."""
        pairs = np.unique(rows << 32 | strings)
        rows, strings = pairs >> 32, pairs & 0xFFFFFFFF
        many = self.first[strings + 1] - self.first[strings]
        share = np.cumsum(many) // _PAIRS_AT_ONCE
        out = [np.zeros(0, np.int64)]
        for part in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(share)) + 1):
            out.append(np.unique(np.repeat(rows[part], many[part]) << 32 | self.items[runs(self.first[strings[part]], many[part])]))
        return np.unique(np.concatenate(out))


class Benchmark:
    """Item parts as `item_parts` makes them; each Python worker builds their tables once."""

    def __init__(self, parts: pa.Table):
        self.parts = parts

    @cached_property
    def ids(self) -> pa.DictionaryArray:
        return self.parts.column(0).combine_chunks().dictionary_encode()

    @cached_property
    def sets(self) -> list[TestSet]:
        words = words_of(*flat(self.parts.column(1).combine_chunks()))
        names, counts = self.ids.indices.to_numpy().astype(np.int64), np.diff(words.rows)
        out = []
        for length in np.unique(np.minimum(counts, WINDOW)).tolist():
            rows = np.flatnonzero(np.minimum(counts, WINDOW) == length)
            many = counts[rows] - length + 1
            out.append(TestSet(words, length, runs(words.rows[rows] + length - 1, many), np.repeat(names[rows], many)))
        return out


def item_parts(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, words, n): the words of each item in lower case with a space between, in
    parts of at most PART_WORDS that hold every test string between them. Items without
    an id or without words have none."""
    schema = StructType([items.schema[item]]).add("words", "string").add("n", "long")
    target = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, at in blocks(batches, text):
            found = words_of(raw, at)
            rows, parts, sizes = [], [], []
            for row, (start, end) in enumerate(zip(found.rows, found.rows[1:])):
                for first in range(start, max(start + 1, end - WINDOW + 1) if end > start else start, PART_WORDS - WINDOW + 1):
                    last = min(first + PART_WORDS, end)
                    rows.append(row)
                    parts.append(b" ".join(found.letters[a:b].tobytes() for a, b in zip(found.at[first:last], found.at[first + 1 : last + 1])))
                    sizes.append(last - first)
            names = batch.column(item).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([names, pa.array(parts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64())], schema=target)

    return items.where(F.col(item).isNotNull()).select(item, text).mapInArrow(cut, schema)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with what its texts share with benchmark items: n_words; `leaks`, the longest
    passages all of whose words belong to test strings that occur there, as (start, end,
    words) in code points, the end exclusive; and `leaked_items`, the distinct ids of the
    items, in no order.

    A null or empty text has no words and no leaks; without items nothing leaks; rows that
    are repeated stay repeated. Columns of `docs` that have the name of a new one are
    replaced, all others stay as they are. Items of equal id are one item; those
    without an id are left out.

    The items are read at call time. Each pass searches every text for the test strings of
    about PASS_WORDS words; a larger benchmark takes several passes, written to the
    checkpoint folder in between. Texts are not shuffled."""
    parts = materialize(item_parts(items, item, item_text))
    total = parts.agg(F.sum("n")).first()[0] or 0
    passes = max(1, -(-total // PASS_WORDS))
    for number in range(passes):
        chosen = parts.where(F.pmod(F.xxhash64("words", item), F.lit(passes)) == number).select(item, "words")
        docs = _search(docs, chosen.toArrow(), text, parts.schema[0], first=number == 0)
        if number < passes - 1:
            docs = materialize(docs)
    return docs


def _search(docs: DataFrame, parts: pa.Table, text: str, item, first: bool) -> DataFrame:
    """One pass; unless it is the first, its results are added to those in `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast(Benchmark(parts))
    new = StructType.fromDDL(f"n_words long, leaks array<struct<start:long,end:long,words:long>>, leaked_items array<{item.dataType.simpleString()}>")
    kept = [f for f in docs.schema if f.name.lower() not in new.fieldNames()]
    schema = StructType([*kept, *new])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for batch, raw, at in blocks(batches, text):
            words = words_of(raw, at)
            hit = np.zeros(len(words.hashes) + 1, np.int32)
            if not first:
                _mark_earlier(hit, batch.column("leaks"), words, raw, at)
            pairs = [np.zeros(0, np.int64)]
            for tests in benchmark.sets:
                ends, strings = tests.search(words)
                np.add.at(hit, ends - tests.length + 1, 1)
                np.add.at(hit, ends + 1, -1)
                pairs.append(tests.items_of(np.searchsorted(words.rows, ends, "right") - 1, strings))
            pairs = np.unique(np.concatenate(pairs))
            leaked = _lists(pairs >> 32, benchmark.ids.dictionary.take(pa.array(pairs & 0xFFFFFFFF)), batch.num_rows)
            if not first:
                both = zip(batch.column("leaked_items").to_pylist(), leaked.to_pylist())
                leaked = pa.array([sorted({*a, *b}) for a, b in both], leaked.type)
            made = [pa.array(np.diff(words.rows)), _passages(np.cumsum(hit[:-1]) > 0, words, raw, at), leaked]
            columns = [batch.column(f.name) for f in kept] + [c.cast(target.field(len(kept) + i).type) for i, c in enumerate(made)]
            yield pa.RecordBatch.from_arrays(columns, schema=target)

    return docs.mapInArrow(run, schema)


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """A list for each of n rows, of the values that belong to it; `rows` ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def _characters(raw: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])


def _passages(hit: np.ndarray, words: Words, raw: np.ndarray, at: np.ndarray) -> pa.ListArray:
    """Runs of hit words in each text, in code points."""
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    begins = words.rows[:-1][words.rows[:-1] < len(hit)]
    opens[begins] = hit[begins]
    closes = np.append((opens | ~hit)[1:], True)[: len(hit)] & hit
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    row = np.searchsorted(words.rows, start, "right") - 1
    count = _characters(raw) if len(start) else np.zeros(len(raw) + 1, np.int64)
    base = count[at[row]]
    stop = words.places[end] + words.at[end + 1] - words.at[end]
    fields = [count[words.places[start]] - base, count[stop] - base, end - start + 1]
    return _lists(row, pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "end", "words"]), len(at) - 1)


def _mark_earlier(hit: np.ndarray, leaks: pa.ListArray, words: Words, raw: np.ndarray, at: np.ndarray) -> None:
    """Count the words of passages that an earlier pass found."""
    passages = leaks.flatten()
    if not len(passages):
        return
    row = np.repeat(np.arange(len(leaks)), leaks.value_lengths().to_numpy())
    count = _characters(raw)
    first = np.searchsorted(count[words.places], count[at[row]] + passages.field("start").to_numpy())
    np.add.at(hit, first, 1)
    np.add.at(hit, first + passages.field("words").to_numpy(), -1)
