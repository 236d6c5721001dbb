"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Two words within one inserted, deleted or replaced letter agree on everything outside the
half of the shorter word that holds the difference. So each word joins, for its own length
and the one below, a group for each half: the words with the same letters outside it.
Groups that are large are cut into halves of that half, down to a single letter.

Inside a block of groups, an index has for each (position, letter) the set of words with
that letter there, one bit a word. All words of the block are followed at once, letter by
letter, through the sets of words that agree so far, that differ by one replaced letter,
and, against the position before, that lack one letter. Each step is an AND or OR of whole
machine words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.blocks import blocks
from clientele.session import materialize

#: Letters of a word: those of ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Shorter words have too many neighbours by chance.
LEAST_LENGTH = 7
#: Words seen once are mostly noise and no form of anything.
LEAST_COUNT = 2
#: A form is this many times as frequent as its variants.
DOMINANCE = 10
#: Letters of all words in a group from which on the group is cut up.
GROUP_LETTERS = 1 << 16
#: Words of a block with one index; a larger group is a block of its own.
BLOCK_WORDS = 1024
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), Counter()
        for batch, _, _ in blocks(batches, text):
            said = "\n".join(t or "" for t in batch.column(text).to_pylist())
            held.update(found.findall(said.encode().lower().decode()))  # bytes change A-Z only
            if len(held) > HELD_WORDS:
                yield rows(held)
                held = Counter()
        yield rows(held)

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _cut(rows: DataFrame) -> DataFrame:
    """Both halves of each row's range of letters (low, high) as rows, with the group of
    words that agree outside it. `short` is the length of the shorter word of a pair."""
    middle = F.expr("(low + high) DIV 2")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    rows = rows.select("word", "n", "short", F.explode(halves).alias("half")).select("word", "n", "short", "half.*").where("low < high")
    before, after = F.substring("word", F.lit(1), F.col("low")), F.right("word", F.col("short") - F.col("high"))
    return rows.withColumn("group", F.xxhash64("short", "low", "high", before, after))


def _groups(words: DataFrame) -> DataFrame:
    """Rows (word, n, short, low, high, group) such that each pair of words that differ by
    one letter is in exactly one group whose range holds their first difference."""
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"), F.lit(0).alias("low"))
    rows, done = _cut(rows.withColumn("high", F.col("short"))), []
    while True:
        large = rows.where("high - low > 1").groupBy("group").agg(F.sum("short").alias("letters")).where(F.col("letters") > GROUP_LETTERS)
        large = materialize(large.select("group"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows])
        done.append(rows.join(large, "group", "left_anti"))
        rows = materialize(_cut(rows.join(large, "group", "left_semi")))


def neighbours(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of different rows of `letters` (code points, padded with zeros)
    that are equal but for one replaced letter, or for one letter that only i has."""
    n, width = letters.shape
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes, lengths = codes.reshape(n, width), (letters != 0).sum(axis=1)
    padded = np.zeros((-(-n // 64) * 64, width), codes.dtype)
    padded[:n] = codes
    index = _bits(padded.T[:, None, :] == np.arange(len(alphabet))[None, :, None])
    of_length = _bits(np.append(lengths, np.full(len(padded) - n, -1)) == np.arange(width + 1)[:, None])
    step = max(1, (1 << 20) // index.shape[2])
    found = [_follow(index, of_length, codes[i : i + step], lengths[i : i + step]) + [[i], [0]] for i in range(0, n, step)]
    return tuple(np.concatenate(found, axis=1))


def _bits(member: np.ndarray) -> np.ndarray:
    return np.packbits(member, axis=-1, bitorder="little").view(np.uint64)


def _follow(index: np.ndarray, of_length: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Follow some words through the index; pairs of their number and that of a near word."""
    same = np.full((len(codes), index.shape[2]), ~np.uint64(0))
    replaced, lacking = np.zeros_like(same), np.zeros_like(same)
    for place in range(codes.shape[1]):
        here = index[place][codes[:, place]]
        lacking = same | (lacking & index[place - 1][codes[:, place]]) if place else same.copy()
        replaced = (replaced & here) | (same & ~here)
        same = same & here
    near = (replaced & of_length[lengths]) | (lacking & of_length[lengths - 1])
    word, part = np.nonzero(near)
    bits = np.unpackbits(near[word, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, bit = np.nonzero(bits)
    return np.stack([word[which], part[which] * 64 + bit])


def _near_words(rows: DataFrame) -> DataFrame:
    """For each word and group in which it has near words: how many, and the most
    frequent, the smallest first among equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_WORDS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            group = table.column("group").to_numpy()
            ends = np.flatnonzero(np.diff(group)) + 1  # the last group may go on in the next batch
            start = 0
            while start + BLOCK_WORDS < len(group) and len(ends) and ends[-1] > start:
                end = ends[max(np.searchsorted(ends, start + BLOCK_WORDS, "right") - 1, np.searchsorted(ends, start, "right"))]
                yield _block(table.slice(start, end - start))
                start = int(end)
            held = table.slice(start).to_batches()
        if held:
            yield _block(pa.Table.from_batches(held).combine_chunks())

    rows = rows.repartition("group").sortWithinPartitions("short", "group", "word")
    return rows.mapInArrow(run, "word string, n_near long, form_n long, form string")


def _block(table: pa.Table) -> pa.RecordBatch:
    group = table.column("group").to_numpy()
    changes = np.flatnonzero(np.diff(group)) + 1
    sizes = np.diff(np.concatenate([[0], changes, [len(group)]]))
    table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
    n, short, low, high, group = (table.column(c).to_numpy() for c in ("n", "short", "low", "high", "group"))
    words = table.column("word").combine_chunks()
    if not len(words):
        none = pa.array([], pa.int64())
        return pa.RecordBatch.from_arrays([words, none, none, words], names=["word", "n_near", "form_n", "form"])
    text = np.array(words.to_pylist())
    letters = text.view(np.uint32).reshape(len(text), -1)
    a, b = neighbours(letters)
    inside = group[a] == group[b]
    a, b = a[inside], b[inside]
    lengths = (letters != 0).sum(axis=1)
    differ = letters[a] != letters[b]
    first = np.minimum(differ.argmax(axis=1), short[a] - 1)
    once = (lengths[b] == short[a]) & (low[a] <= first) & (first < high[a])
    a, b = a[once], b[once]
    lacks = lengths[a] > lengths[b]
    a, b = np.concatenate([a, b[lacks]]), np.concatenate([b, a[lacks]])
    order = np.lexsort((b, -n[b], a))  # a group's words are in order
    a, b = a[order], b[order]
    word, start, near = np.unique(a, return_index=True, return_counts=True)
    best = b[start]
    columns = [words.take(pa.array(word)), pa.array(near), pa.array(n[best]), words.take(pa.array(best))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form_n", "form"])


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts with their spelling variants, a row for each word: n, how
    often it occurs; n_near, how many words are one inserted, deleted or replaced letter
    away; form, the most frequent of them (the smallest in code-point order among equals)
    if it is DOMINANCE times as frequent, else null; form_n, its n; and root, the last of
    the forms that follow from it, or the word itself.

    Words have LEAST_LENGTH letters and LEAST_COUNT occurrences at least. Null and empty
    texts have no words, a repeated row counts again, and other columns are ignored. Runs
    at call time. Frequent words are counted before the shuffle, and no group of words
    that are compared grows with the vocabulary."""
    words = materialize(word_counts(docs, text))
    near = _near_words(_groups(words)).select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("form_n")).alias("n"), "form").alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(near.schema["best"].dataType).alias("best"))
    found = alone.unionByName(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    strong = -F.col("best.n") >= DOMINANCE * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(strong, F.col("best.form")).alias("form"), F.when(strong, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """(word, root) for words with a form. Each step doubles the forms that are followed;
    as every form is DOMINANCE times as frequent as the one before, few steps do."""
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(roots.join(further, "root", "left"))
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        if steps.where("next IS NOT NULL").isEmpty():
            return roots
