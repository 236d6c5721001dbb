"""Byte-pair encoding of whole text columns with a tokenizer of the tokenizers
library, remembering the ids of pieces that recur.

A text falls into pieces that the tokenizer is bound to encode on their own: words
with their leading blank, punctuation after a letter, single line ends. Each distinct
piece goes through the library once; all further ones are found by a 128-bit hash.
The ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from clientele.llm.blocks import multipliers, range_hashes, runs

#: Longest piece, in bytes, whose ids are remembered.
LONGEST = 48
#: Pieces remembered by one Python worker before it starts afresh; they take some 100 MB.
MOST_PIECES = 1_000_000

_OPEN, _LETTER, _DIGIT, _MARK, _QUOTE, _BLANK = range(6)  # _OPEN: part of a longer character, never cut beside it
_CLASS = np.full(256, _OPEN, np.uint8)
_CLASS[:128] = _MARK
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[39] = _QUOTE
_CLASS[[*range(9, 14), 32]] = _BLANK
#: Class pairs (before, after) between which every piece ends.
_CUT = np.zeros((6, 6), bool)
_CUT[_LETTER, [_DIGIT, _MARK, _QUOTE, _BLANK]] = True
_CUT[_DIGIT, [_LETTER, _MARK, _QUOTE, _BLANK]] = True
_CUT[_MARK, [_LETTER, _DIGIT, _BLANK]] = True
_CUT[_QUOTE, _BLANK] = True
#: Blank characters of more than one byte, in UTF-8.
_WIDE_BLANK = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def piece_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces start in the flat text; the row starts `at` are among them."""
    kind = _CLASS[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = _CUT.ravel()[kind[:-1] * np.uint8(6) + kind[1:]] if len(raw) else False
    # Text in other alphabets: a blank after it starts a piece, unless it ends in a wide blank.
    after = np.flatnonzero((kind[:-1] == _OPEN) & (kind[1:] == _BLANK)) + 1
    if len(after):
        data = raw.tobytes()
        wide = np.array([m.end() for m in _WIDE_BLANK.finditer(data)], np.int64)
        cut[after[~np.isin(after, wide)] if len(wide) else after] = True
    # A single line end or tab between other characters is a piece of its own.
    line = np.flatnonzero((kind[1:-1] == _BLANK) & (raw[1:-1] != 32)) + 1
    line = line[(kind[line + 1] != _BLANK) & (kind[line + 1] != _OPEN) & cut[line]]
    cut[line + 1] = True
    cut[at] = True
    return np.flatnonzero(cut[:-1])


class _Table:
    """Hash table from pairs of 64-bit keys to small numbers, in numpy arrays."""

    def __init__(self, bits: int = 16):
        self.bits, self.n = bits, 0
        self.keys = np.zeros((2, 1 << bits), np.uint64)
        self.values = np.full(1 << bits, -1, np.int32)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The value of each pair, or -1."""
        out, left, mask = np.full(len(a), -1, np.int32), np.arange(len(a)), np.uint64((1 << self.bits) - 1)
        slot = (a & mask).astype(np.int64)
        while len(left):
            value = self.values[slot]
            hit = (self.keys[0][slot] == a[left]) & (self.keys[1][slot] == b[left])
            out[left[hit]] = value[hit]
            on = ~hit & (value >= 0)
            left, slot = left[on], (slot[on] + 1) & int(mask)
        return out

    def add(self, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> None:
        """Add distinct pairs that the table doesn't have."""
        if 2 * (self.n + len(a)) > 1 << self.bits:
            old = self.values >= 0
            keys, kept = self.keys[:, old], self.values[old]
            self.__init__(int(np.ceil(np.log2(2 * (self.n + len(a))))))
            self.add(keys[0], keys[1], kept)
        self.n += len(a)
        left, mask = np.arange(len(a)), (1 << self.bits) - 1
        slot = (a & np.uint64(mask)).astype(np.int64)
        while len(left):
            free = self.values[slot] < 0
            self.values[slot[free]] = values[left[free]]  # of several for one slot the last stays
            won = free & (self.values[slot] == values[left])
            self.keys[0][slot[won]], self.keys[1][slot[won]] = a[left[won]], b[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & mask


class PieceEncoder:
    """Encodes flat text; `path` is the tokenizer's JSON file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {token.content.encode(): i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.factors = multipliers(LONGEST, 1), multipliers(LONGEST, 2)
        self.forget()

    def forget(self) -> None:
        self.table, self.pool, self.used = _Table(), np.zeros(1 << 16, np.uint32), 0
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _library(self, pieces: list[str]) -> list[list[int]]:
        out = []
        for i in range(0, len(pieces), 4096):
            out += [e.ids for e in self.tokenizer.encode_batch_fast(pieces[i : i + 4096], add_special_tokens=False)]
        return out

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode new pieces; returns their numbers."""
        ids = self._library([p.decode() for p in pieces])
        length = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(max(len(flat), self.used), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        first = len(self.start)
        self.start = np.concatenate([self.start, self.used + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.used += len(flat)
        return np.arange(first, first + len(pieces), dtype=np.int32)

    def encode(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after the other, and each row's start in them."""
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        if len(self.start) > MOST_PIECES:
            self.forget()
        starts = piece_starts(raw, at[:-1][at[:-1] < len(raw)])
        data = raw.tobytes()
        if any(s in data for s in self.special):  # such rows stay whole
            held = [r for r in range(len(at) - 1) if any(s in data[at[r] : at[r + 1]] for s in self.special)]
            inside = np.zeros(len(raw), bool)
            for r in held:
                inside[at[r] + 1 : at[r + 1]] = True
            starts = starts[~inside[starts]]
        ends = np.append(starts[1:], len(raw))
        a, b = range_hashes(raw, starts, *self.factors)
        short = ends - starts <= LONGEST
        number = self.table.find(a, b)
        number[~short] = -1
        new = np.flatnonzero((number < 0) & short)
        if len(new):
            _, first, back = np.unique(a[new] ^ (b[new] >> np.uint64(1)), return_index=True, return_inverse=True)
            known = self._learn([data[starts[i] : ends[i]] for i in new[first]])
            self.table.add(a[new[first]], b[new[first]], known)
            number[new] = known[back]
        long = np.flatnonzero(~short)
        once = len(self.start), self.used  # long pieces are forgotten after this call
        if len(long):
            number[long] = self._learn([data[starts[i] : ends[i]] for i in long])
        length = self.length[number].astype(np.int64)
        ids = self.pool[runs(self.start[number], length)]
        total = np.concatenate([[0], np.cumsum(length)])
        out = total[np.searchsorted(starts, at)]
        if len(long):
            self.start, self.length, self.used = self.start[: once[0]], self.length[: once[0]], once[1]
        return ids, out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each tokenizer and Python worker; Spark's tasks are the only
    parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)
