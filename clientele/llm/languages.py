"""Language identification for texts that may mix languages.

The script of a word (told by its UTF-8 lead bytes) narrows the languages it can be
in. Letter trigrams, counted in labelled texts, score each word in each of them. A
Viterbi pass over the words, with a penalty for every change of language, labels
spans; the language of most letters is the text's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from clientele.llm.blocks import add_columns, blocks, lowered

UNKNOWN = "und"
#: Log-likelihood that a change of language inside a text costs.
SWITCH = 12.0
#: What a word costs in a language that isn't written in its script.
FOREIGN = -25.0
#: Labelled texts a language is learned from, at most.
SAMPLE = 1500
#: Words whose letters are scored together.
WORDS_AT_ONCE = 1 << 15

_BITS = 16
_SCRIPTS = np.zeros(256, np.uint16)
for _bit, _leads in enumerate((
    [*range(65, 91), *range(97, 123), *range(0xC3, 0xCC)],  # Latin
    [0xCE, 0xCF], [*range(0xD0, 0xD5)], [0xD5, 0xD6], [0xD7],  # Greek, Cyrillic, Armenian, Hebrew
    [*range(0xD8, 0xDC)], [0xE0], [0xE1], [0xE3],  # Arabic, Indic and Thai, Georgian and others, kana
    [*range(0xE4, 0xEA)], [*range(0xEA, 0xEE)],  # Han, Hangul
)):
    _SCRIPTS[_leads] |= 1 << _bit
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(0x80, 256)]] = True


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log-likelihood by trigram and language
    scripts: np.ndarray  # bits of the scripts that each language uses
    common: int  # the language of most labelled texts


def _trigrams(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters in the flat text, the trigram code around each byte, and lower-case
    bytes. Everything but letters counts as one blank."""
    low = lowered(raw)
    letter = _LETTER[low]
    for lead, size in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):  # signs, punctuation and emoji of more than one byte
        found = np.flatnonzero(raw == lead)
        for i in range(size if len(found) else 0):
            letter[np.minimum(found + i, len(raw) - 1)] = False
    code = np.where(letter, low, 32).astype(np.uint32)
    before, after = np.append(np.uint32(32), code[:-1]), np.append(code[1:], np.uint32(32))
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
    before[edge], after[edge - 1] = 32, 32
    code = (before * np.uint32(0x9E3779B1) + code * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return letter, (code >> np.uint32(32 - _BITS)).astype(np.int64), low


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> Model:
    """Learn from the labelled texts; rows without text or label are ignored. Of each
    language the `sample` texts with the smallest hash of `key` are counted, so the
    work doesn't grow with the corpus."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    chosen = rows.select(key, lang).distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample).select(key, lang)
    texts = rows.select(key, lang, text).join(F.broadcast(chosen), [key, lang]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch, raw, at in blocks(batches, "text"):
            letter, code, _ = _trigrams(raw, at)
            names = batch.column("lang").to_pylist()
            for name in set(names):
                own = np.repeat(np.array([n == name for n in names]), np.diff(at))
                n = found.setdefault(name, np.zeros((1 << _BITS) + 17, np.int64))
                n[: 1 << _BITS] += np.bincount(code[letter & own], minlength=1 << _BITS)
                script = _SCRIPTS[raw[letter & own]]
                n[1 << _BITS : -1] += [int(np.count_nonzero(script & (1 << b))) for b in range(16)]
                n[-1] += names.count(name)
        for name, n in found.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at])], names=["lang", "code", "n"])

    counts = texts.repartition(8).mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(names), (1 << _BITS) + 17))
    if names:
        place = {n: i for i, n in enumerate(names)}
        table[[place[n] for n in counts["lang"].to_pylist()], counts["code"].to_numpy()] = counts["n"].to_numpy()
    grams, scripts = table[:, : 1 << _BITS] + 0.5, table[:, 1 << _BITS : -1]
    bits = [sum(1 << b for b in range(16) if s[b] > 0.01 * s.sum()) for s in scripts]
    scores = np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32)
    return Model(names, np.ascontiguousarray(scores), np.array(bits, np.uint16), int(table[:, -1].argmax()) if names else 0)


def _word_scores(scores: np.ndarray, code: np.ndarray, letter: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of each word's trigram scores by language, some words at a time, as the
    scores of all letters take many times the memory of the text."""
    out, ends = np.empty((len(start), scores.shape[1]), scores.dtype), np.append(start[1:], len(code))
    for i in range(0, len(start), WORDS_AT_ONCE):
        own = start[i : i + WORDS_AT_ONCE]
        part = slice(own[0], ends[min(i + WORDS_AT_ONCE, len(start)) - 1])
        values = scores[code[part]]
        values[~letter[part]] = 0
        out[i : i + WORDS_AT_ONCE] = np.add.reduceat(values, own - own[0], axis=0)
    return out


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word (rows of `scores`), a change costing `switch`."""
    best, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(best)
        lead, floor = best.index(top), top - switch
        back.append([i if b >= floor else lead for i, b in enumerate(best)])
        best = [max(b, floor) + s for b, s in zip(best, row)]
    path = [best.index(max(best))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def _constant(scores: np.ndarray, row: np.ndarray, top: np.ndarray, switch: float) -> np.ndarray:
    """Which texts Viterbi leaves in their best language throughout: those where no run
    of words gains more than `switch` in others, each word in the best of them."""
    if scores.shape[1] < 2:
        return np.ones(len(top), bool)
    own = np.arange(len(row)), top[row]
    others = scores.copy()
    others[own] = -np.inf
    gain = others.max(1) - scores[own]
    total = np.cumsum(gain, dtype=np.float64)
    step = 2 * (np.abs(total).max(initial=0) + 1)  # keeps texts apart in the running minimum
    before = total - gain - step * row
    rise = (total - step * row) - np.minimum.accumulate(before)
    out = np.ones(len(top), bool)
    out[np.unique(row[rise > switch])] = False
    return out


def label_languages(docs: DataFrame, model: Model, text: str = "text", switch: float = SWITCH) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `spans`, arrays of (start, end, lang) in
    bytes of the UTF-8 text.

    The score, from 0 to 1, is the share of letters in the language, times how much
    likelier it makes the text than the next language does. A text that is null, empty
    or without a letter gets `und`, 0 and no spans; so does every text when nothing was
    learned. A text only in scripts of no learned language gets the most common
    language with score 0. Input columns with these names are replaced."""
    fields = StructType().add("lang_pred", StringType()).add("score", DoubleType())
    fields.add("spans", ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("lang", StringType())))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def worker():
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)

        def label(raw: np.ndarray, at: np.ndarray):
            n, k = len(at) - 1, len(m.languages)
            pred, score = np.full(n, k), np.zeros(n)
            spans: list[list[tuple]] = [[] for _ in range(n)]
            if not len(raw) or not k:
                return names[pred], score, pa.array(spans, _SPANS)
            letter, code, _ = _trigrams(raw, at)
            first = letter.copy()
            first[1:] &= ~letter[:-1]
            rows = at[:-1][at[:-1] < len(raw)]
            first[rows] |= letter[rows]
            start = np.flatnonzero(first)
            if len(start):
                words = _word_scores(m.scores, code, letter, start)
                script = np.bitwise_or.reduceat(np.where(letter, _SCRIPTS[raw], 0).astype(np.uint16), start)
                fits = (script[:, None] & ~m.scripts[None, :]) == 0
                known = fits.any(1)
                words = np.where(fits | ~known[:, None], words, FOREIGN + words.min(1, keepdims=True))
                words[~known] = 0
                size = np.add.reduceat(letter, start, dtype=np.int64)
                row = np.searchsorted(at, start, "right") - 1
                held, where = np.unique(row, return_inverse=True)
                edge = np.searchsorted(where, np.arange(len(held)))
                total = np.add.reduceat(words, edge, axis=0)
                letters = np.add.reduceat(size, edge)
                top = total.argmax(1)
                same = _constant(words, where, top, switch)
                share = np.ones(len(held))
                ends = np.append(edge[1:], len(start))
                for i in np.flatnonzero(~same):
                    w = slice(edge[i], ends[i])
                    path = viterbi(words[w], switch)
                    by = np.bincount(path, size[w], k)
                    top[i], share[i] = by.argmax(), by.max() / by.sum()
                    cut = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
                    stop = np.append(start[w][cut[1:]], at[held[i] + 1])
                    spans[held[i]] = [(int(a - at[held[i]]), int(b - at[held[i]]), m.languages[path[c]]) for a, b, c in zip(start[w][cut], stop, cut)]
                for i in np.flatnonzero(same):
                    r = held[i]
                    spans[r] = [(int(start[edge[i]] - at[r]), int(at[r + 1] - at[r]), m.languages[top[i]])]
                rest = total.copy()
                rest[np.arange(len(held)), top] = -np.inf
                lead = total[np.arange(len(held)), top] - rest.max(1) if k > 1 else np.full(len(held), np.inf)
                seen = np.add.reduceat(np.where(known, size, 0), edge) / letters
                pred[held] = np.where(seen > 0, top, m.common)
                score[held] = seen * share / (1 + np.exp(-np.clip(lead, 0, 50)))
                plain = np.add.reduceat(np.add.reduceat((raw | 32) - 97 < 26, start, dtype=np.int64), edge)
                for r in held[plain == 0]:  # signs and digits outside ASCII look like letters above
                    if not any(c.isalpha() for c in raw[at[r] : at[r + 1]].tobytes().decode()):
                        pred[r], score[r], spans[r] = k, 0, []
            for r in np.flatnonzero(pred == k):  # letters that the byte ranges above don't tell
                if at[r] < at[r + 1] and any(c.isalpha() for c in raw[at[r] : at[r + 1]].tobytes().decode()):
                    pred[r] = m.common
            return names[pred], score, pa.array(spans, _SPANS)

        return label

    return add_columns(docs, text, fields, worker)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def learnable(key: str = "doc_id") -> F.Column:
    """Rows to learn from: two of three, by a checksum of the key; the others test."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 != 1
