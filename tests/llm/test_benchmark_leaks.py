"""Benchmark passages are found where a plain search over words finds them. All texts are
made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from clientele.llm import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
SEVERAL = benchmark_leaks.WINDOW


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def plain_search(docs, items):
    """(words, places of hit words, items) of every document."""
    strings = {}
    for item, text in items:
        said = words(text)
        if item is not None and said:
            for start in range(max(1, len(said) - SEVERAL + 1)):
                strings.setdefault(tuple(said[start : start + SEVERAL]), set()).add(item)
    out = []
    for text in docs:
        said, hit, leaked = words(text), set(), set()
        for length in {len(s) for s in strings}:
            for start in range(len(said) - length + 1):
                found = strings.get(tuple(said[start : start + length]))
                if found:
                    hit.update(range(start, start + length))
                    leaked |= found
        out.append((len(said), sorted(hit), sorted(leaked)))
    return out


def texts():
    """Texts of few different words, so that test strings share many of theirs."""
    draw = random.Random(5)
    some = lambda n: "".join(draw.choice(["a", "B", "cé", "Ü", "中", "d9", "the"]) + draw.choice([" ", " ", ", ", "\n", "[-] "]) for _ in range(n))
    passages = [some(n) for n in (10, 11, 14, 40, 9, 3)]
    items = [(i, some(draw.randrange(8, 30))) for i in range(30)]
    items += [(100 + i, p) for i, p in enumerate(passages)] + [(200, "x " + passages[2]), (201, passages[2]), (7, passages[3])]
    items += [(300, None), (301, ""), (302, " .,- "), (None, "never looked for"), (303, some(9000)), (304, "only")]
    docs = [some(draw.randrange(200)) for _ in range(60)]
    docs += [some(20) + p + some(20) for p in passages] + [passages[0], passages[0], "x" + passages[0], passages[1].rstrip() + "x"]
    docs += [None, "", "...", "ONLY", "lonely only-child", items[-2][1][5000:20000], " ".join(passages) * 40, passages[0][:9], passages[0][9:]]
    return docs, items


def found(spark, docs, items):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(docs)], "id long, text string, n_words string")
    frame = benchmark_leaks.find_leaks(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert frame.columns == ["id", "text", "n_words", "leaks", "leaked_items"]
    return [r for r in sorted(frame.collect(), key=lambda r: r.id)]


@pytest.mark.parametrize("pass_words", [benchmark_leaks.PASS_WORDS, 3000])
def test_finds_what_a_plain_search_finds(spark, monkeypatch, pass_words):
    monkeypatch.setattr(benchmark_leaks, "PASS_WORDS", pass_words)  # the smaller one takes several passes
    docs, items = texts()
    for text, row, (n, hit, leaked) in zip(docs, found(spark, docs, items), plain_search(docs, items), strict=True):
        assert (row.n_words, sorted(row.leaked_items)) == (n, leaked)
        at = [m.start() for m in WORD.finditer((text or "").translate(CAPITALS))]
        assert [i for i, a in enumerate(at) if any(x.start <= a < x.end for x in row.leaks)] == hit
        assert sum(x.words for x in row.leaks) == len(hit)
        assert all(len(words(text[x.start : x.end])) == x.words for x in row.leaks)


def test_no_items_and_no_documents(spark):
    assert [(r.n_words, r.leaks, r.leaked_items) for r in found(spark, ["a b", None], [])] == [(2, [], []), (0, [], [])]
    assert found(spark, [], [(1, "a b c")]) == []
