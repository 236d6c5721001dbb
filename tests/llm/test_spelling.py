"""Spelling variants equal those found by comparing all words. All words are made up for
the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clientele.llm import spelling


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain_variants(counts):
    """{word: (n, n_near, form, form_n, root)} by comparing all words."""
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= spelling.DOMINANCE * n else None
        forms[word] = form
        rows[word] = (n, len(others), form, counts.get(form))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (root,)
    return rows


def test_pairs_equal_comparison():
    draw = random.Random(4)
    words = sorted({"".join(draw.choice("abç") for _ in range(draw.randrange(1, 7))) for _ in range(700)})
    found = spelling.neighbours(np.array(words).view(np.uint32).reshape(len(words), -1))
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b) and len(a) >= len(b)}
    assert set(zip(*(x.tolist() for x in found))) == want and len(found[0]) == len(want)


@pytest.mark.parametrize("group_letters", [spelling.GROUP_LETTERS, 60])
def test_equals_comparison_of_all_words(spark, monkeypatch, group_letters):
    monkeypatch.setattr(spelling, "GROUP_LETTERS", group_letters)  # the smaller one cuts most groups up
    draw = random.Random(2)
    counts = Counter()
    for _ in range(25):
        word = "".join(draw.choice("abeéñ") for _ in range(draw.randrange(6, 12)))
        counts[word] += 400
        for n in (45, 30, 4, 4, 3, 2, 1):  # misspelt, and misspelt again
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "bé"]) + word[at + draw.randrange(2) :]
            counts[word] += n
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "aaaaaaaaaa": 5000, "x" * 3000: 2, "x" * 3001: 30}
    texts = [w.title() + ", " + " ".join([w] * (n // 2)) + "\n" + "-".join([w] * (n - n // 2 - 1)) for w, n in counts.items()]
    texts += [None, "", "only Short 'words' 1234567890", "seen÷nowhere×else"]
    docs = spark.createDataFrame([(t, i, "kept") for i, t in enumerate(texts)], "text string, n long, word string")
    rows = spelling.spelling_variants(docs).collect()
    lower = Counter()
    for word, n in counts.items():
        lower[word.title().encode().lower().decode()] += 1  # É stays a capital
        lower[word] += n - 1
    want = plain_variants({w: n for w, n in lower.items() if n >= 2 and len(w) >= 7})
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == want and len(rows) == len(want)


def test_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
