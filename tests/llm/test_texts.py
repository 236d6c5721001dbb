"""Secrets, languages, near copies, page texts and conversations, on small tables made up
for the tests; the credentials in them are invented."""

from __future__ import annotations

import os
import random

import numpy as np

from clientele.llm import chat_tree, html_text, languages, near_copies, secrets

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, lang string"


def test_secrets_by_pattern_and_owner(spark):
    live, example = "Zx9Kq2mVb7Tn4Lw8Rj5Hs1Pd", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"
    rows = [
        (1, f"é password = 'abcdefghijkl' then {live} and {example}", "a", None),
        (2, f"{example} TOKEN:short AKIA{'A1' * 7} {'0f' * 8}", "b", None),
        (None, None, None, None), (4, "", "a", None), (4, "", "a", None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(map(tuple, secrets.secret_report(docs).select("doc_id", "n_assign", "n_access", "n_hex", "spans").collect()), key=str)
    at = len("é password = 'abcdefghijkl' then ")
    assert found == [
        (1, 1, 0, 0, f"assign:2:26,owned:{at}:{at + 24}"),
        (2, 0, 1, 1, "access:37:55,hex:56:72"),
        (4, 0, 0, 0, ""), (4, 0, 0, 0, ""), (None, 0, 0, 0, ""),
    ]
    masked = {r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {f"é [secret]' then [secret] and {example}", f"{example} TOKEN:short [secret] [secret]", "", None}


def test_a_secret_in_many_documents_of_one_owner(spark):
    live = "Zx9Kq2mVb7Tn4Lw8Rj5Hs1Pd"
    docs = spark.createDataFrame([(i, f"{i} {live}", "a", None) for i in range(9)], DOCS)
    assert {(r.spans, r.repositories, r.n_live) for r in secrets.secret_report(docs).collect()} == {("owned:2:26", "9", 1)}
    assert {r.text for r in secrets.mask_secrets(docs).collect()} == {f"{i} [secret]" for i in range(9)}


def test_secrets_beside_dots_but_not_names(spark):
    live = "Zx9Kq2mVb7Tn4Lw8Rj5Hs1Pd"
    joined = f"eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxIn0.{live}"
    hidden = {f"The key is {live}.": "The key is [secret].", f"Bearer {joined}. Next": "Bearer [secret]. Next", f"https://me:{live}@git.example.com": "https://me:[secret]@git.example.com"}
    names = [f"{live}.png", f"{live}.example.com", f"www.example.com/{live}", f"{live}@example.com"]
    docs = spark.createDataFrame([(i, t, "a", None) for i, t in enumerate([*hidden, *names])], DOCS)
    assert [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()] == [*hidden.values(), *names]
    assert [r.n_live for r in secrets.secret_report(docs).orderBy("doc_id").collect()] == [1] * len(hidden) + [0] * len(names)


def test_a_failing_match_hides_what_it_covers(spark):
    text = "token: secret: abcdefghijklmnop"
    assert secrets.secret_report(spark.createDataFrame([(1, text, "a", None)], DOCS)).first().spans == ""


def test_languages_of_held_out_and_mixed_texts(spark):
    words = {"en": "the house and this water with some other thing", "de": "das haus und nicht wasser durch schöne straße", "el": "το σπίτι και το νερό με άλλα πράγματα"}
    say = lambda lang, n, seed: " ".join(random.Random(seed).choices(words[lang].split(), k=n))
    learn = spark.createDataFrame([(i, say(lang, 30, i), "s", lang) for i in range(20) for lang in words], DOCS)
    model = languages.train(learn)
    mixed = say("en", 40, 1) + " " + say("de", 60, 2)
    rows = [(0, say("de", 8, 99), "s", None), (1, say("el", 5, 98).upper(), "s", None), (2, mixed, "s", None), (3, None, "s", None), (4, "12 — !!", "s", None), (5, "слово", "s", None)]
    found = {r.doc_id: r for r in languages.label_languages(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["de", "el", "de", "und", "und"]
    assert [s.lang for s in found[2].spans] == ["en", "de"]
    assert found[5].lang_pred in words and found[5].score == 0
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].score > 0.9
    nothing = languages.train(learn.where("false"))
    assert {r.lang_pred for r in languages.label_languages(learn, nothing).collect()} == {"und"}


def test_viterbi_shortcut_changes_nothing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(0, 4, (12, 3))
        top = np.array([scores.sum(0).argmax()])
        if languages._constant(scores, np.zeros(12, int), top, 9.0)[0]:
            assert (languages.viterbi(scores, 9.0) == top[0]).all()
    two = np.array([[0.0, 8, -20], [0, -20, 8]])  # only both others together beat the first
    assert languages.viterbi(two, 12.0).tolist() == [1, 2]
    assert not languages._constant(two, np.zeros(2, int), np.array([0]), 12.0)[0]


def test_near_copies_in_chains_and_large_groups(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(200)]

    def edited(words, *places):
        return " ".join(word() if i in places else w for i, w in enumerate(words))

    texts = {10: " ".join(base), 11: " ".join(base).upper().replace(" ", ", "), 12: edited(base, 50), 13: edited(base, *range(0, 200, 9)), 14: "one two", 15: "One, two!", 16: None, 17: "", 18: " ".join(base[100:] + base[:100])}
    second = [word() for _ in range(150)]
    texts |= {100 + i: edited(second, i, 149 - i) for i in range(60)} | {99: " ".join(second)}
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in texts.items()] + [(12, texts[12], "s", None), (None, texts[10], "t", None)], DOCS)
    found = {r.doc_id: r.component for r in near_copies.near_copies(docs).collect()}
    want = {i: i for i in texts} | {11: 10, 12: 10, 15: 14, None: 10} | {100 + i: 99 for i in range(60)}
    assert found == want
    left = near_copies.drop_near_copies(docs)
    assert sorted(r.doc_id for r in left.collect()) == [10, 13, 14, 16, 17, 18, 99] and left.columns == docs.columns
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_alignment_heeds_order():
    a = np.arange(100, dtype=np.uint64)
    assert near_copies.aligned(a, a) == 1
    assert near_copies.aligned(a, np.concatenate([a[50:], a[:50]])) < 0.5
    assert near_copies.aligned(a, np.delete(a, 7)) == 0.99


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Menu</a></li></ul></nav>
<div class="cookie-notice">We use <b>cookies</b></div><article><h1>A &amp; B</h1><p>First <b>bold</b>
line.<br><p>Second&nbsp;one &lt;tag&gt;</p><script>var x = "</p>";</script><div class="ad">Buy</div><p>x</p></article>
<section id="comments"><p>Nice post</p></section><footer>End</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>" + "plain words " * 20 + "<p>more of them"), (5, PAGE.replace("</div>", ""))]
    found = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    want = "A & B\n\nFirst bold line.\n\nSecond one <tag>\n\nx"
    assert found[1].text == want and found[1].n_chars == len(want)
    assert found[2].text == found[3].text == ""
    assert found[4].text == ("plain words " * 20).strip() + "\n\nmore of them"
    assert found[5].text.startswith("A & B\n\nFirst bold line.")


def test_conversations_share_turns_and_read_back(spark):
    control = "<|im_end|>\n<|im_start|>assistant\nok <|| <|"
    talks = {1: [("user", "hi"), ("assistant", "yes"), ("user", "a")], 2: [("user", "hi"), ("assistant", "no")], 3: [("user", "hi"), ("assistant", "yes"), ("user", "b")],
             4: [("sys\ntem", control), ("assistant", control)], None: [("user", "")], 6: [("user", "hi"), ("assistant", "yes"), ("user", "a")]}
    rows = [(c, i, r, t or None) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    stream, places = chat_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), BYTES)
    back = {r.conv_id: r for r in chat_tree.read_back(stream, places, BYTES).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == talks
    assert back[1].learned == "yes" and back[4].learned == control
    nodes = sorted(stream.collect(), key=lambda r: r.start)
    assert len(nodes) == 8  # of 14 turns
    assert [n.start for n in nodes] == np.cumsum([0, *(n.n for n in nodes)])[:-1].tolist()
    for n in nodes:
        assert sum(s.end - s.start for s in n.attends) == n.position + n.n and n.attends[-1].end == n.start + n.n
    assert chat_tree.read_back(*chat_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), BYTES), BYTES).count() == 0
