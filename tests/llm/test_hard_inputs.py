"""Broken markup, texts full of hashes, signs without letters, large ids, vectors of several
lengths and columns with clashing names. All texts and credentials are made up."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm import html_text, languages, pivot_search, secrets, token_files, vector_copies

LONG = "long text " * 20
DOCS = "doc_id long, text string, source string, lang string"


@pytest.mark.parametrize("page, text", [
    ("<article><p>one</p><svg/><p>two</p></article>", "one\n\ntwo"),
    ("<article><div class='article-header'><h1>Head</h1></div><p>one</p></article>", "Head\n\none"),
    ("<article><p title=it's>one</p><p>two</p></article>", "one\n\ntwo"),
    ("<article><p title='a > b' id=\"x>\">one</p></article>", "one"),
    ("<article><p class='advert'>buy</p><ul><li class='ad'>buy<li>one</ul><h2 class=promo>buy<p>two</article>", "one\n\ntwo"),
    (f"<h1>Title</h1><div class=ad>x</div><p>{LONG}</p><div class=ad>x</div><h2>Short</h2><div class=ad>x</div><p>{LONG}</p>", f"Title\n\n{LONG.strip()}\n\nShort\n\n{LONG.strip()}"),
    ("<p>1 < 2 and a<b", "1 < 2 and a<b"),
])
def test_common_markup(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page", ["<a" * 500_000, "<a" * 500_000 + ">", '<a x=">"' * 100_000, "<div " + "class=" * 150_000 + ">x", "<li>" * 100_000, "<div>" * 100_000 + "</p>" * 50_000, "<!--" * 200_000])
def test_broken_markup_takes_time_in_proportion(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 15


def plain_spans(text):
    """Base spans by Python's own expressions."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(secrets.PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_base_secrets_equal_a_plain_search(spark):
    draw = random.Random(6)
    parts = ["password", "API_KEY", "apikey", "token", "secret", ": ", "=", " = '", '":"', "AKIA" + "B2" * 8, "0f" * 9, "deadbeef", "é", "\n", "abcdEFGH1234", "x", " ", "日"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(400)]
    rows = secrets.secret_report(spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(texts)], DOCS)).collect()
    found = {r.doc_id: ",".join(s for s in r.spans.split(",") if not s.startswith("owned")) for r in rows}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_a_text_of_very_many_hashes(spark):
    hashes = [f"{i:064x}" for i in range(30_000)]
    text = "é\n" + "\n".join(f"file{i} {h}" for i, h in enumerate(hashes))
    docs = spark.createDataFrame([(1, text, "a", None), (2, "none", "a", None)], DOCS)
    start = time.monotonic()
    assert {r.doc_id: r.n_hex for r in secrets.secret_report(docs).collect()} == {1: len(hashes), 2: 0}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {1: "é\n" + "\n".join(f"file{i} [secret]" for i in range(len(hashes))), 2: "none"}
    assert time.monotonic() - start < 120


def test_a_token_assigned_elsewhere_is_copied(spark):
    token = "Zx9Kq2mVb7Tn4Lw8Rj5Hs1Pd"
    docs = spark.createDataFrame([(1, f"see {token}", "a", "x"), (2, f"password={token}", "b", "y")], DOCS)
    assert {r.doc_id: r.spans for r in secrets.secret_report(docs).collect()} == {1: "", 2: "assign:0:33"}
    renamed = docs.withColumnRenamed("lang", "_base")
    assert sorted(map(tuple, secrets.mask_secrets(renamed).collect())) == [(1, f"see {token}", "a", "x"), (2, "[secret]", "b", "y")]


def test_no_language_without_letters(spark):
    texts = ["×÷", "。", "，！", "١٢٣", "१२३", "12 !", "", None, "é", "the cat × 2"]
    rows = [(i, t, "a", None) for i, t in enumerate(texts)] + [(100 + i, "the cat and the dog", "a", "en") for i in range(5)] + [(200 + i, "der hund und die katze", "a", "de") for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.label_languages(docs, languages.train(docs)).where("doc_id < 100").collect()}
    assert all(found[i] == (languages.UNKNOWN, 0) for i in range(8))
    assert found[8][0] != languages.UNKNOWN and found[9][0] == "en"


def test_token_files_with_very_large_ids(spark, scratch_dir):
    ids = [2**63 - 1, 2**63 - 2, 2**53 + 1, 2**53 + 2, 5, -(2**63)]
    docs = spark.createDataFrame([(i, f"text {i}", "a", None) for i in ids], DOCS).repartition(4)
    token_files.write_token_files(docs, f"{scratch_dir}/t", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids)


def test_vectors_of_each_length_are_compared(spark):
    rows = [(0, [1.0])] + [(i, [1.0, i / 1000, 0.0]) for i in range(1, 6)] + [(i, [float(i), 1.0]) for i in range(10, 14)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies.vector_copies(vectors).collect()}
    assert links == {0: (0, 0)} | {i: (4, 1) for i in range(1, 6)} | {i: (3, 10) for i in range(10, 14)}
    best = pivot_search.top_products(vectors, F.col("vec_id").isin(0, 1, 10), k=1).collect()
    assert {r.query_id: r.vec_id for r in best} == {1: 2, 10: 13}


def test_pipeline_keeps_columns_and_clean_texts(spark, scratch_dir):
    draw = random.Random(1)
    english, german = "the house and this water with some other thing we know".split(), "das haus und nicht wasser durch schöne straße wir kennen".split()
    say = lambda words, n=60: " ".join(draw.choices(words, k=n))
    rows = [(i, say(english if i % 2 else german), "a", "en" if i % 2 else "de") for i in range(40)]
    rows += [(50, rows[3][1], "b", "en"), (51, rows[3][1] + " end", "b", None), (52, "12 34", "b", None), (53, None, "b", None), (54, say(english) + " password=abcdefghijkl", "b", "en")]
    docs = spark.createDataFrame([(*r, "mine", 7, [r[0]]) for r in rows], DOCS + ", score string, _digest int, spans array<long>")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [*range(40), 54] and found[54].text.endswith(" [secret]")
    assert all(found[i].text == rows[i][1] for i in range(40)) and all((r.score, r["_digest"], r.spans) == ("mine", 7, [r.doc_id]) for r in found.values())
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.collect()} == set(found)
