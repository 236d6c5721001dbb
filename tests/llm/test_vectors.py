"""Vector near copies and exact search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clientele.llm import pivot_search, vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int"
#: Link with nothing: null, zero, of another length, or with a component that isn't a number.
ODD = [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [float("inf")] + [0.0] * 7), (905, []), (906, [1.0])]


def vectors(n=400):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(n, 8))
    base[100:160] = base[3] + rng.normal(scale=0.15, size=(60, 8))  # a large group
    base[200:210] = base[5]  # equal ones
    return base.astype(np.float32)


def frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in ODD], SCHEMA)


def test_vector_copies_equal_brute_force(spark):
    x = vectors()
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (u @ u.T >= 0.9) & ~np.eye(len(u), dtype=bool)
    label = np.arange(len(u))
    for _ in range(len(u)):
        label = np.minimum(label, np.where(near, label, len(u)).min(1))
    want = {i: (int(near[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(u))} | {i: (0, i, True) for i, _ in ODD}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.vector_copies(frame(spark, x)).collect()}
    assert found == want
    assert vector_copies.vector_copies(frame(spark, x).where("false")).count() == 0


def test_links_over_many_lists_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "LIST", 8)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1200, 8))
    x[300:900] = x[0] + rng.normal(scale=0.3, size=(600, 8))  # a large group over many lists
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {i: int(n) - 1 for i, n in enumerate((u @ u.T >= 0.9).sum(1))}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in vector_copies.vector_copies(rows).collect()} == want


def test_top_products_equal_brute_force(spark):
    x = vectors()
    x[17] = x[18]  # a tie
    whole = np.floor(256 * x.astype(float))
    want = []
    for q in range(0, len(x), 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        want += [(q, k + 1, i, int(score[i])) for k, i in enumerate(order)]
    found = pivot_search.top_products(frame(spark, x), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == want
    few = pivot_search.top_products(frame(spark, x[:3]), F.col("vec_id") == 0)
    assert few.count() == 3  # the zero vector among them
    assert pivot_search.top_products(frame(spark, x).where("false"), F.lit(True)).count() == 0
