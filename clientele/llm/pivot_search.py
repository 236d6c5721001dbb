"""Exact search for the vectors with the highest inner products, by pivot tables.

The distances of all vectors to a set of pivots are tabled once. By the triangle
inequality two vectors are at least as far apart as their distances to any pivot
differ; the largest such difference bounds the distance from below and so the inner
product from above. Each query takes its candidates in the order of their bounds and
stops when no further one can enter its list.
"""

from __future__ import annotations

from collections.abc import Iterator

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import materialize

PIVOTS = 64
#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 8192, 1024
#: Candidates scored at a time between two looks at the next bound.
STEP = 256


def usable(vector: Column) -> Column:
    """Neither null nor empty, and all components finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of the k highest integer inner products of each
    query, ties to the smaller id. A vector with the query's own id is left out."""
    far = lambda a: np.sqrt(np.maximum((a * a).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * a @ pivots.T, 0))
    table, square = far(vectors), (vectors * vectors).sum(1)
    out = []
    for q, (row, near) in enumerate(zip(queries, far(queries))):
        apart = np.abs(table - near).max(1)
        bound = ((row @ row) + square - apart * apart) / 2 + 1e-6 * (1 + square)  # above any error of rounding
        bound[ids == query_ids[q]] = -np.inf
        order = np.argsort(-bound)
        top_s, top_i = np.zeros(0), np.zeros(0, np.int64)
        for start in range(0, len(order), STEP):
            part = order[start : start + STEP]
            part = part[bound[part] > -np.inf]
            if not len(part) or (len(top_s) == k and bound[part[0]] < top_s[-1]):
                break
            s, i = np.append(top_s, vectors[part] @ row), np.append(top_i, part)
            pick = np.lexsort((ids[i], -s))[:k]
            top_s, top_i = s[pick], i[pick]
        out.append((np.full(len(top_i), q), top_i, top_s))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, key, score): for each row that `is_query` picks the k highest
    inner products with all rows of other keys, after each component x has become
    floor(scale * x). Ties go to the smaller key; fewer than k rows are all returned.

    Vectors that are null or empty, hold a null or a component that isn't finite, or
    have no key take no part. Only vectors of one length have a product, so each length is
    searched on its own. Rows that repeat a key with the same vector count once. Blocks of
    vectors meet blocks of queries, and their lists are merged."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    rows = materialize(rows.select(F.col(key).cast("long").alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")).distinct())
    sizes = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.count_if("q").alias("q")).collect()  # a row for each length
    found = [_within(rows.where(F.size("v") == size["d"]), size["n"], size["q"], k) for size in sizes]
    if not found:
        found = [_within(rows, 0, 0, k)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", key)


def _within(rows: DataFrame, n_vectors: int, n_queries: int, k: int) -> DataFrame:
    """The best of vectors of one length (id, v, and q for queries)."""
    chosen = rows.select("v").orderBy(F.xxhash64("v"), "v").limit(PIVOTS).collect()  # a fixed number of vectors
    pivots = np.array([r["v"] for r in chosen], float)
    n, m = max(1, -(-n_vectors // BLOCK)), max(1, -(-n_queries // QUERIES))
    block = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.where("q").select("id", "v", block(m, 1).alias("b"), every(n).alias("a"))
    right = rows.select("id", "v", block(n, 2).alias("a"), every(m).alias("b"))

    def search(mine: pa.Table, others: pa.Table) -> pa.Table:
        q, v = (np.array(t["v"].to_pylist(), float).reshape(t.num_rows, -1 if t.num_rows else 0) for t in (mine, others))
        ids, own = others["id"].to_numpy(), mine["id"].to_numpy()
        row, found, score = best(q, own, v, ids, pivots, k) if len(q) and len(v) else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": own[row], "id": ids[found], "score": np.asarray(score, np.int64)})

    lists = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lists.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
