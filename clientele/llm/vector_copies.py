"""Near copies among vectors, by product quantisation.

Vectors are kept in inverted lists around coarse centroids, and coded by what is left
after subtracting the centroid, a byte for each subspace. A query visits every list that
can hold a vector near enough, and adds up table lookups to estimate its cosine with every
vector there. A vector's distance to its own code bounds the error of the estimate, so
nothing is missed; what may reach the threshold is computed exactly.

Lists are shuffled in tiles of many, as most queries visit most lists where vectors have
no clear clusters. Two tiles meet once, for the links of both.
"""

from __future__ import annotations

from dataclasses import dataclass

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.components import components
from clientele.llm.pivot_search import usable
from clientele.session import materialize

COSINE = 0.9
#: Vectors that the centroids and codes are learned from, at most; all are indexed.
SAMPLE = 16_384
#: Vectors in a list, about, lists in a tile, and the most vectors that meet in one task
#: from either side, about.
LIST, TILE, BLOCK = 512, 16, 8192
SUBSPACES, CODES = 8, 64


@dataclass
class Index:
    centroids: np.ndarray
    codes: list[np.ndarray]  # codewords of each subspace


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each row."""
    return ((centres * centres).sum(1) - 2 * x @ centres.T).argmin(1)


def reachable(x: np.ndarray, own: np.ndarray, centroids: np.ndarray, lists: np.ndarray, least: float) -> np.ndarray:
    """Which of `lists` can hold a unit vector whose cosine with a row of x is at least
    `least`; `own` is the list of each row. All vectors of a list lie on its centroid's
    side of the plane halfway to the row's own, so that plane must be near enough."""
    c, mine = centroids[lists], centroids[own]
    far = (c * c).sum(1) - 2 * x @ c.T - ((mine * mine).sum(1) - 2 * (x * mine).sum(1))[:, None]
    apart = np.sqrt(np.maximum((c * c).sum(1) + (mine * mine).sum(1)[:, None] - 2 * mine @ c.T, 0))
    return far <= 2 * apart * np.sqrt(max(2 - 2 * least, 0)) + 1e-6  # above any error of rounding


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(x, centres)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centres))
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def learn(x: np.ndarray, lists: int) -> Index:
    centroids = _means(x, lists)
    rest = x - centroids[_nearest(x, centroids)]
    return Index(centroids, [_means(part, CODES) for part in np.array_split(rest, SUBSPACES, 1)])


def linked(queries: np.ndarray, stored: np.ndarray, centroid: np.ndarray, codes: list[np.ndarray], least: float) -> np.ndarray:
    """Which stored unit vectors of one list have a cosine of at least `least` with each
    query: estimated from codes by table lookup, then exact where that may be."""
    rest = np.array_split(stored - centroid, len(codes), 1)
    coded = [_nearest(r, c) for r, c in zip(rest, codes)]
    error = np.sqrt(sum(((r - c[i]) ** 2).sum(1) for r, c, i in zip(rest, codes, coded)))
    estimate = np.repeat((queries @ centroid).astype(np.float32)[:, None], len(stored), 1)
    for q, c, i in zip(np.array_split(queries, len(codes), 1), codes, coded):
        estimate += (q @ c.T).astype(np.float32)[:, i]
    may = estimate >= (least - 1e-5 - error).astype(np.float32)
    rows, columns = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
    out = np.zeros(may.shape, bool)
    if len(rows):
        out[np.ix_(rows, columns)] = (queries[rows] @ stored[columns].T >= least) & may[np.ix_(rows, columns)]
    return out


def _roots(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links connect each row and column with."""
    i, j = np.nonzero(hit)
    a, b = left.copy(), right.copy()
    while True:
        before = a.sum() + b.sum()
        np.minimum.at(a, i, b[j])
        np.minimum.at(b, j, a[i])
        if a.sum() + b.sum() == before:
            return a, b


def vector_copies(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = COSINE) -> DataFrame:
    """One row for each row of `vectors`: the key, `n_links` (other rows with a cosine
    of at least `least`), `component_id` (the smallest key that links lead to, its own
    included) and `kept` (whether that is its own).

    Vectors that are null, empty or zero or hold a null or a component that isn't finite
    have no links; others only with vectors of their own length. Rows without a key count as links
    of others but can't name a component. Equal vectors are compared once, so repeated
    rows cost nothing. Runs at call time."""
    size = F.coalesce(F.size(vector), F.lit(-1))
    lengths = [r["d"] for r in vectors.select(size.alias("d")).distinct().where("d > 0").orderBy("d").collect()] or [0]  # a row for each length
    first, *others = (size == d for d in lengths)
    parts = [first | (size < 1), *others]
    return reduce(DataFrame.unionByName, (_of_one_length(vectors.where(part), key, vector, least) for part in parts))


def _of_one_length(vectors: DataFrame, key: str, vector: str, least: float) -> DataFrame:
    """`vector_copies` of vectors that are all as long, or null or empty."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("v"))
    good = usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    distinct = materialize(rows.where(good).groupBy("v").agg(F.min("id").alias("least"), F.count("*").alias("n")).withColumn("node", F.coalesce("least", -F.abs(F.xxhash64("v")) - 1)))
    common = distinct.groupBy(F.size("v").alias("d")).agg(F.sum("n").alias("rows"), F.count("*").alias("n")).orderBy(F.desc("rows"), "d").first()
    size, total = (common["d"], common["n"]) if common else (0, 0)
    same = distinct.where(F.size("v") == size)
    unit = lambda column: (x := np.array(column.to_pylist(), float).reshape(len(column), -1)) / np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(1, keepdims=True)
    sample = same.select("v").orderBy(F.xxhash64("v"), "v").limit(SAMPLE).toArrow()["v"]
    index = vectors.sparkSession.sparkContext.broadcast(learn(unit(sample), max(1, min(total // LIST, 4096))) if total else None)

    def place(batches):
        centroids = index.value.centroids
        starts = np.arange(0, len(centroids), TILE)
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                x = unit(part.column("v"))
                own = _nearest(x, centroids)
                tiles = np.logical_or.reduceat(reachable(x, own, centroids, np.arange(len(centroids)), least), starts, 1)
                tiles &= np.arange(len(starts)) > own[:, None] // TILE
                tiles[np.arange(len(x)), own // TILE] = True
                offsets = np.append(0, tiles.sum(1).cumsum()).astype(np.int32)
                visited = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(tiles)[1].astype(np.int32)))
                yield part.append_column("list", pa.array(own.astype(np.int32))).append_column("tiles", visited)

    placed = materialize(same.select("node", "n", "v").mapInArrow(place, "node long, n long, v array<double>, list int, tiles array<int>"))
    stored = placed.withColumn("tile", F.element_at("tiles", 1))  # its own, as later ones follow
    asked = placed.select("node", "n", "v", "list", F.explode("tiles").alias("tile"))
    blocks = lambda df, name: df.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = F.broadcast(blocks(stored, "columns").join(blocks(asked, "rows"), "tile"))  # a row for each tile
    own = lambda parts: F.pmod(F.xxhash64("node"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = [F.col(c).alias(c) for c in ("node", "n", "v", "list", "tile")]
    left = asked.join(grid, "tile").select(*columns, own(F.col("rows")).alias("i"), every("columns").alias("j"))
    right = stored.join(grid, "tile").select(*columns, own(F.col("columns")).alias("j"), every("rows").alias("i"))

    def compare(mine: pa.Table, others: pa.Table) -> pa.Table:
        if not mine.num_rows or not others.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "links")})
        m = index.value
        x, y = unit(mine["v"]), unit(others["v"])
        a, n, home = (mine[c].to_numpy() for c in ("node", "n", "list"))
        b, others_n, lists = (others[c].to_numpy() for c in ("node", "n", "list"))
        apart = home // TILE != lists[0] // TILE  # those of the same tile meet from both sides
        out = []
        for start in range(0, len(x), 2048):
            rows = np.arange(start, min(start + 2048, len(x)))
            for which in np.unique(lists):
                near = rows[reachable(x[rows], home[rows], m.centroids, np.array([which]), least)[:, 0]]
                there = np.flatnonzero(lists == which)
                hit = linked(x[near], y[there], m.centroids[which], m.codes, least) & (a[near][:, None] != b[there])
                if hit.any():
                    root_a, root_b = _roots(hit, a[near], b[there])
                    out.append((a[near], root_a, hit @ others_n[there]))
                    out.append((b[there], root_b, (n[near] * apart[near]) @ hit))
        found = [np.concatenate(part) for part in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        some = (found[2] > 0) | (found[0] != found[1])
        return pa.table({name: part[some] for name, part in zip(("a", "b", "links"), found)})

    keys = ["tile", "i", "j"]
    found = materialize(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a long, b long, links long"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    names = joined.join(distinct, "node").groupBy("component").agg(F.min("least").alias("first"))
    joined = joined.join(names, "component").select("node", "first")
    known = distinct.join(links, distinct["node"] == links["a"], "left").join(joined, "node", "left")
    known = known.select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("first", "least").alias("component_id"))
    out = rows.where(good).join(known, "v").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(good, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return out.unionByName(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
