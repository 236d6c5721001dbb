"""How conversations share their first turns: the tree of all their prefixes.

A node is a sequence of first turns; the conversations that start with it are its
members. Each conversation lies in blocks of COLUMNS turns, one column a turn, and one
SQL ROLLUP over those columns aggregates the prefixes of all lengths together. The key of
a block is the node that the turns before it lead to, so the blocks of long conversations
take part in the same ROLLUP.

Every node belongs to its smallest member. From the depth where a conversation first owns
a node it owns all deeper ones too, because it stays the smallest of fewer members. That
makes sums over subtrees sums over members, which a second ROLLUP adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import materialize

#: Turns of a block that have a column. One more turn leads to the next block's node.
COLUMNS = 8

WORDS = r"[^\x20\x09-\x0D]+"

_TURNS = [f"t{i}" for i in range(1, COLUMNS + 1)]
_ROLLUP = f"""
SELECT block, head, {", ".join(_TURNS)}, {COLUMNS} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, {{measures}}
FROM {{{{blocks}}}}
GROUP BY block, head, ROLLUP ({", ".join(_TURNS)})
"""


def _turn(a: Column, b: Column, words: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), words.alias("words"))


def _nothing() -> Column:
    return _turn(*(F.lit(0).cast("long"),) * 3)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each block of a conversation: conv_id, block, head (the node before the
    block's columns and the last turn that leads to it), a column for each turn, and the
    conversation's length, words and end (its own node)."""
    said = F.concat_ws(":", F.length("role"), "role", "text")
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = turns.select("conv_id", "turn", "role", F.sha2(said, 256).alias("said"), F.regexp_count("text", F.lit(WORDS)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "said")
    turns = turns.withColumn("depth", F.row_number().over(order))
    mark = lambda seed: F.xxhash64(F.lit(seed), "depth", "said")
    turns = turns.select("conv_id", "depth", _turn(mark(1), mark(2), F.col("words")).alias("turn"))
    if conversations is not None:
        start = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).alias("depth"), _nothing().alias("turn"))
        turns = turns.unionByName(start.distinct())
    slot = F.col("depth") % (COLUMNS + 1)
    rows = turns.groupBy("conv_id", F.expr(f"depth DIV {COLUMNS + 1}").alias("block")).agg(
        *(F.max(F.when(slot == i, F.col("turn"))).alias(name) for i, name in enumerate(["last", *_TURNS])),
        _turn(F.bit_xor("turn.a"), F.bit_xor("turn.b"), F.sum("turn.words")).alias("all"),
        F.max("depth").alias("depth"),
    )
    conv = Window.partitionBy("conv_id")
    above = conv.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    add = lambda w: _turn(F.bit_xor("all.a").over(w), F.bit_xor("all.b").over(w), F.sum("all.words").over(w))
    rows = rows.withColumn("last", F.coalesce("last", _nothing())).withColumn("before", add(above)).withColumn("end", add(conv))
    before = lambda name: F.coalesce(F.col(f"before.{name}"), F.lit(0))
    node = _turn(before("a").bitwiseXOR(F.col("last.a")), before("b").bitwiseXOR(F.col("last.b")), before("words") + F.col("last.words"))
    return rows.select("conv_id", "block", F.struct(node.alias("node"), "last").alias("head"), *_TURNS, F.max("depth").over(conv).alias("length"), "end")


def _nodes(blocks: DataFrame, **measures: str) -> DataFrame:
    """The nodes of all prefixes: depth, conv_id (the smallest member), n_convs and the
    given aggregates; a and b, which identify the node among those of its depth; above_a
    and above_b, those of its parent; words, all words before its last turn."""
    query = _ROLLUP.format(measures=", ".join(f"{sql} AS {name}" for name, sql in measures.items()))
    found = blocks.sparkSession.sql(query, blocks=blocks)
    path = F.filter(F.array(*_TURNS), lambda t: t.isNotNull())
    found = found.withColumn("path", path).where(F.size("path") == F.col("level"))  # conversations that end earlier leave empty columns
    last = F.coalesce(F.try_element_at("path", F.lit(-1)), F.col("head.last"))
    mark = lambda name: F.aggregate("path", F.col(f"head.node.{name}"), lambda x, t: x.bitwiseXOR(t[name]))
    words = F.aggregate("path", F.col("head.node.words"), lambda n, t: n + t["words"])
    found = found.withColumn("last", last).withColumn("a", mark("a")).withColumn("b", mark("b"))
    return found.select(
        (F.col("block") * (COLUMNS + 1) + F.col("level")).cast("long").alias("depth"), "conv_id", "n_convs", *measures, "a", "b",
        F.col("a").bitwiseXOR(F.col("last.a")).alias("above_a"), F.col("b").bitwiseXOR(F.col("last.b")).alias("above_b"),
        (words - F.col("last.words")).alias("words"),
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends in it.

    `turns` has conv_id, turn, role and text; other columns are ignored. `conversations`
    may name further conversations (conv_id), for those without turns. A conversation's
    turns are ordered by number, null first, those of one number by role and then in an
    order that depends on their texts alone; a repeated row is a turn of its own. Null
    roles and texts count as empty, rows without conv_id are left out, and without
    conversations there are no nodes.

    The first DataFrame has a row for each node: conv_id, its smallest member; depth, 0 for
    the root; parent_conv_id, the parent's conv_id, null for the root; n_convs, its members;
    n_children; n_leaves, the nodes without children in its subtree, itself included; and
    saved_tokens, the words that need not be read again when every node of the subtree is
    read once: for each, its last turn's words times its further members. The second has
    conv_id, and end_conv_id and depth of its last node.

    Runs at call time. A turn's text becomes a hash of 128 bits where it is read, so texts
    are not shuffled. Prefixes with many members are reduced before the shuffle; a
    conversation's own turns are sorted in one task, on disk if need be."""
    blocks = materialize(_blocks(turns, conversations))
    shape = _nodes(blocks, longest="max(length)")
    owners = shape.groupBy("conv_id").agg(
        F.min("depth").alias("depth"),
        F.min_by(F.struct("above_a", "above_b", "words"), "depth").alias("first"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"),
    )
    owners = materialize(owners.select("conv_id", "depth", "first.*", "leaf"))
    shared = blocks.join(owners.select("conv_id", "words", "leaf"), "conv_id", "left").select(
        *blocks.columns, F.coalesce("words", "end.words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    nodes = materialize(_nodes(shared, shared="sum(shared)", own="min_by(shared, conv_id)", n_leaves="sum(leaf)"))
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"))
    turnings = owners.where("depth > 1").join(parents, ["depth", "above_a", "above_b"]).select("conv_id", "depth", "parent_conv_id")
    first = owners.where("depth = 1").select("conv_id", "depth", F.lit(root and root.conv_id).alias("parent_conv_id"))
    start = owners.where("depth = 0").select("conv_id", "depth", F.lit(None).alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("words")
    tree = nodes.join(turnings.unionByName(first).unionByName(start).withColumn("turns_off", F.lit(True)), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("turns_off"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", "n_leaves", saved.alias("saved_tokens"),
    )
    tree = materialize(tree)
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
    )
    last = blocks.where("block = 0").select("conv_id", F.col("length").cast("long").alias("depth"), F.col("end.a").alias("a"), F.col("end.b").alias("b"))
    ends = last.join(nodes.select("depth", "a", "b", F.col("conv_id").alias("end_conv_id")), ["depth", "a", "b"]).select("conv_id", "end_conv_id", "depth")
    return tree, ends


def id_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 (lower-case hex) of their ids in
    ascending order with commas between: conv_id and depth of the node, ends_sha256. Takes
    what `prefix_nodes` returns. The ids of a node pass through one task, batch by batch."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            convs, depths, ids = (batch.column(n).to_numpy() for n in ("end_conv_id", "depth", "conv_id"))
            cuts = np.flatnonzero((np.diff(convs) != 0) | (np.diff(depths) != 0)) + 1
            done = []
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if start == end:
                    continue
                here = (int(convs[start]), int(depths[start]))
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                if here == node:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(text)
            yield made(done)
        if state:
            yield made([(*node, state.hexdigest())])

    def made(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "depth", "ends_sha256"])

    ends = ends.select(*(F.col(c).cast("long") for c in ("end_conv_id", "depth", "conv_id")))
    return ends.repartition("end_conv_id", "depth").sortWithinPartitions("end_conv_id", "depth", "conv_id").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
