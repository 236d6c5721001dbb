"""Conversations formatted for training as a prefix tree.

Conversations that begin with the same turns share them: each distinct turn after the
same turns is one node of a tree, and its tokens are written once, depth first. With
them go the position of its first token in the conversation and the intervals of the
stream that it may attend to, those of the turns before it and its own.

A turn reads `<|im_start|>role`, a line end, its text and `<|im_end|>` with a line end.
Where a role or text itself holds `<|`, one more `|` follows it, so no text can end its
own turn; a line end in a role becomes `<|n>`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.bpe import encoder
from clientele.session import materialize

#: Stands for a missing conv_id.
NO_CONVERSATION = -(2**63)
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def header(role: str) -> str:
    return OPEN + escape(role).replace("\n", "<|n>") + "\n"


def role_of(line: str) -> str:
    return unescape(line.removeprefix(OPEN).removesuffix("\n").replace("<|n>", "\n"))


def _paths(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, role, text): each turn with the digest of itself and all
    turns before it."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out: list[tuple] = []
                for conv, rows in zip(batch.column("conv")[i : i + 500].to_pylist(), batch.column("turns")[i : i + 500].to_pylist()):
                    node = b""
                    for depth, turn in enumerate(rows):
                        said = f"{header(turn['role'])}{escape(turn['text'])}".encode()
                        node = hashlib.blake2b(node + said, digest_size=16).digest()
                        out.append((conv, depth, node, turn["role"], turn["text"]))
                types = [pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names=["conv", "depth", "node", "role", "text"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_CONVERSATION)).alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(chain, "conv long, depth int, node binary, role string, text string")


def _encoded(nodes: DataFrame, tokenizer: str) -> DataFrame:
    """`nodes` with the ids of the whole turn and the range of its text in them, instead
    of role and text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).encode
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                b = batch.slice(i, 1000)
                parts = [x.encode() for role, text in zip(b.column("role").to_pylist(), b.column("text").to_pylist()) for x in (header(role), escape(text), CLOSE)]
                at = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                ids, starts = ids_of(np.frombuffer(b"".join(parts), np.uint8), at)
                turn = starts[::3]
                columns = [pa.array([ids[s:e].astype("<u4").tobytes() for s, e in zip(turn, turn[1:])], pa.binary()), pa.array(np.diff(turn))]
                columns += [pa.array(starts[1::3] - turn[:-1]), pa.array(starts[2::3] - turn[:-1])]
                kept = [b.column(n) for n in ("node", "owner", "depth", "role")]
                yield pa.RecordBatch.from_arrays(kept + columns, names=["node", "owner", "depth", "role", "ids", "n", "text_start", "text_end"])

    return nodes.mapInArrow(encode, "node binary, owner long, depth int, role string, ids binary, n long, text_start long, text_end long")


def _intervals(routes: DataFrame) -> DataFrame:
    """For each node its first token's position in a conversation and the intervals of
    the stream that it attends to, from the path of the conversation that owns it."""

    def attend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        types = [pa.binary(), pa.int64(), pa.int64(), span]
        for batch in batches:
            out: list[tuple] = []
            for conv, path in zip(batch.column("conv").to_pylist(), batch.column("path").to_pylist()):
                position, seen = 0, []
                for s in path:
                    if seen and seen[-1][1] == s["start"]:
                        seen[-1] = (seen[-1][0], s["start"] + s["n"])
                    else:
                        seen.append((s["start"], s["start"] + s["n"]))
                    if s["owner"] == conv:
                        out.append((s["node"], s["start"], position, [{"start": a, "end": b} for a, b in seen]))
                    position += s["n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)], names=["node", "start", "position", "attends"])

    return routes.mapInArrow(attend, "node binary, start long, position long, attends array<struct<start:long,end:long>>")


def prefix_tree(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations in `turns` (conv_id, turn, role, text).

    The first DataFrame is the stream, a row for each node: start (its first token's
    place), n, ids (little-endian 32-bit), position (of its first token in a
    conversation), loss_start and loss_end (the tokens to learn, an assistant's text;
    empty for other roles) and attends, the intervals (start, end) of its ancestors and
    itself. The second says where the turns of each conversation are: conv_id, depth,
    start.

    Turns are taken by number, those of one number by role and text; null roles and
    texts count as empty; rows without conv_id form one conversation. Runs at call time.
    Nodes that many conversations share are reduced before they are shuffled."""
    paths = materialize(_paths(turns))
    first = F.min(F.struct(F.col("conv").alias("owner"), "depth", "role", "text")).alias("s")
    nodes = materialize(_encoded(paths.groupBy("node").agg(first).select("node", "s.*"), tokenizer))
    # A node belongs to the smallest conversation through it, which writes all of its own
    # nodes in one run. Depth first, a branch comes after those that leave the same path
    # further down.
    steps = paths.select("conv", "depth", "node").join(nodes.select("node", "owner", "n"), "node")
    routes = steps.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("depth", "owner", "n"))).alias("path"))
    turnings = F.filter("path", lambda s, i: (i == 0) | (s["owner"] != F.get("path", i - 1)["owner"]))
    order = F.transform(turnings, lambda s: F.struct((-s["depth"]).alias("d"), s["owner"].alias("o")))
    own = F.filter("path", lambda s: s["owner"] == F.col("conv"))
    size = F.aggregate(own, F.lit(0).cast("long"), lambda a, s: a + s["n"])
    runs = routes.select("conv", order.alias("order"), size.alias("size")).where("size > 0")
    runs = materialize(runs.repartitionByRange("order").sortWithinPartitions("order").withColumn("part", F.spark_partition_id()))
    sums = runs.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()  # one row for each partition
    before = np.concatenate([[0], np.cumsum([r["size"] for r in sums])]).astype(int).tolist()
    starts = turns.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sums, before)], "part int, part_start long")
    above = lambda by, order: Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("part_start") + F.coalesce(F.sum("size").over(above("part", "order")), F.lit(0))
    runs = runs.join(F.broadcast(starts), "part").select(F.col("conv").alias("owner"), begin.alias("run"))
    inside = F.coalesce(F.sum("n").over(above("owner", "depth")), F.lit(0))
    placed = nodes.select("node", "owner", "depth", "n", inside.alias("inside")).join(runs, "owner")
    placed = placed.select("node", "owner", "n", (F.col("run") + F.col("inside")).alias("start"))
    where = materialize(paths.select("conv", "depth", "node").join(placed, "node"))
    routes = where.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("depth", "start", "n", "owner", "node"))).alias("path"))
    learn = F.col("role") == "assistant"
    stream = nodes.join(_intervals(routes), "node").select(
        "start", "n", "ids", "position", "text_start", "attends",
        F.col("text_start").alias("loss_start"), F.when(learn, F.col("text_end")).otherwise(F.col("text_start")).alias("loss_end"),
    ).drop("text_start")
    conv = F.when(F.col("conv") != NO_CONVERSATION, F.col("conv"))
    return stream, where.select(conv.alias("conv_id"), "depth", "start")


def read_back(stream: DataFrame, places: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, turns, formatted, learned) decoded from what `prefix_tree` returned: the
    roles and texts of each conversation, all of its formatted text and the text under
    the loss mask."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = lambda ids: encoder(tokenizer).tokenizer.decode(ids, skip_special_tokens=False)
        for batch in batches:
            said, learned = [], []
            for data, a, b in zip(*(batch.column(n).to_pylist() for n in ("ids", "loss_start", "loss_end"))):
                ids = np.frombuffer(data, "<u4").tolist()
                said.append(text_of(ids))
                learned.append(unescape(text_of(ids[a:b])))
            lines = [s.index("\n") + 1 for s in said]
            roles = [role_of(s[:i]) for s, i in zip(said, lines)]
            texts = [unescape(s[i:].removesuffix(CLOSE)) for s, i in zip(said, lines)]
            yield pa.RecordBatch.from_arrays([batch.column("start"), *(pa.array(c, pa.string()) for c in (said, roles, texts, learned))], names=["start", "formatted", "role", "text", "learned"])

    turns = stream.select("start", "ids", "loss_start", "loss_end").mapInArrow(decode, "start long, formatted string, role string, text string, learned string")
    whole = places.join(turns, "start").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text", "formatted", "learned"))).alias("s"))
    text = lambda name: F.array_join(F.col(f"s.{name}"), "")
    return whole.select("conv_id", F.transform("s", lambda t: F.struct(t["role"], t["text"])).alias("turns"), text("formatted").alias("formatted"), text("learned").alias("learned"))
