"""The tree of conversation prefixes equals one built turn by turn. All conversations are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from clientele.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(convs):
    """{(conv_id, depth): (parent, members, children, leaves, saved words)} and where each
    conversation ends, of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1].split()) if path else 0
    nodes = {
        (m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p])
        for p, m in members.items()
    }
    return nodes, {conv: (members[tuple(said)][0], len(said)) for conv, said in convs.items()}


def check(spark, convs, extra=()):
    rows = [(c, 10 * i, r, t, "kept") for c, said in convs.items() for i, (r, t) in enumerate(said)]
    random.Random(3).shuffle(rows)
    known = spark.createDataFrame([(c,) for c in [*convs, None, *list(convs)[:2]]], "conv_id long")
    nodes, ends = turn_trie.prefix_nodes(spark.createDataFrame([*rows, *extra], SCHEMA), known)
    want, places = plain_tree(convs)
    found = nodes.collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want and len(found) == len(want)
    assert {r.conv_id: (r.end_conv_id, r.depth) for r in ends.collect()} == places
    groups = defaultdict(list)
    for conv in sorted(places):
        groups[places[conv]].append(str(conv))
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in turn_trie.id_digests(ends).collect()}
    assert digests == {node: hashlib.sha256(",".join(ids).encode()).hexdigest() for node, ids in groups.items()}


def test_equals_a_tree_built_turn_by_turn(spark):
    draw = random.Random(8)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["a b", "c", "", "d\te  f"]))
    convs = {}
    for conv in range(150):
        start = convs[draw.choice(list(convs))] if convs and draw.random() < 0.8 else []
        convs[conv * 7 - 60] = start[: draw.randrange(len(start) + 1)] + [turn() for _ in range(draw.choice([0, 1, 2, 9, 18, 40]))]
    convs |= {2000 + i: convs[draw.choice(list(convs))] for i in range(60)}  # whole copies
    convs |= {-900: [], 900: []}
    check(spark, convs, [(None, 1, "user", "in no conversation", "")])


def test_nulls_ties_and_repeated_rows(spark):
    turns = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (1, 0, "assistant", "a"), (2, 5, "", "first"), (2, 6, "assistant", "a")]
    nodes, _ = turn_trie.prefix_nodes(spark.createDataFrame([(*t, None) for t in turns], SCHEMA))
    assert {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1, (1, 4): 1}


def test_without_conversations(spark):
    nodes, ends = turn_trie.prefix_nodes(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == [] and turn_trie.id_digests(ends).collect() == []
