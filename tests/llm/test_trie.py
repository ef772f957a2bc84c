"""Prefix trees of conversations against a dictionary of all beginnings. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ohlcspark.llm import trie


def all_beginnings(convs):
    nodes = defaultdict(lambda: [set(), set(), []])
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            node = nodes[turns[:depth]]
            node[0].add(conv_id)
            if depth < len(turns):
                node[1].add(turns[: depth + 1])
            else:
                node[2].append(str(conv_id))
    sums = {}
    for turns in sorted(nodes, key=len, reverse=True):
        members, children, _ = nodes[turns]
        own = (len(members) - 1) * len(turns[-1][1].split()) if turns else 0
        sums[turns] = sum(sums[c][0] for c in children) or 1, own + sum(sums[c][1] for c in children)
    return {(min(members), len(turns), min(nodes[turns[:-1]][0]) if turns else None, len(members), len(children), *sums[turns],
             hashlib.sha256(",".join(sorted(ends, key=int)).encode()).hexdigest()) for turns, (members, children, ends) in nodes.items()}


@pytest.mark.parametrize("container_turns", [trie.CONTAINER_TURNS, 12])
def test_nodes_match_all_beginnings(spark, container_turns):
    draw = random.Random(6)
    said = [("user", "hello there"), ("assistant", "hello there"), ("", ""), ("user", "a\nb  c"), ("u", "ser:x")]
    start = tuple(draw.choices(said, k=9))
    convs = {k * 37 % 1000: tuple(draw.choices(said, k=draw.randrange(0, 4))) for k in range(60)}
    convs |= {2000 + k: start + tuple(draw.choices(said, k=draw.randrange(0, 4))) for k in range(40)}
    convs |= {3000 + k: start[:5] for k in range(5)} | {5000: ()}
    rows = [(conv_id, turn, role or None, text or None, b"x") for conv_id, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], "conv_id long, turn long, role string, text string, path binary")
    ids = spark.createDataFrame([(c,) for c in [*convs, 5000, None]], "conv_id long")
    paths = trie.stored_paths(turns, ids)
    nodes = trie.with_end_digests(trie.build_trie(paths, container_turns), paths).collect()
    assert len(nodes) == len(set(nodes)) and set(map(tuple, nodes)) == all_beginnings(convs)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.build_trie(trie.stored_paths(turns)).count() == 0
