"""The conversation trie against one built from whole sequences of turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tapewatch.llm.prefix_trie import WIDTH, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        spared[node] = sum(spared[child] for child in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return {(found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children[node]), leaves[node], spared[node],
             hashlib.sha256(",".join(str(c) for c in found if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, found in members.items()}


def made_up(seed: int, long: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns: few different ones, so that many conversations begin alike."""
    draw = random.Random(seed)
    turns = [("user", "hé"), ("user", ""), ("", "hé"), ("assistant", "yes\n")]
    out = {draw.randrange(-50, 10**6): [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for _ in range(60)}
    shared = [draw.choice(turns) for _ in range(long)]
    return out | {10**7 + i: shared[: long - i % 4] + turns[: i % 3] for i in range(25)}


@pytest.mark.parametrize(("seed", "long", "range_turns"), [(1, 3, 5), (2, WIDTH, 40), (3, 2 * WIDTH + 5, 10), (4, 6, 1 << 19)])
def test_trie_equals_the_plain_one(spark, seed, long, range_turns):
    conversations = made_up(seed, long)
    # A null stands for an empty role or text, and one for the first turn.
    rows = [(c, turn or None, role or None, text or None, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(row[name] for name in COLUMNS) for row in conversation_trie(turns.orderBy(F.rand(1)), ids, range_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_repeated_turns_count_and_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 3 + [(2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert sorted((row.depth, row.n_convs) for row in conversation_trie(turns).collect()) == [(0, 2), (1, 2), (2, 1), (3, 1)]
    assert conversation_trie(turns.where("false")).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = conversation_trie(turns, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(row[name] for name in COLUMNS) for row in found] == list(plain_trie({9: [], 10: []}))
