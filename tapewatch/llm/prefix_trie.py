"""The tree of conversations' common beginnings, with what a cache of prefixes saves.

A node stands for a sequence of turns with which at least one conversation
begins; its members are those conversations. Turns become ids of 128 bits, and
conversations, sorted by their ids, are cut into ranges. In a range, the ids form
a matrix with a row per conversation: where a row first differs from the one
before it, new nodes start, and each node is a run of rows, so that sums over
runs give its figures at every depth. A range also gets the last conversation
before it and the first one behind it. They show which nodes go on there; only
those few are put together from several ranges afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.work import saved

#: Turns in a range of conversations, more or less.
RANGE_TURNS = 1 << 19
#: Turns that are compared at once.
WIDTH = 16
NODES = {"range": pa.int64(), "key": pa.binary(), "parent_key": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
         "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_bytes": pa.int64(), "ends": pa.string(), "ends_sha256": pa.string()}
TYPES = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}


def turn_lists(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order: `ids`, two numbers for each turn, and
    `sizes`, the texts' bytes."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # Numbers are never negative, as -1 stands behind a conversation's end.
    ids = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), role, text), 1) for seed in (1, 2)]
    turn = F.struct("turn", ids[0].alias("a"), ids[1].alias("b"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    lists = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("one")).alias("all"))
    return lists.select("conv_id", F.flatten(F.transform("all", lambda x: F.array(x["a"], x["b"]))).alias("ids"), F.transform("all", lambda x: x["size"]).alias("sizes"))


def in_ranges(lists: DataFrame, range_turns: int) -> DataFrame:
    """Conversations dealt to ranges in the order of `ids`, each `range` with its
    neighbours: `side` is -1 for the last conversation before it, 1 for the first
    one behind it, and 0 for its own."""
    spark = lists.sparkSession
    lists = saved(lists, "turn-lists")
    total = lists.agg(F.sum(F.size("sizes"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // range_turns))
    dealt = saved(lists.repartitionByRange(parts, "ids", "conv_id").withColumn("range", F.spark_partition_id().cast("long")), "turn-ranges")
    place = F.struct("ids", "conv_id")
    edges = dealt.groupBy("range").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # One row for each range.
    order = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    beside = edges.select("range", F.inline(F.array(F.struct(F.col("previous").alias("row"), F.lit(-1).alias("side")), F.struct(F.col("next").alias("row"), F.lit(1).alias("side")))))
    beside = beside.where("row is not null").select("row.conv_id", "row.ids", F.array().cast("array<int>").alias("sizes"), "range", "side")
    return dealt.withColumn("side", F.lit(0)).unionByName(beside)


class Rows:
    """Lists of numbers one behind the other, as matrices of some columns."""

    def __init__(self, lists: pa.ListArray, per_turn: int):
        offsets = lists.offsets.to_numpy().astype(np.int64)
        self.start, self.length, self.per_turn = offsets[:-1], np.diff(offsets) // per_turn, per_turn
        self.values = lists.values.to_numpy(zero_copy_only=False)

    def matrix(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The turns from `first` on of some rows, at most WIDTH, and -1 behind their ends."""
        width = min(WIDTH, int(self.length[rows].max(initial=first)) - first) * self.per_turn
        column = first * self.per_turn + np.arange(width)
        inside = column < (self.length[rows] * self.per_turn)[:, None]
        out = np.full(inside.shape, -1, np.int64)
        out[inside] = self.values[(self.start[rows][:, None] + column)[inside]]
        return out


def sorted_rows(ids: Rows, last_key: np.ndarray) -> np.ndarray:
    """The rows' order by all their ids, shorter ones first, then by `last_key`.

    Long rows are ranked from their last columns to the first, so that each
    matrix holds only the rows that are long enough.
    """
    rank = np.full(len(last_key), -1, np.int64)
    for first in reversed(range(0, int(ids.length.max(initial=0)), WIDTH)):
        rows = np.flatnonzero(ids.length > first)
        keys = np.column_stack([ids.matrix(rows, first), rank[rows]])
        order = np.lexsort(keys.T[::-1])
        new = np.ones(len(rows), np.int64)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(1)
        rank[rows[order]] = np.cumsum(new)
    return np.lexsort((last_key, rank))


def common_turns(ids: Rows, order: np.ndarray) -> np.ndarray:
    """How many turns each row, in order, begins with that the next one has too."""
    common = np.zeros(max(0, len(order) - 1), np.int64)
    going = np.arange(len(common))
    for first in range(0, int(ids.length.max(initial=0)), WIDTH):
        going = going[np.minimum(ids.length[order[going]], ids.length[order[going + 1]]) > first]
        if not len(going):
            break
        rows = ids.matrix(np.concatenate([order[going], order[going + 1]]), first).reshape(2, len(going), -1, ids.per_turn)
        # Once a turn has changed, all deeper nodes are new ones.
        changed = np.logical_or.accumulate((rows[0] != rows[1]).any(2) | (rows[0, :, :, 0] < 0), axis=1)
        common[going] += (~changed).sum(1)
        going = going[~changed.any(1)]
    return common


def prefix_keys(ids: Rows, row: int, depth: int) -> list[bytes]:
    """Digests of a row's beginnings of 0 to `depth` turns."""
    digest, out = hashlib.sha256(), []
    values = ids.values[ids.start[row] : ids.start[row] + depth * ids.per_turn].astype("<i8").reshape(depth, ids.per_turn)
    for turn in [b"", *values]:
        digest.update(bytes(turn))
        out.append(digest.digest())
    return out


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range. Those that go on in other ranges have a `key`, and
    `ends` instead of its hash."""
    table = table.combine_chunks()
    side, conv = table["side"].to_numpy(), table["conv_id"].to_numpy()
    ids, sizes = Rows(table["ids"].chunk(0), 2), Rows(table["sizes"].chunk(0), 1)
    order = sorted_rows(ids, conv)
    # What each row shares with the one before it and the one behind it; -1 where there is none.
    common = np.concatenate([[-1][int(side[order[0]] < 0) :], common_turns(ids, order), [-1][int(side[order[-1]] > 0) :]]).astype(np.int64)
    before, after = common[:-1], common[1:]
    own = order[side[order] == 0]
    conv, length, start = conv[own], ids.length[own], sizes.start[own]
    summed = np.concatenate([[0], np.cumsum(sizes.values, dtype=np.int64)])
    first_keys, last_keys = prefix_keys(ids, own[0], max(before[0], 0)), prefix_keys(ids, own[-1], max(after[-1], 0))

    batches, above = [], None
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        new = before[rows] < depth
        new[0] = True
        at, node = np.flatnonzero(new), np.cumsum(new) - 1
        top = max(depth - 1, 0)
        saved_bytes = summed[start[rows] + np.maximum(after[rows], top)] - summed[start[rows] + top]
        smallest = np.minimum.reduceat(conv[rows], at)
        keys: list[bytes | None] = [None] * len(at)
        if after[-1] >= depth:
            keys[-1] = last_keys[depth]
        if before[0] >= depth:
            keys[0] = first_keys[depth]
        ends, hashes = [None] * len(at), [None] * len(at)
        ended = np.flatnonzero(length[rows] == depth)
        for some in np.split(ended, np.flatnonzero(np.diff(node[ended])) + 1) if len(ended) else []:
            text, which = ",".join(map(str, conv[rows[some]].tolist())), node[some[0]]
            if keys[which]:
                ends[which] = text
            else:
                hashes[which] = hashlib.sha256(text.encode()).hexdigest()
        parent = None if above is None else above[2][rows[at]]
        columns = {
            "range": np.full(len(at), table["range"][0].as_py()), "key": keys, "parent_key": [None] * len(at) if above is None else [above[0][i] for i in parent],
            "depth": np.full(len(at), depth), "conv_id": smallest, "parent_conv_id": [None] * len(at) if above is None else above[1][parent],
            "n_convs": np.diff(np.append(at, len(rows))), "n_children": np.add.reduceat((length[rows] > depth) & (after[rows] <= depth), at, dtype=np.int64),
            "n_leaves": np.add.reduceat(after[rows] < length[rows], at, dtype=np.int64), "saved_bytes": np.add.reduceat(saved_bytes, at), "ends": ends, "ends_sha256": hashes}
        batches.append(pa.table([pa.array(columns[name], kind) for name, kind in NODES.items()], names=list(NODES)))
        node_of = np.zeros(len(own), np.int64)
        node_of[rows] = node
        above = keys, smallest, node_of
    return pa.concat_tables(batches)


def hashed_ends(parts: DataFrame) -> DataFrame:
    """The hash of each key's `ends`, one behind the other in the order of ranges;
    only one range's part of them is in memory at a time."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "whole_sha256"])

        for batch in batches:
            for next_key, ends in zip(batch["key"], batch["ends"], strict=True):
                if next_key.as_py() == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        yield row()
                    key, digest = next_key.as_py(), hashlib.sha256()
                digest.update(ends.as_py().encode())
        if key is not None:
            yield row()

    rows = parts.where("ends is not null").select("key", "range", "ends").repartition("key").sortWithinPartitions("key", "range")
    return rows.mapInArrow(digests, "key binary, whole_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each node: `conv_id`, its smallest member, with `depth` names it.

    `turns` has `conv_id`, `turn`, `role` and `text`; `conversations` may add ids
    without turns. `parent_conv_id` is the parent's `conv_id`, null for the root;
    `n_convs` counts members, `n_children` children, and `n_leaves` the childless
    nodes below or at the node. `saved_bytes` is what a cache spares there: each
    node's last text for all members but one. `ends_sha256` hashes the ids of the
    members that end at the node, in ascending order with commas between.

    A null `turn` comes first; a null role or text is empty; equal turn numbers
    are ordered by a hash of role and text, and repeated rows count. Rows with a
    null `conv_id` are left out, and so are other columns. An empty table has no
    nodes. A conversation must fit in a task, at 24 bytes for each turn.
    """
    dealt = in_ranges(turn_lists(turns, conversations), range_turns)
    nodes = saved(dealt.groupBy("range").applyInArrow(range_nodes, ", ".join(f"{name} {TYPES[kind]}" for name, kind in NODES.items())), "trie-nodes")
    parts = nodes.where("key is not null")
    sums = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = parts.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), *[F.sum(name).alias(name) for name in sums])
    shared = saved(shared.join(hashed_ends(parts), "key", "left"), "trie-shared")
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_conv_id"))
    # A node in one range finds its parent's name through that range, lest all children of a common beginning meet in one task.
    by_range = parts.select("range", F.col("key").alias("parent_key")).join(names, "parent_key")
    whole = nodes.where("key is null").join(by_range, ["range", "parent_key"], "left")
    columns = ["conv_id", "depth", F.coalesce("shared_conv_id", "parent_conv_id").alias("parent_conv_id"), *sums]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return whole.select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256")).unionByName(
        shared.join(names, "parent_key", "left").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, F.coalesce("whole_sha256", nothing).alias("ends_sha256")))
