"""Packing documents into training sequences of a fixed length.

Only lengths decide what fits together, and there are no more lengths than a
sequence has tokens. So the plan is made on how many pieces there are of each
length, which is a short table for any corpus, and then carried out on the
pieces in parallel: a piece finds its place by its length and its number among
the pieces of that length.

Pieces above a third of the capacity meet at most in pairs, which a greedy
matching finds: the longest with the longest that still fits. Smaller pieces,
longest first, go where they leave the least room.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.tokens import BlankSplitting
from tapewatch.llm.work import saved, text_slices


class Plan:
    """Places for all pieces. A run is `(first piece, first sequence, pieces in a
    sequence, offset)`: pieces of one length from that number on, so many in each
    of consecutive sequences from that offset on."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.placed = dict.fromkeys(counts, 0)
        self.runs: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
        self.sequences = 0
        #: Room in sequences: room -> [(first sequence, how many)], and the rooms in order.
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self.match_large()
        for length in sorted(self.left, reverse=True):
            self.fit_small(length)

    def put(self, length: int, first: int, sequences: int, each: int, offset: int) -> None:
        self.runs[length].append((self.placed[length], first, each, offset))
        self.placed[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def keep_open(self, room: int, first: int, sequences: int) -> None:
        if room and sequences:
            if room not in self.open:
                self.open[room] = []
                bisect.insort(self.rooms, room)
            self.open[room].append((first, sequences))

    def match_large(self) -> None:
        large = sorted(length for length in self.left if 3 * length > self.capacity)
        while large:
            length = large[-1]
            at = bisect.bisect_right(large, self.capacity - length) - 1
            partner = large[at] if at >= 0 else 0
            n = self.left[length]
            if partner == length:
                n //= 2
                if not n:  # one is left; the next shorter may go with it
                    partner = large[at - 1] if at else 0
                    n = 1
            if partner and partner != length:
                n = min(n, self.left[partner])
            first, self.sequences = self.sequences, self.sequences + n
            if partner == length:
                self.put(length, first, n, 2, 0)
            else:
                self.put(length, first, n, 1, 0)
                if partner:
                    self.put(partner, first, n, 1, length)
            self.keep_open(self.capacity - length - partner, first, n)
            large = [x for x in large if x in self.left]

    def fit_small(self, length: int) -> None:
        while n := self.left.get(length, 0):
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, first, there = self.capacity, self.sequences, -(-n // (self.capacity // length))
                self.sequences += there
            else:
                room = self.rooms[at]
                first, there = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
            each = min(room // length, n)
            full = min(there, n // each)
            self.put(length, first, full, each, self.capacity - room)
            self.keep_open(room - each * length, first, full)
            self.keep_open(room, first + full, there - full)

    def arrays(self) -> dict[int, np.ndarray]:
        return {length: np.array(runs, np.int64) for length, runs in self.runs.items() if runs}


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' ids with `end_id` behind them, cut at `capacity`:
    `doc_id`, `piece`, `start`, `length`, `ids`, `ids_crc32`, and where they were
    made: `shard`, and `place` among the shard's pieces of that length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = BlankSplitting.shared(tokenizer)
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                rows, ids = [], []
                for doc_id, raw in zip(batch.column(0)[at : at + len(part)].to_pylist(), words.encode(part, end_id), strict=True):
                    tokens = np.frombuffer(raw, words.kind).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        own = tokens[start : start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own), shard, seen[len(own)]))
                        ids.append(own)
                        seen[len(own)] += 1
                at += len(part)
                numbers = np.array([row[1:] for row in rows], np.int64).reshape(-1, 6)
                offsets = np.concatenate([[0], np.cumsum(numbers[:, 2])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0] for row in rows], pa.int64()), pa.array(numbers[:, 0].astype(np.int32)), *(pa.array(x) for x in numbers[:, 1:].T),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "shard", "place", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, shard bigint, place bigint, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, **columns) -> DataFrame:
    """One row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `ids_crc32`,
    and its place: `sequence_id`, `offset`.

    Only documents above `capacity` tokens are cut. Null and empty texts are
    `end_id` alone; repeated rows are packed each; an empty table gives no rows.
    """
    made = saved(pieces(docs, tokenizer, capacity, end_id, **columns), "pieces")
    by_shard = made.groupBy("shard", "length").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = Plan(counts, capacity).arrays()
    shared = docs.sparkSession.sparkContext.broadcast(runs)
    # A piece's number among all of its length: those of earlier shards, and its place in its own.
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = by_shard.select("shard", "length", earlier.alias("earlier"))

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def find(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            run = shared.value[int(length[own[0]])]
            first, start, each, at = run[np.searchsorted(run[:, 0], number[own], "right") - 1].T
            sequence[own] = start + (number[own] - first) // each
            offset[own] = at + (number[own] - first) % each * length[own]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    return (made.join(numbered, ["shard", "length"])
            .withColumn("at", find("length", F.col("earlier") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset"))
