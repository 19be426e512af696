"""Removing benchmark passages from training text.

Each slice of the training text gets a suffix array: the positions of its words
in the order of the words that follow. Every suffix of a benchmark item is then
found by binary search, with all places where the slice has its first ten words;
matches that continue each other are joined into the longest verbatim ones.

A suffix can only match if its first two words follow each other in some item.
The array leaves the others out, which keeps it a small part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.work import saved, text_slices

#: A-Z in lower case; all other ASCII but digits and a-z separates words.
FOLD = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c + 32 if 64 < c < 91 else c for c in range(256))
MATCHES = "array<struct<item_id:string,item_start:int,start:int,length:int>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


class Suffixes:
    """All suffixes of benchmark items that begin a window: `window` words, or
    the whole of a shorter item."""

    def __init__(self, texts: list[str | None], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        words = [[self.number.setdefault(word, len(self.number) + 1) for word in words_of(text)] for text in texts]
        rows = [(item, at, own[at : at + window]) for item, own in enumerate(words) for at in range(max(1, len(own) - window + 1)) if own]
        self.item = np.array([row[0] for row in rows], np.int32)
        self.at = np.array([row[1] for row in rows], np.int32)
        self.length = np.array([len(row[2]) for row in rows], np.int32)
        self.low = self.keys([row[2] + [0] * (window - len(row[2])) for row in rows])
        self.high = self.keys([row[2] + [-1] * (window - len(row[2])) for row in rows])
        self.alone = np.zeros(len(self.number) + 1, bool)
        self.alone[[row[2][0] for row in rows if len(row[2]) == 1]] = True
        self.pairs = np.zeros(1 << max(22, (16 * len(rows)).bit_length()), bool)
        self.pairs[self.pair(*np.array([row[2][:2] for row in rows if len(row[2]) > 1], np.int64).reshape(-1, 2).T)] = True

    def keys(self, rows) -> np.ndarray:
        """Rows of word numbers as byte strings that sort alike."""
        return np.ascontiguousarray(np.array(rows, np.int64).reshape(-1, self.window).astype(">u4")).view(f"S{4 * self.window}").reshape(-1)

    def pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 0x9E3779B1 + second) & (len(self.pairs) - 1)

    def matches(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word counts of the texts, and the matches, a row each: text, item,
        item's word, text's word, words."""
        split = [words_of(text) for text in texts]
        lengths = np.array([len(words) for words in split], np.int64)
        known = self.number.get
        # A zero behind each text, which no item has, ends its suffixes there.
        flat = np.fromiter((known(word, 0) for words in split for word in (*words, b"")), np.int64, int((lengths + 1).sum()))
        flat = np.concatenate([flat, np.zeros(self.window, np.int64)])
        starts = np.cumsum(lengths + 1) - lengths - 1
        place = np.flatnonzero(self.alone[flat[:-1]] | self.pairs[self.pair(flat[:-1], flat[1:])] & (flat[:-1] > 0) & (flat[1:] > 0))
        place = place[place < len(flat) - self.window]
        if not len(place) or not len(self.item):
            return lengths, np.zeros((0, 5), np.int64)
        keys = self.keys(flat[place[:, None] + np.arange(self.window)])
        array = np.argsort(keys, kind="stable")
        ordered = keys[array]
        first, last = np.searchsorted(ordered, self.low, "left"), np.searchsorted(ordered, self.high, "right")
        times = last - first
        suffix = np.repeat(np.arange(len(times)), times)
        found = place[array[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]]
        text = np.searchsorted(starts, found, "right") - 1
        rows = np.column_stack([text, self.item[suffix], self.at[suffix], found - starts[text], self.length[suffix]])
        return lengths, self.joined(rows)

    @staticmethod
    def joined(rows: np.ndarray) -> np.ndarray:
        """Windows one word further in both the item and the text are one match."""
        if not len(rows):
            return rows
        shift = rows[:, 3] - rows[:, 2]
        rows = rows[np.lexsort((rows[:, 3], shift, rows[:, 1], rows[:, 0]))]
        shift = rows[:, 3] - rows[:, 2]
        new = np.append(True, (np.diff(rows[:, 3]) != 1) | (np.diff(shift) != 0) | (np.diff(rows[:, 1]) != 0) | (np.diff(rows[:, 0]) != 0))
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(rows)) - 1
        out = rows[begin]
        out[:, 4] = rows[end, 3] + rows[end, 4] - out[:, 3]
        return out


def matches_in(suffixes: Broadcast, text_col: str) -> Column:
    """Struct of a text's `n_words` and `matches` with the items of `suffixes`."""

    @arrow_udf(f"struct<n_words:bigint,matches:{MATCHES}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, own = suffixes.value
        for texts in batches:
            parts = [(part, *own.matches(part)) for part in text_slices(texts)]
            words = np.concatenate([lengths for _, lengths, _ in parts]) if parts else np.zeros(0, np.int64)
            each = [np.bincount(rows[:, 0], minlength=len(part)) for part, _, rows in parts]
            offsets = np.concatenate([[0], *each]).cumsum().astype(np.int32)
            rows = np.concatenate([rows for _, _, rows in parts]) if parts else np.zeros((0, 5), np.int64)
            fields = [ids.take(pa.array(rows[:, 1])), *(pa.array(column.astype(np.int32)) for column in rows[:, 2:].T)]
            found = pa.StructArray.from_arrays(fields, names=["item_id", "item_start", "start", "length"])
            yield pa.StructArray.from_arrays([pa.array(words), pa.ListArray.from_arrays(pa.array(offsets), found)], names=["n_words", "matches"])

    return find.asNondeterministic()(text_col)


def benchmark_blocks(benchmark: DataFrame, window: int, block_chars: int) -> Iterator[Broadcast]:
    """The benchmark's suffixes, broadcast in blocks of about `block_chars` characters."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            (rows["id"].combine_chunks().cast(pa.string()), Suffixes(rows["text"].to_pylist(), window)))


def with_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10, block_chars: int = 16 << 20) -> DataFrame:
    """Each document as `doc` (a struct of its columns), with `n_words` and all
    its longest verbatim `matches`: item, and where in the item and the text.

    A larger benchmark takes several passes, each with one block of it."""
    out = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for number, suffixes in enumerate(benchmark_blocks(benchmark, window, block_chars)):
        before = saved(out, "benchmark-matches") if number else out
        out = (before.select("doc", "matches", matches_in(suffixes, f"doc.{text_col}").alias("found"))
               .select("doc", "found.n_words", F.concat("matches", "found.matches").alias("matches")))
    return out


def words_hit(matches: Column) -> Column:
    """Words inside any match: matches by start, each adding what lies beyond the last."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].cast("long").alias("start"), (m["start"] + m["length"]).cast("long").alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(spans, zero, lambda a, m: F.struct(
        F.greatest(a["end"], m["end"]).alias("end"),
        (a["hit"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(m["start"], a["end"]))).alias("hit")), lambda a: a["hit"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: its id, `n_words`, `n_hit` (words in a passage that an
    item has too), `item_ids` (sorted, once each), `contaminated`, `matches`.

    A passage is ten words, or a shorter item as a whole. Null and empty texts
    have no words, and items without words match nothing. Repeated rows are
    reported each.
    """
    found = with_matches(docs, benchmark, **options)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(F.col(f"doc.{id_col}").alias(id_col), "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("item_ids"),
                        (F.size("matches") > 0).alias("contaminated"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, in all their columns, without any benchmark passage."""
    return (with_matches(docs, benchmark, **options).where(F.size("matches") == 0)
            .select(*(F.col(f"doc.`{name}`") for name in docs.columns)))
