"""Token-id files for training: ids ranked by frequency, in one to four bytes
each, with the byte counts apart from the data.

A file holds blocks. A block is: the magic word, the counts of ranks, documents,
ids and data bytes (little-endian 32 bits), then the ids by rank (32 bits each, in a file's
first block only), the documents' ids (64 bits), a byte each that is 1 if the id
is null, their token counts (32 bits), a control byte for each four ids with two
bits per id (bytes less one), and the ranks' bytes. A line feed follows each
block. The commonest 256 ids of the corpus take one byte, nearly all others two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewatch.llm.binary_files import read_binary, write_binary
from tapewatch.llm.tokens import BlankSplitting, id_kind
from tapewatch.llm.work import saved, text_slices
from tapewatch.session import fresh_work_dir

MAGIC = b"TIDS"
#: Bytes of each of the four ids under a control byte, and which bytes of four 32-bit words they take.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
TAKEN = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit ranks."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    more = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[TAKEN[control]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks again, by looking the control bytes up."""
    words = np.zeros((len(control), 16), np.uint8)
    words[TAKEN[control]] = data
    return words.reshape(-1).view("<u4")[:count]


def encode_block(doc_ids: list[int | None], tokens: list[np.ndarray], rank_of: np.ndarray, by_rank: np.ndarray | None) -> bytes:
    """One block; `by_rank` goes into a file's first."""
    ids = np.concatenate(tokens) if tokens else np.zeros(0, np.uint16)
    control, data = encode_ranks(rank_of[ids])
    table = np.zeros(0, "<u4") if by_rank is None else by_rank.astype("<u4")
    return b"".join([
        MAGIC, np.array([len(table), len(doc_ids), len(ids), len(data)], "<u4").tobytes(), table.tobytes(),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), bytes(x is None for x in doc_ids),
        np.array([len(x) for x in tokens], "<u4").tobytes(), control, data])


def decode_file(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order: id and token ids."""
    at, table = 0, np.zeros(0, "<u4")

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, kind, count, at)
        at += out.nbytes
        return out

    while at < len(content):
        if take("S4", 1)[0] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at - 4}")
        ranks, docs, count, size = take("<u4", 4).tolist()
        table = take("<u4", ranks) if ranks else table
        doc_ids, missing, lengths = take("<i8", docs), take("u1", docs), take("<u4", docs)
        control = take("u1", -(-count // 4))
        data = take("u1", size)
        ids = table[decode_ranks(control, data, count)]
        for doc_id, null, start, end in zip(doc_ids.tolist(), missing, np.cumsum(lengths) - lengths, np.cumsum(lengths), strict=True):
            yield None if null else doc_id, ids[start:end]
        at += 1


def count_file(content: bytes) -> int:
    """The ids in a file, from the blocks' heads."""
    at = total = 0
    while at < len(content):
        ranks, docs, count, size = np.frombuffer(content, "<u4", 4, at + 4).tolist()
        at += 20 + 4 * ranks + 13 * docs + -(-count // 4) + size + 1
        total += count
    return total


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and the text's `ids` with `end_id` behind them, as narrow as the vocabulary allows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = BlankSplitting.shared(tokenizer)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + len(part)], pa.array(words.encode(part, end_id), pa.binary())], names=["doc_id", "ids"])
                at += len(part)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id bigint, ids binary")


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in the whole corpus: `id`, `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                total = _add(total, np.bincount(np.frombuffer(b"".join(batch.column(0)[at : at + 1000].to_pylist()), kind)))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(a), len(b)), np.int64)
    out[: len(a)] += a
    out[: len(b)] += b
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_file: int = 8 << 20, **columns) -> None:
    """Tokenise every document and write the files in ascending `doc_id` order.

    Null ids come first; rows with equal ids are all written, next to each
    other. Null texts are empty: `end_id` alone. An empty table gives no
    documents. Only the table of ranks, as large as the vocabulary at most,
    passes through the driver.
    """
    kind = id_kind(Tokenizer.from_str(tokenizer).get_vocab_size())
    tokens = saved(tokenised(docs, tokenizer, end_id, **columns), "token-ids")
    counts = id_counts(tokens, kind).toPandas().sort_values(["n", "id"], ascending=[False, True])
    by_rank = counts["id"].to_numpy(np.uint32)
    rank_of = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    files = max(1, -(-int(counts["n"].sum()) // ids_per_file))
    tables = docs.sparkSession.sparkContext.broadcast((rank_of, by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of, table = tables.value
        for batch in batches:
            doc_ids, ids, size = [], [], 0
            for doc_id, raw in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(np.frombuffer(raw.as_py(), kind))
                size += len(ids[-1])
                if size >= 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array([encode_block(doc_ids, ids, rank_of, table)], pa.binary())], names=["block"])
                    doc_ids, ids, size, table = [], [], 0, None
            if doc_ids:
                yield pa.RecordBatch.from_arrays([pa.array([encode_block(doc_ids, ids, rank_of, table)], pa.binary())], names=["block"])
                table = None

    # Ties are ordered by content, so that equal ids don't depend on the run.
    order = ["doc_id", "tie"]
    shards = tokens.withColumn("tie", F.xxhash64("ids")).repartitionByRange(files, *order).sortWithinPartitions(*order)
    write_binary(shards.select("doc_id", "ids").mapInArrow(blocks, "block binary"), path, "\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: `doc_id`, `start` (ids of all documents
    before it), `n_tokens`, `ids` (32 bits each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                start, rows, size = 0, [], 0
                for doc_id, ids in decode_file(content.as_py()):
                    rows.append((doc_id, start, len(ids), ids.tobytes(), zlib.crc32(ids.tobytes())))
                    start, size = start + len(ids), size + len(ids)
                    if size >= 1 << 20:
                        yield _rows(file.as_py(), rows)
                        rows, size = [], 0
                yield _rows(file.as_py(), rows)

    def _rows(file: str, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([file] * len(rows), pa.string()), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], names=["file", "doc_id", "place", "n_tokens", "ids", "ids_crc32"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([count_file(x.as_py()) for x in batch.column(1)], pa.int64())], names=["file", "size"])

    found = read_binary(spark, path).mapInArrow(documents, "file string, doc_id bigint, place bigint, n_tokens bigint, ids binary, ids_crc32 bigint")
    # A file's number in its name gives its place; there is one row per file.
    sizes = read_binary(spark, path).mapInArrow(counts, "file string, size bigint")
    before = F.coalesce(F.sum("size").over(Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("int")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("file", before.alias("before"))
    return found.join(starts, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids", "ids_crc32")


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the files, read them back, and return each document's place, size and checksum."""
    path = fresh_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer, end_id)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", "ids_crc32")
