"""Byte-level BPE over whole texts, each distinct word of the corpus encoded once.

A tokenizer of this kind first splits a text by a pattern and then encodes each
match on its own. So texts are cut into words here, and blocks of documents are
kept as a list of distinct words and the place of each in the texts. The words
are shuffled by a hash, which brings every copy of a word to one task; their ids
go back to the blocks and are put in order by place. Decoding looks each id's
bytes up in the vocabulary.
"""

from __future__ import annotations

import base64
import pickle
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabularies used here split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and signs of a block of documents; a longer document is a block of its own.
BLOCK_CHARS = 8 << 20
#: Words put together, and documents decoded, at once inside a task; bounds its memory.
SLICE_WORDS, SLICE_DOCS = 1 << 20, 500
#: Words that a worker remembers; beyond that it starts again.
REMEMBERED = 2_000_000
#: Stands between words, as it never occurs in UTF-8.
BETWEEN = b"\xff"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: each token's bytes and its id."""
    lines = (row.value.split() for row in spark.read.text(path).collect() if row.value.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pressed(numbers: array) -> bytes:
    """32-bit numbers compressed, with bytes of equal weight next to each other."""
    return len(numbers).to_bytes(4, "little") + pa.compress(np.frombuffer(numbers, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def released(content: bytes) -> np.ndarray:
    """The numbers again."""
    size = 4 * int.from_bytes(content[:4], "little")
    planes = np.frombuffer(pa.decompress(content[4:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1)


def join_words(words: Iterable[bytes]) -> bytes:
    """Words in one piece, compressed."""
    content = BETWEEN.join(words)
    return len(content).to_bytes(4, "little") + pa.compress(content, "zstd", asbytes=True)


def split_words(content: bytes) -> list[bytes]:
    """The words again; none if there were none, as no word is empty."""
    size = int.from_bytes(content[:4], "little")
    return pa.decompress(content[4:], size, "zstd", asbytes=True).split(BETWEEN) if size else []


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Block:
    """Documents as the numbers of their words."""

    def __init__(self):
        self.words, self.places, self.doc_ids, self.ends, self.chars = Numbered(), array("I"), [], [], 0

    def add(self, doc_id: int | None, text: str, split) -> None:
        self.places.extend(map(self.words.__getitem__, split(text)))
        self.doc_ids.append(doc_id)
        self.ends.append(len(self.places))
        self.chars += len(text)

    def packed(self) -> bytes:
        return pickle.dumps((join_words(map(str.encode, self.words)), pressed(self.places), self.doc_ids, self.ends))


def unpacked(block: bytes) -> tuple[list[bytes], np.ndarray, list[int | None], np.ndarray]:
    """A block's words, the word at each place, the documents' ids and where each ends."""
    words, places, doc_ids, ends = pickle.loads(block)
    return split_words(words), released(places), doc_ids, np.array(ends, np.int64)


def by_part(words: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' order by the part that their hash gives, and where each part ends."""
    part = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % parts
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))


def word_blocks(docs: DataFrame, pattern: str, block_chars: int) -> DataFrame:
    """Blocks of consecutive documents: `block`, a number, and `content`."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        split, number, block = regex.compile(pattern).findall, TaskContext.get().partitionId() << 32, Block()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([block.packed()], pa.binary())], names=["block", "content"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                block.add(doc_id.as_py(), text.as_py() or "", split)
                if block.chars >= block_chars:
                    yield row()
                    number, block = number + 1, Block()
        if block.doc_ids:
            yield row()

    return docs.mapInArrow(cut, "block bigint, content binary")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's `doc_id`, `n_tokens` and `ids` (little-endian 32 bits each),
    as the tiktoken library encodes it without special tokens.

    Null and empty texts have no tokens. Rows with a null or repeated id stay
    rows of their own; other columns are left out. An empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0), batch.column(1), strict=True):
                found = unpacked(content.as_py())[0]
                order, ends = by_part(found, parts)
                lists = [[found[i] for i in some] for some in np.split(order, ends[:-1])]
                some = [part for part, words in enumerate(lists) if words]
                yield pa.RecordBatch.from_arrays([pa.array([number.as_py()] * len(some), pa.int64()), pa.array(some, pa.int32()),
                                                  pa.array([join_words(lists[part]) for part in some], pa.binary())], names=["block", "part", "words"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, array] = {}
        for batch in batches:
            counts, ids = [], []
            for row in batch.column(2):
                found = []
                for word in split_words(row.as_py()):
                    if (code := known.get(word)) is None:
                        code = known[word] = array("I", encoding.encode_ordinary(word.decode()))
                    found.append(code)
                counts.append(pressed(array("I", map(len, found))))
                ids.append(pressed(array("I", chain.from_iterable(found))))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                                             names=["block", "part", "sizes", "ids"])

    def reassemble(blocks: pa.Table, codes: pa.Table) -> pa.Table:
        found, places, doc_ids, ends = unpacked(blocks["content"][0].as_py())
        codes = codes.sort_by("part")
        sizes = 4 * np.concatenate([np.zeros(0, np.int64), *map(released, codes["sizes"].to_pylist())])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        by_word = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(released(x).tobytes() for x in codes["ids"].to_pylist()))])
        order, _ = by_part(found, parts)
        place_of = np.empty(len(order), np.int64)
        place_of[order] = np.arange(len(order))
        text = b"".join(joined(by_word.take(pa.array(place_of[places[at : at + SLICE_WORDS]]))) for at in range(0, len(places), SLICE_WORDS))
        # The ids up to each word's end, and so up to each document's.
        until = np.concatenate([[0], np.cumsum(sizes[place_of[places]])])[np.concatenate([[0], ends])]
        ids = pa.array([text[start:end] for start, end in zip(until[:-1], until[1:], strict=True)], pa.binary())
        return pa.table([pa.array(doc_ids, pa.int64()), pa.array(np.diff(until) // 4), ids], names=["doc_id", "n_tokens", "ids"])

    # One shuffle serves both the words' way out and the join with their ids.
    blocks = word_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), pattern, block_chars).repartition("block")
    codes = blocks.mapInArrow(words, "block bigint, part int, words binary").repartition("part").mapInArrow(
        encode, "block bigint, part int, sizes binary, ids binary")
    return blocks.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(reassemble, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """`encoded` with the bytes that its ids stand for as column `name`; null
    ids give null. An id that the vocabulary lacks is an error."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = encoded.withColumn(name, F.lit(b"")).schema

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: list[bytes | None] = [None] * (max(vocabulary.value.values(), default=-1) + 1)
        for token, rank in vocabulary.value.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCS):
                some = batch.slice(at, SLICE_DOCS)
                texts = [None if ids is None else joined(table.take(pa.array(np.frombuffer(ids, "<u4")))) for ids in some[ids_col].to_pylist()]
                columns = [pa.array(texts, pa.binary()) if field == name else some[field] for field in schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return encoded.mapInArrow(decode, schema)


def joined(tokens: pa.LargeBinaryArray) -> bytes:
    """The tokens' bytes in one piece."""
    if tokens.null_count:
        raise ValueError("the vocabulary lacks an id of this text")
    return tokens.buffers()[2].to_pybytes() if len(tokens) else b""
