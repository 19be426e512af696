"""Byte-level tokens against the tiktoken library on whole texts."""

from __future__ import annotations

import os

import pytest
import tiktoken

from tapewatch.llm import byte_bpe
from tapewatch.llm.queries import BYTE_RANKS

# Texts made up for the tests.
TEXTS = [None, "", " ", "One two, one two.", "I'll say it's 12½ km\n\n\tfar  away ", "größte Ψυχή 漢字かな 🙂🙂 \x00\x1c\x85 ÿ", "<|endoftext|>", "x" * 30_000, "word " * 9_000, "same", "same"]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "n") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "n"), (None, "no id here", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("block_chars", [1, 5_000, byte_bpe.BLOCK_CHARS])
def test_tokens_are_the_librarys_and_decode_to_the_text(docs, ranks, block_chars):
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks, block_chars=block_chars)
    rows = byte_bpe.decode_documents(encoded, ranks).collect()
    assert sorted(row.doc_id for row in rows if row.doc_id is not None) == sorted([*range(len(TEXTS)), 3])
    for row in rows:
        text = "no id here" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert list(memoryview(row.ids).cast("I")) == ids and row.n_tokens == len(ids)
        assert row.decoded == text.encode()


def test_only_empty_texts_or_none_at_all(docs, ranks):
    empty = byte_bpe.encode_documents(docs.where("text is null or text = ''"), ranks)
    assert [(row.n_tokens, row.ids) for row in empty.collect()] == [(0, b"")] * 2
    assert byte_bpe.encode_documents(docs.where("false"), ranks).count() == 0


def test_an_unknown_id_is_an_error(spark, ranks):
    encoded = spark.createDataFrame([(1, b"\xff\xff\xff\x00")], "doc_id long, ids binary")
    with pytest.raises(Exception, match="out of bounds"):
        byte_bpe.decode_documents(encoded, ranks).collect()
