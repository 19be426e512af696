"""The operators applied to whole tables, `(spark, tables_dir) -> DataFrame`,
with results reduced to ids, counts and checksums."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm import byte_bpe, decontaminate, language, near_duplicates, packing, pii, quality, secret_scan, token_files, toxicity, warc
from tapewatch.llm.tokens import read_tokenizer
from tapewatch.session import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_text(spark: SparkSession, folder: str | None = None) -> str:
    """The tokenizer's definition, from `folder` or else the one that the
    environment variable TOKENIZER_DIR names."""
    return read_tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


@lru_cache
def surrogate_key() -> bytes:
    """The key of surrogates: the environment variable SURROGATE_KEY, or else one
    drawn for this process, whose surrogates no other run repeats."""
    return os.environ["SURROGATE_KEY"].encode() if os.environ.get("SURROGATE_KEY") else os.urandom(32)


def share_of(key: str, parts: int):
    """In which of so many parts a row falls, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(-1))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by known form, and all places."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))

    def written(column):
        return F.concat_ws(",", F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"), count("random"))


def surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with personal data replaced."""
    return pii.replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key())


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and number of links."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-id files written and read back: each document's place and checksum."""
    return token_files.token_file_digests(read_table(spark, tables_dir, "documents"), tokenizer_text(spark), end_id=2)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece of a document and its place in a sequence of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_text(spark)).drop("ids")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a third of the documents teach nothing."""
    docs = read_table(spark, tables_dir, "documents")
    part = share_of("doc_id", 3)
    found = language.identify_languages(docs, docs.where(part.isin(0, 2)))
    return found.select("doc_id", (part == 1).alias("held_out"), "lang_pred", "score", "accepted")


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages archived and read back: each page's record."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the labels teach nothing."""
    labels = read_table(spark, tables_dir, "labels")
    part = share_of("doc_id", 5)
    found = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels.where(part > 0))
    return found.select("doc_id", (part == 0).alias("held_out"), "score", "predicted", "evidence")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rule counts and whether it is kept."""
    found = quality.judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")


def byte_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each document's byte-level tokens, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    encoded = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
