"""Secrets, token files, packing, benchmark passages and archives against brute force."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import random
import time
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tapewatch.llm import decontaminate, packing, secret_scan, token_files, warc
from tapewatch.llm.tokens import BlankSplitting
from tapewatch.session import fresh_work_dir

# Texts made up for the tests, credentials included.
ODD = [None, "", " \n\t", "One two.", "é́ ß Σς İ 'S don't", "a b c\x01d \x01", "<|endoftext|> x", "x" * 5000, "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "n") for i, text in enumerate(ODD)] + [(3, "One two.", "n"), (None, "no id here", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_encoded_apart_are_the_texts_tokens(tokenizer):
    own, whole = BlankSplitting(tokenizer), Tokenizer.from_str(tokenizer)
    for text, raw in zip(ODD, own.encode(ODD), strict=True):
        assert list(memoryview(raw).cast("H")) == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd_docs, tokenizer):
    path = fresh_work_dir(spark, "test-tokens")
    token_files.write_token_files(odd_docs, path, tokenizer, end_id=2, ids_per_file=1000)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    ids = [row.doc_id for row in rows]
    assert ids == [None, 0, 1, 2, 3, 3, *range(4, len(ODD))]
    whole, start = Tokenizer.from_str(tokenizer), 0
    for row in rows:
        text = "no id here" if row.doc_id is None else ODD[row.doc_id]
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert list(memoryview(row.ids).cast("I")) == expected
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(row.ids))
        start += len(expected)


def test_token_files_of_an_empty_table(spark, odd_docs, tokenizer):
    assert token_files.token_file_digests(odd_docs.where("false"), tokenizer, 2).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, tokenizer, capacity=64, end_id=0).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id] += row.length
        assert row.length == len(row.ids) and row.start == 64 * row.piece
    whole = Tokenizer.from_str(tokenizer)
    assert documents[8] == 3001 and documents[3] == 2 * (1 + len(whole.encode("One two.").ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(odd_docs.where("false"), tokenizer).count() == 0


def test_packing_pairs_large_pieces_and_fills_the_gaps():
    assert packing.Plan({6: 2, 4: 2, 5: 2}, 10).sequences == 3
    assert packing.Plan({7: 3, 3: 2, 1: 1}, 10).sequences == 3
    assert packing.Plan({}, 10).sequences == 0


def brute_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        for at in range(len(item) - size + 1) if item else []:
            for start in range(len(own) - size + 1):
                if own[start : start + size] == item[at : at + size]:
                    hit.update(range(start, start + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [16 << 20, 60])
def test_benchmark_passages(spark, block_chars):
    long = " ".join(f"w{i}" for i in range(25))
    items = [(1, long), (2, "lone"), (10, "two words"), (3, None), (4, "... !"), (5, "ab " * 12), (6, long), (7, "é1 ü2 two words w3")]
    texts = [None, "", long, f"x {long[:40]}", f"{long} {long} lone", "Two-WORDS two", "ab " * 11 + "c", "lone", "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w14 É1 é1 ü2 TWO words W3",
             "two words " * 400, "clean text"]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)] + [(2, long, 5)], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination(docs, benchmark, block_chars=block_chars).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_contamination(texts[row.doc_id], items)
        assert row.contaminated == (row.n_hit > 0)
    clean = decontaminate.remove_contaminated(docs, benchmark, block_chars=block_chars)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {row.doc_id for row in rows if not row.n_hit}


def test_longest_match_is_reported_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b {text} c")], "doc_id long, text string")
    (row,) = decontaminate.contamination(docs, spark.createDataFrame([("q", text)], "item_id string, text string")).collect()
    assert [tuple(match) for match in row.matches] == [("q", 0, 2, 30)]


def brute_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, secret_scan.KINDS[kind], end) for start, kind, end in sorted(found)]


def test_secrets_of_known_form(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [None, "", "secret:token:abcdefgh1", "é😀 token = \"" + key + "\" token=token=abcdefgh", "AKIA" + "X" * 12 + " AKIAshort AKIAAKIA" + "7" * 9, key * 3 + "g" + key,
             "PASSWORD : 'longenough' api_key=short apikey=" + "a" * 40, "plain words only " * 500]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, known int")
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(x) for x in row.secrets if x.kind != "random"] == brute_secrets(texts[row.doc_id] or "")
    assert secret_scan.find_secrets(docs.where("false")).count() == 0


def test_random_strings_are_told_from_names(spark):
    random = [base64.b64encode(hashlib.sha256(b"made up %d" % i).digest()).decode().rstrip("=") for i in range(200)]
    names = [f"section_{i}/introduction-to-the-annual-report-of-the-committee_{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, f"see {value} there") for i, value in enumerate(random + names)], "doc_id long, text string")
    found = {row.doc_id for row in secret_scan.find_secrets(docs).collect() if row.secrets}
    assert len([i for i in found if i < 200]) > 190 and len([i for i in found if i >= 200]) < 5


def test_random_values_after_an_equals_sign(spark):
    # Credentials made up for the test.
    keys = [base64.b64encode(hashlib.sha256(b"made up %d" % i).digest()).decode() for i in range(90)]
    forms = ["PRIVATE_KEY={}", "AccountName=a;AccountKey={};", "https://a.example/b?v=1&sig={}&x=2"]
    values = [key.translate(str.maketrans("+/", "-_")).rstrip("=") if i % 3 == 2 else key for i, key in enumerate(keys)]
    texts = [forms[i % 3].format(value) for i, value in enumerate(values)]
    names = [f"page=section_{i}/introduction-to-the-annual-report-of-the-committee_{i}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts + names)), "doc_id long, text string")
    found = {row.doc_id: [row_text[x.start : x.end] for x in row.secrets] for row in secret_scan.find_secrets(docs).collect() for row_text in [(texts + names)[row.doc_id]]}
    for form in range(3):
        assert sum(found[i] == [values[i].rstrip("=")] for i in range(form, 90, 3)) >= 27
    assert sum(bool(found[i]) for i in range(90, 180)) < 5


def test_archives_round_trip(spark):
    pages = [(i, f"http://a.example/{i}", f"<html><title>Page {i}</title><body>{'same text ' * 30}{i % 7}</body></html>") for i in range(60)]
    pages += [(100, None, None), (101, "http://b.example/ x", ""), (102, "u", "é" * 100_000), (102, "u", "é" * 100_000), (103, "u", "é" * 100_000), (None, "u", "alone")]
    docs = spark.createDataFrame([(*page, 0) for page in pages], "page_id long, url string, html string, sha1 int")
    path = fresh_work_dir(spark, "test-warc")
    warc.write_archives(docs, path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(pages)
    largest = defaultdict(int)
    for page_id, _, html in pages:
        largest[html or ""] = max(largest[html or ""], page_id or 0)
    text = {page_id: html or "" for page_id, _, html in pages}
    for row in rows:
        html = text[row.page_id].encode()
        assert (row.payload_bytes, row.payload_digest) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        response = row.page_id is None or largest[text[row.page_id]] == row.page_id
        assert (row.record_type, row.refers_to) == (("response", None) if response else ("revisit", largest[text[row.page_id]]))
        assert row.payload == (html if response else None)
    assert warc.archive_round_trip(docs.where("false")).count() == 0


def test_archive_files_are_bounded_and_each_has_the_dictionary(spark):
    rng = random.Random(9)
    pages = [(i, "u", "<html><body>shared start of all pages " + "".join(rng.choices("abcdefghij", k=3000))) for i in range(200)]
    path = fresh_work_dir(spark, "test-warc-files")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, dictionary_bytes=4096, file_bytes=40_000)
    files = [bytes(row.content) for row in spark.read.format("binaryFile").load(path).collect()]
    assert len(files) >= 5 and max(map(len, files)) < 45_000
    assert {file[:4] for file in files} == {bytes([0x5D, 0x2A, 0x4D, 0x18])}
    assert {row.page_id: row.payload.decode() for row in warc.read_archives(spark, path).collect()} == {page_id: html for page_id, _, html in pages}


def test_the_dictionary_is_in_the_first_frame():
    content = warc.dictionary_frame(b"any bytes") + warc.FILE_END.encode()
    assert content[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18]) and list(warc.read_records(warc.FILE_END.encode())) == []


def test_many_secrets_take_linear_time_and_short_names_are_none(spark):
    # Made-up credentials and names.
    names = "user_profile_page_v2 http2-prior-knowledge-flag Boeing737-800NG-parts-list"
    docs = spark.createDataFrame([(1, "token=abcdefgh " * 40_000), (2, names)], "doc_id long, text string")
    started = time.monotonic()
    found = {row.doc_id: row.secrets for row in secret_scan.find_secrets(docs).collect()}
    assert time.monotonic() - started < 60
    assert [(x.start, x.end) for x in found[1]] == [(15 * i, 15 * i + 14) for i in range(40_000)] and found[2] == []
