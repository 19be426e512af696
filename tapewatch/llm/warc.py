"""Web pages as WARC archives compressed with a shared Zstandard dictionary.

Small records compress badly on their own and well with a dictionary of what
they share. The dictionary is trained on records of the archive and stands in
the file's first frame, which plain decoders skip; each record is a frame of
its own, so one can be read without the others. A payload that several pages
have is stored once; the other pages are revisits of it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.binary_files import read_binary, write_binary
from tapewatch.llm.work import hashed_sample
from tapewatch.session import fresh_work_dir

#: Skippable frames: one that holds the dictionary, and an empty one that ends a file.
DICTIONARY_MAGIC = 0x184D2A5D
FILE_END = "P*M\x18\x00\x00\x00\x00"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes | None, refers_to: int | None, digest: str, size: int, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit of `refers_to`."""
    revisit = payload is None
    block = RESPONSE_HEAD + (payload or b"")
    target = "".join((url or "").split())
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target or 'about:blank'}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []),
        f"X-Payload-Length: {size}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, names in lower case, and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in head.decode("utf-8").split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def read_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at) if len(content) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        one = decoder.decompressobj()
        parts, end = [], at
        while not one.eof and end < len(content):
            parts.append(one.decompress(content[end : end + (1 << 16)]))
            end += 1 << 16
        if not one.eof:
            raise ValueError(f"the record at byte {at} is cut short")
        at = min(end, len(content)) - len(one.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, rows: int, size: int, date: str, characters: int = 1 << 17) -> bytes:
    """From about `rows` pages, chosen by a hash of their ids, with at most
    `characters` of each. No dictionary if they are too few or too small to train one."""
    some = hashed_sample(pages, "page_id", rows).select("page_id", "url", F.substring("html", 1, characters).alias("html")).collect()
    samples = []
    for row in some:
        payload = row.html.encode("utf-8", "replace")
        samples.append(page_record(row.page_id, row.url, payload, None, payload_digest(payload), len(payload), date))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", sample_rows: int = 1000,
                   dictionary_bytes: int = 64 << 10, level: int = 6, file_bytes: int = 32 << 20) -> None:
    """Write a record for each page (`page_id`, `url`, `html`) to archives in
    `path`. A file ends with the record that takes it to `file_bytes`.

    Of pages with equal payloads the one with the largest id is the response
    and the others revisit it; rows that repeat that id are responses too. A
    null html is an empty payload, and pages without an id don't revisit each
    other. An empty table gives archives without records.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.withColumn("sha1", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    # Only payloads that several pages have take part; one may have a third of all pages, which adaptive execution splits.
    shared = keyed.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    dictionary = train_dictionary(rows, sample_rows, dictionary_bytes, date)
    joined = keyed.join(shared, "sha1", "left").select(
        "page_id", "url", "sha1", F.octet_length("html").alias("size"),
        F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")).alias("refers_to"),
        F.when(F.col("refers_to").isNull() | F.col("page_id").isNull() | (F.col("refers_to") == F.col("page_id")), F.col("html")).alias("html"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level, dict_data=known)
        head = dictionary_frame(dictionary) if dictionary else b""
        part, size = [head], len(head)
        for batch in batches:
            for page_id, url, sha1, length, refers_to, html in zip(*batch.columns, strict=True):
                payload = html.as_py()
                digest = base64.b32encode(sha1.as_py()).decode()
                record = page_record(page_id.as_py(), url.as_py(), None if payload is None else payload.encode(), refers_to.as_py(), digest, length.as_py(), date)
                part.append(encoder.compress(record))
                size += len(part[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(part)], pa.binary())], names=["archive"])
                    part, size = [head], len(head)
        if len(part) > 1:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(part)], pa.binary())], names=["archive"])

    write_binary(joined.mapInArrow(records, "archive binary"), path, FILE_END, rows_per_file=1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: `page_id`, `url`, `record_type`, `refers_to`,
    `payload_bytes` and `payload_digest` of the full payload, and `payload` (null
    for revisits). A response whose payload doesn't have its digest is an error."""
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def page(name: str | None) -> int | None:
        number = name.removeprefix("<urn:page:").removesuffix(">") if name else ""
        return int(number) if number else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in read_records(content.as_py()):
                    fields, payload = parse_record(record)
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{fields['warc-record-id']}: its payload isn't the one that was archived")
                    rows.append((page(fields["warc-record-id"]), fields["warc-target-uri"], kind, page(fields.get("warc-refers-to")),
                                 len(payload) if kind == "response" else int(fields["x-payload-length"]), digest, payload if kind == "response" else None))
                    size += len(record)
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return read_binary(spark, path).select("content").mapInArrow(parse, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive the pages, read the archives back, and describe each page's record."""
    path = fresh_work_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
