"""Write pages to web archives (WARC 1.1, ISO 28500) and read archives into records.

Reads and writes use Spark's built-in file sources, so they work on any file system that Spark
supports, and failed or retried tasks leave no partial or duplicate archives.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.execution import materialize
from ledgerlake.operators.skew import (
    compute_salt,
    salt_bitmap_agg,
    broadcast_or_salted_join,
)

# WARC format constants.
VERSION = "WARC/1.1"
LINE_END = "\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """
    archive string, position long, record_id string, record_type string, target_uri string,
    captured_at string, concurrent_to array<string>, refers_to string, content_type string,
    http_head string, payload binary, payload_bytes long, payload_digest string, fault string"""

BATCH_BYTES = 1 << 23


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 28,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives to a new ``output_dir``.

    Each page produces a request, a response and a metadata record holding its id and URL as JSON.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) gets the response, and the others get a revisit record that references it.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows are
    all written, with the same record ids. ``captured_at`` is a UTC timestamp such as
    ``2025-06-30T00:00:00Z``, and ``archive_bytes`` roughly limits an archive's uncompressed size.
    """
    captures = _prepare_captures(pages)
    payloads = materialize(
        captures.groupBy("digest", "size").agg(
            when(count("*") > 1, F.min("capture")).alias("original"), salt_bitmap_agg()
        )
    )
    (mean_size,) = payloads.agg(avg("size")).first()
    duplicate_payloads = (
        payloads.where(col("size") >= min_revisit_bytes).drop("size").dropna()
    )
    records = concat_ws(
        RECORD_END,
        _build_request_record(captured_at),
        _build_response_record(captured_at),
        _build_metadata_record(captured_at),
    )
    options = {
        "maxRecordsPerFile": max(1, int(archive_bytes / ((mean_size or 0) + 1024))),
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = (
        broadcast_or_salted_join(captures, duplicate_payloads, ["digest"])
        .select(records)
        .write.options(**options)
    )
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.gz`` and ``*.warc`` files in ``input_dir``, returning one row per record.

    An HTTP message is split into ``http_head`` and the raw ``payload``; any other block is treated
    entirely as payload. ``payload_digest`` is the SHA-256 of the payload as read. A record that is
    truncated, lacks a length or fails its declared SHA-256 is flagged in ``fault``, and parsing
    resumes at the next record. Gzipped archives of any size are streamed; uncompressed ones are
    loaded into memory. Corrupt gzip data fails the job unless
    ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    # Gzip files are not splittable, so a single task receives all of a file's chunks in order.
    gzip_chunks = spark.read.text(
        input_dir, lineSep=RECORD_END, pathGlobFilter="*.gz"
    ).select(
        "_metadata.file_path",
        concat(col("value").cast("binary"), lit(RECORD_END.encode())),
    )
    uncompressed_files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for archive, chunks in groupby(rows, key=lambda row: row[0]):
            stream = io.BufferedReader(_ChunkStream(chunk for _, chunk in chunks))
            for records in _batch_records(parse_records(stream, archive)):
                yield pa.RecordBatch.from_pylist(records, schema)

    return gzip_chunks.union(uncompressed_files).mapInArrow(
        parse_partition, RECORD_SCHEMA
    )


def parse_records(stream: io.BufferedIOBase, archive: str) -> Iterator[dict]:
    """Yield the records of an uncompressed archive as dicts matching ``RECORD_SCHEMA``."""
    version_lines = (line for line in stream if line.startswith(b"WARC/"))
    for position, _ in enumerate(version_lines):
        headers = _read_headers(stream)
        get_first_header = dict(reversed(headers)).get
        length = get_first_header("content-length", "")
        block = _read_block(stream, int(length)) if length.isdecimal() else b""
        http_head, payload = None, block
        if get_first_header("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(RECORD_END.encode())
            http_head = head.decode("latin-1")
        digest = hashlib.sha256(payload).hexdigest()
        algorithm, _, expected_digest = get_first_header(
            "warc-payload-digest", ""
        ).partition(":")
        is_hex_sha256 = algorithm == "sha256" and len(expected_digest) == len(digest)
        should_verify = is_hex_sha256 and get_first_header("warc-type") != "revisit"
        if not length.isdecimal():
            error = "no length"
        elif len(block) < int(length):
            error = "truncated"
        else:
            error = (
                "wrong digest"
                if should_verify and expected_digest.lower() != digest
                else None
            )
        yield {
            "archive": archive,
            "position": position,
            "record_id": get_first_header("warc-record-id"),
            "record_type": get_first_header("warc-type"),
            "target_uri": get_first_header("warc-target-uri"),
            "captured_at": get_first_header("warc-date"),
            "concurrent_to": [
                value for name, value in headers if name == "warc-concurrent-to"
            ],
            "refers_to": get_first_header("warc-refers-to"),
            "content_type": get_first_header("content-type"),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "fault": error,
        }


class _ChunkStream(io.RawIOBase):
    """A read-only file-like wrapper around an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_headers(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    headers = []
    while line := stream.readline().decode(errors="replace").rstrip(LINE_END):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}".strip()))
        else:
            name, _, value = line.partition(":")
            headers.append((name.lower(), value.strip()))
    return headers


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read in chunks so that an invalid length cannot allocate more memory than the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, size_bytes = [], 0
    for record in records:
        batch.append(record)
        size_bytes += record["payload_bytes"] + 1024
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _prepare_captures(pages: DataFrame) -> DataFrame:
    page_payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).alias("payload")
    )
    page_payloads = page_payloads.withColumn("digest", sha2("payload", 256))
    metadata_json = to_json(struct("page_id", "url"))
    # Whitespace and control characters would break the record's header lines.
    uri = coalesce(regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), lit("about:blank"))
    capture_key = concat(metadata_json, "digest")
    capture = struct(
        isnull("page_id"), "page_id", capture_key.alias("name"), uri.alias("uri")
    )
    return page_payloads.select(
        capture.alias("capture"),
        metadata_json.alias("details"),
        "payload",
        "digest",
        octet_length("payload").alias("size"),
        compute_salt("page_id", "url"),
    )


def _build_request_record(captured_at: str) -> Column:
    url_pattern = r"//(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
    host, path = (regexp_extract("capture.uri", url_pattern, group) for group in (1, 2))
    block = concat(
        lit("GET /"), path, _format_headers(lit(" HTTP/1.1"), {"Host": host})
    )
    headers = {
        "WARC-Concurrent-To": _record_id("reply"),
        "Content-Type": lit("application/http; msgtype=request"),
    }
    return _build_record(
        lit("request"), _record_id("request"), captured_at, headers, block
    )


def _build_response_record(captured_at: str) -> Column:
    is_revisit = col("original.name") != col("capture.name")
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    body = when(is_revisit, "").otherwise(col("payload"))
    headers = {
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("reply", "original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    record_type = when(is_revisit, "revisit").otherwise("response")
    block = concat(_format_headers(lit("HTTP/1.1 200 OK"), http_headers), body)
    return _build_record(record_type, _record_id("reply"), captured_at, headers, block)


def _build_metadata_record(captured_at: str) -> Column:
    headers = {
        "WARC-Concurrent-To": _record_id("reply"),
        "Content-Type": lit("application/json"),
    }
    block = col("details")
    return _build_record(
        lit("metadata"), _record_id("metadata"), captured_at, headers, block
    )


def _build_record(
    record_type: Column,
    record_id: Column,
    captured_at: str,
    headers: dict[str, Column],
    block: Column,
) -> Column:
    common_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("capture.uri"),
    }
    all_headers = common_headers | headers | {"Content-Length": octet_length(block)}
    return concat(_format_headers(lit(VERSION), all_headers), block)


def _format_headers(start_line: Column, headers: dict[str, Column]) -> Column:
    """Format the start line, one line per non-null header, and a terminating blank line."""
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return concat_ws(LINE_END, start_line, *header_lines, lit(LINE_END))


def _record_id(role: str, capture_col: str = "capture") -> Column:
    """Build a deterministic UUID from the page and role, so task retries write the same records."""
    hex_digest = md5(concat(lit(role), f"{capture_col}.name"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-a$4-$5>")
