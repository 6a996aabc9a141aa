"""Indexed WARC 1.1 archives with random access to records.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
payload digest. Readers filter the index and fetch only the matching records. ``shards/*.warc.gz``
are standard WARC files that other tools can read without the index.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.llm import shards
from newsweir.llm.tasks import SLICE_BYTES, Columns, slice_batches
from newsweir.llm.words import sanitize_text
from newsweir.operators.lookups import join_lookup, join_null_safe

_METADATA_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint"
)
INDEX_SCHEMA = f"file string, offset bigint, length bigint, {_METADATA_SCHEMA}"
RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

# Below this payload size, a revisit record saves little space over a full response.
MIN_REVISIT_BYTES = 1000

# WARC requires a target URI; this is the registered URI for a nonexistent resource.
NO_URL = "about:invalid"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_PAYLOAD_BYTES_PER_BATCH = 8 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page and publish the archives and their index to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response`` and the others as ``revisit`` records that reference it and have no
    payload.

    Null HTML becomes an empty payload and a null URL becomes ``NO_URL``. Invalid URL characters are
    percent-encoded. Duplicate rows each get a record, and all rows with the largest id are
    responses. Null ids rank lowest. Empty input produces an empty index. Other columns are ignored.

    Args:
        pages: Rows with an integer ``page_id``, ``url`` and ``html``.
        path: Output directory, published atomically.
        min_revisit_bytes: Minimum payload size for deduplication.
        captured_at: Timestamp for all records. Defaults to the current time.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    with storage.scratch_scope(spark), storage.publishing(spark, path) as staging_path:
        duplicates = storage.materialize(
            payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        records = join_lookup(
            payloads, duplicates, ["digest"], "left", "copies"
        ).select("page_id", "url", F.nullif("original", "page_id"), "digest", "payload")
        write_fn = partial(_write_records, date=date)
        shards.write_shards(records, staging_path, ".warc.gz", write_fn, INDEX_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index at ``path``, one row per record, without opening any archive."""
    return shards.read_index(spark, path, INDEX_SCHEMA)


def read_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch and parse the records referenced by the given index entries.

    All values come from the archives. ``payload_digest`` (hex SHA-1) and ``payload_bytes`` describe
    the full payload even for a revisit, whose ``payload`` is null. A corrupt record fails the read.
    """
    ranges = entries.select("file", "offset", "length")
    return shards.read_ranges(ranges, path, _parse_records, RECORDS_SCHEMA)


def resolve_revisits(entries: DataFrame, path: str) -> DataFrame:
    """Return the index rows of the response records that contain the payloads of ``entries``."""
    keys = entries.select(
        F.coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    )
    index = read_index(entries.sparkSession, path).filter(
        F.col("record_type") == "response"
    )
    return join_null_safe(index, keys.distinct(), keys.columns, "left_semi")


def _write_records(
    batches: Iterator[pa.RecordBatch], file: shards.ShardFile, date: str
) -> Iterator[Columns]:
    warcinfo_headers = {
        "WARC-Filename": file.name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo_block = b"software: newsweir\r\nformat: WARC File Format 1.1\r\n"
    file.append(
        _encode_record("warcinfo", uuid.uuid4(), date, warcinfo_headers, warcinfo_block)
    )

    for batch in slice_batches(batches, SLICE_BYTES):
        entries = []
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for page_id, url, refers_to, digest, payload in rows:
            url = NO_URL if url is None else quote(url, safe=string.punctuation)
            warc_type = "response" if refers_to is None else "revisit"
            member = _encode_page_record(
                warc_type, page_id, url, refers_to, digest, payload, date
            )
            location = (file.name, file.append(member), len(member))
            entries.append(
                (*location, page_id, url, warc_type, refers_to, digest, len(payload))
            )
        yield list(zip(*entries, strict=True))


def _encode_page_record(
    warc_type: str,
    page_id: int | None,
    url: str,
    refers_to: int | None,
    digest: str,
    payload: bytes,
    date: str,
) -> bytes:
    headers = {
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    block = _HTTP_HEADER_TEMPLATE % len(payload)
    if warc_type == "response":
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{_record_id(refers_to, digest).urn}>"
        headers["Refers-To-Page-ID"] = refers_to
    return _encode_record(warc_type, _record_id(page_id, digest), date, headers, block)


def _record_id(page_id: int | None, digest: str) -> uuid.UUID:
    """Derive a deterministic record id so that a revisit in another task can reference it."""
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}")


def _encode_record(
    warc_type: str, record_id: uuid.UUID, date: str, headers: dict, block: bytes
) -> bytes:
    required = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
    }
    headers = required | headers | {"Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WBITS
    )


def _parse_records(_: pa.RecordBatch, members: list[memoryview]) -> Iterator[Columns]:
    records, buffered_bytes = [], 0
    for position, member in enumerate(members, 1):
        record = zlib.decompress(member, _GZIP_WBITS)
        records.append(_parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH or position == len(members):
            yield list(zip(*records, strict=True))
            records, buffered_bytes = [], 0


def _parse_record(record: bytes) -> tuple:
    headers, body = _parse_headers_and_body(record)
    http_headers, payload = _parse_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    warc_type = headers["WARC-Type"]
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    if (
        warc_type == "response"
        and hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest
    ):
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    metadata = (page_id, headers["WARC-Target-URI"], warc_type, refers_to, digest)
    return (
        *metadata,
        int(http_headers["Content-Length"]),
        payload if warc_type == "response" else None,
    )


def _parse_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
