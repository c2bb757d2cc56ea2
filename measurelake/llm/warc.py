"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, so an index entry's offset and length are enough to fetch
it. Tasks stream the files through ``pyarrow.fs``. Every task attempt writes to unique file names,
and the manifest that Spark commits is the source of truth for which archives are valid, so a lost
executor leaves at most orphaned files.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    timestamp_seconds,
    unhex,
    when,
)

from measurelake.llm import tables, tasks
from measurelake.llm.capture_index import build_capture_index
from measurelake.llm.tasks import BLOCK_BYTES, LONG
from measurelake.operators.lookups import look_up
from measurelake.storage import files
from measurelake.storage.workspace import Workspace

ARCHIVE_BYTES = 256 * 1024 * 1024

_MANIFEST_SCHEMA = pa.schema({"archive": pa.string(), "records": LONG, "bytes": LONG})
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": LONG,
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": LONG,
        "payload_bytes": LONG,
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": LONG,
        "length": LONG,
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. A task rolls over to a new archive
    after ``archive_bytes``. The manifest is also written to ``<folder>/manifest``, which must not
    exist yet.

    Null html defaults to an empty payload, a null URL to ``about:blank``, and a missing capture
    time to the Unix epoch. Spaces and control characters in a URL are percent-encoded. Duplicate
    rows produce duplicate records, and a row without an id is a response that no revisit
    references. Other columns are ignored.
    """
    spark = pages.sparkSession
    capture_time = lit(None) if captured_at is None else captured_at
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        coalesce(capture_time, timestamp_seconds(lit(0))).alias("captured_at"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    first_page = F.min(struct("page_id", "url", "captured_at")).alias("original")
    can_dedup = col("page_id").isNotNull() & (
        octet_length("payload") >= min_revisit_bytes
    )
    payload_groups = (
        rows.filter(can_dedup)
        .groupBy("content")
        .agg(first_page, count("*").alias("pages"))
    )
    originals = tasks.stored(
        payload_groups.filter(col("pages") > 1).drop("pages"), "payloads"
    )
    original = when(col("page_id") > col("original.page_id"), col("original"))
    records = look_up(rows, originals, ["content"], "left").withColumn(
        "original", original
    )

    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)
    write_partition = partial(_write, folder, archive_bytes)
    manifest = tasks.map_partitions(
        records.drop("content"), write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Return one row per record in a manifest's archives, with its archive, offset and length.

    A response's size and digest are computed from its payload, and a digest mismatch raises an
    error. A revisit reports the size and digest of the payload it references. ``payload`` is null
    for revisits, and for all records if ``payloads`` is false.
    """
    archives = manifest.select("archive").repartition(max(manifest.count(), 1))
    return tasks.map_partitions(archives, partial(_read, payloads), _CAPTURES_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and index their captures by URL and time."""
    folder = Workspace(spark, "archives").path("pages")
    manifest = write_archives(tables.load(spark, data_dir, "pages"), folder)
    return build_capture_index(read_archives(manifest, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "index_no",
        "capture_no",
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _write(
    folder: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        fs, path = _resolve_filesystem(archive)
        with fs.open_output_stream(
            path, compression=None, buffer_size=BLOCK_BYTES
        ) as stream:
            for page in chain([first_page], pages):
                stream.write(
                    zlib.compress(
                        _serialize_record(page), zlib.Z_BEST_SPEED, _GZIP_WBITS
                    )
                )
                record_count += 1
                if (size := stream.tell()) >= limit:
                    break
        yield pa.table([[archive], [record_count], [size]], schema=_MANIFEST_SCHEMA)


def _serialize_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, url, date = _record_identity(page)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, _record_identity(original))),
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _record_identity(page: dict) -> tuple[str, str, str]:
    """Return a page's record id, URL and date, formatted as header values."""
    urn = uuid.uuid4().urn if page["page_id"] is None else f"urn:page:{page['page_id']}"
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    return (
        f"<{urn}>",
        url,
        page["captured_at"].astimezone(UTC).isoformat().replace("+00:00", "Z"),
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items())
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    captures, buffered_bytes = [], 0
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        for offset, length, record in _iter_gzip_members(archive):
            capture = _parse_capture(record) | {
                "archive": archive,
                "offset": offset,
                "length": length,
            }
            captures.append(capture if payloads else capture | {"payload": None})
            if (buffered_bytes := buffered_bytes + len(record)) >= BLOCK_BYTES:
                yield pa.Table.from_pylist(captures, _CAPTURES_SCHEMA)
                captures, buffered_bytes = [], 0
    yield pa.Table.from_pylist(captures, _CAPTURES_SCHEMA)


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    fs, path = _resolve_filesystem(archive)
    with fs.open_input_stream(
        path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            parts, length = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (chunk := stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{archive} ends inside the record at offset {offset}"
                    )
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(parts)
            offset += length - len(buffer)


def _parse_capture(record: bytes) -> dict:
    fields, block = _split_header(record)
    http_headers, payload = _split_header(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields keyed by lowercase name, and the body up to ``Content-Length``."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip(" ") for name, _, value in lines}
    return fields, body[: int(fields["content-length"])]


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return int(match[1]) if match else None
