"""Read and write web pages as WARC 1.1 (ISO 28500), including revisit records, segmented records and chunked bodies."""

import datetime as dt
import gzip
import io
import re
import zlib
from base64 import b32decode, b32encode
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha1
from itertools import chain, count, groupby, repeat
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ballotmill.llm.blocks import BLOCK_BYTES, Batches, split_batches, to_python_strings
from ballotmill.llm.skew import HotKeys, join_lookup
from ballotmill.llm.staging import open_task_file, get_shuffle_partitions, materialize
from ballotmill.sources.filesystem import Folder, resolve_arrow_path, escape_glob
from ballotmill.sources.workspace import new_output_path, scratch_folder

# Serialization and parsing of WARC records and the HTTP messages they contain.

CRLF = b"\r\n"

_READ_BUFFER_BYTES = 1 << 20
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_ENDINGS = (CRLF, b"\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?i)transfer-encoding:[^\r\n]*\bchunked\b")


class FramingError(ValueError):
    """Raised when WARC or HTTP framing is malformed or truncated."""


class ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive blocks that keeps only the current block in memory."""

    def __init__(self, blocks: Iterator[bytes]):
        self._blocks, self._current = blocks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (block := next(self._blocks, None)) is not None
        ):
            self._current = io.BytesIO(block)
        return size


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block.

    Only one record is in memory at a time. Fields and blocks are read in full, regardless of length.
    """
    while line := _read_truncated_line(stream):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record does not start with its version")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.lstrip()
        length = parse_integer_field(fields, "content-length")
        if (
            length is None
            or len(block := b"".join(_read_chunks(stream, length))) != length
        ):
            raise FramingError("a record is cut short")
        yield fields, block


def parse_integer_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    is_int64 = (
        len(value) <= 20
        and value.removeprefix("-").isdecimal()
        and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_int64 else None


def _read_truncated_line(stream: BinaryIO) -> bytes:
    """Consume a full line, discarding the middle if it is very long. Use when only the prefix matters."""
    head = tail = stream.readline(_READ_BUFFER_BYTES)
    while tail and not tail.endswith(b"\n"):
        tail = stream.readline(_READ_BUFFER_BYTES)
    return head if tail is head else head + tail[-1:]


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Read up to `size` bytes in chunks, so that a corrupt length cannot allocate more memory than the file's size."""
    while size > 0 and (chunk := stream.read(min(size, _READ_BUFFER_BYTES))):
        yield chunk
        size -= len(chunk)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def iter_payload(message: BinaryIO, is_http: bool = True) -> Iterator[bytes]:
    """Stream a block's payload. For an HTTP message, this is the body without chunk framing or trailers."""
    if not (is_http and _read_is_chunked(message)):
        yield from iter(partial(message.read, _READ_BUFFER_BYTES), b"")
        return
    while chunk_header := _CHUNK_HEADER_PATTERN.fullmatch(
        _read_truncated_line(message)
    ):
        if not (size := int(chunk_header[1], 16)):
            return
        yield from _read_chunks(message, size)
        if message.readline(len(CRLF)) not in _LINE_ENDINGS:
            break
    raise FramingError("the chunk framing is broken")


def _read_is_chunked(message: BinaryIO) -> bool:
    """Consume the HTTP headers and return whether the body uses chunked transfer encoding."""
    is_chunked = False
    _read_truncated_line(message)
    while (line := _read_truncated_line(message)) not in _LINE_ENDINGS:
        if not line:
            raise FramingError("the HTTP header does not end")
        is_chunked |= bool(_CHUNKED_ENCODING_PATTERN.match(line))
    return is_chunked


def format_digest_field(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return "sha1:" + b32encode(digest).decode()


def parse_sha1_field(value: str) -> str | None:
    """Convert a digest field to lowercase hex, returning None unless it is a base32 or base16 SHA-1."""
    if not (
        match := re.fullmatch(r"(?ai)sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", value)
    ):
        return None
    return b32decode(match[1], casefold=True).hex() if match[1] else match[2].lower()


# Writing pages to WARC files with payload deduplication.

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31


@dataclass(frozen=True)
class WarcLayout:
    """WARC writer options. Each page is an HTTP response with a chunked body, and each record is one gzip member.

    Payloads of at least `revisit_bytes` are deduplicated: the largest page id gets the response record and the others
    get revisit records. A message longer than `segment_bytes` is split into continuation records. The writer rolls to
    a new file after the record that reaches `file_bytes`, so the segments of one message may span several files.
    """

    revisit_bytes: int = 1000
    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4096
    file_bytes: int = 256 << 20
    compression_level: int = 1
    date: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))


def write_archives(
    pages: DataFrame,
    path: str,
    layout: WarcLayout | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write WARC files and a `manifest` table listing them to a folder shared by all executors.

    A null payload is written as empty and a null URL as about:blank. When deduplicating, null ids rank lowest and ties
    are broken by record id. Record ids are derived from the row, so duplicate rows produce duplicate records. Other
    columns are ignored, and empty input writes no archives. Raises FileExistsError if the folder has a manifest.
    """
    folder = Folder(pages.sparkSession, path)
    layout = layout or WarcLayout()
    if folder.exists("manifest"):
        raise FileExistsError(f"{folder.path} already holds archives")
    folder.make()
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload")
    page_cols = F.col(id_column).cast("long").alias("id"), F.col(url_column).cast(
        "binary"
    ).alias("url")
    df = pages.select(*page_cols, payload).withColumn(
        "payload_key", F.sha2("payload", 256)
    )
    df = df.withColumn("record", F.md5(F.to_json(F.struct("id", "url", "payload_key"))))

    payload_groups = df.where(F.length("payload") >= layout.revisit_bytes).groupBy(
        "payload_key"
    )
    payload_groups = payload_groups.agg(
        F.max(F.struct("id", "record", "url")).alias("last"),
        F.count("*").alias("pages"),
    )
    originals_df = payload_groups.where(F.col("pages") > 1)
    originals_df = originals_df.select(
        "payload_key",
        F.col("last.record").alias("original"),
        F.col("last.url").cast("string").alias("original_url"),
    )
    with scratch_folder(pages.sparkSession) as scratch_dir:
        df = join_lookup(
            df, materialize(originals_df, scratch_dir), ["payload_key"], "record"
        )
        df = df.select(
            "id",
            "url",
            "payload",
            "record",
            "original",
            F.col("original_url").cast("binary").alias("original_url"),
        )
        manifest_df = df.mapInArrow(
            partial(_write_files, layout, folder.path), "file string, bytes long"
        )
        manifest_df.write.parquet(f"{folder.path}/manifest")


def _write_files(layout: WarcLayout, folder: str, batches: Batches) -> Batches:
    date = layout.date.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = (
        page
        for block in split_batches(batches, "payload")
        for page in block.to_pylist()
    )
    records = (record for page in pages for record in _records(layout, page, date))
    for file_idx, first_record in zip(count(), records):
        filename, stream = open_task_file(folder, file_idx, ".warc.gz")
        with stream:
            stream.write(
                zlib.compress(
                    _build_warcinfo(filename, date),
                    layout.compression_level,
                    _GZIP_WBITS,
                )
            )
            for record in chain([first_record], records):
                stream.write(
                    zlib.compress(record, layout.compression_level, _GZIP_WBITS)
                )
                if (size := stream.tell()) >= layout.file_bytes:
                    break
        yield pa.record_batch({"file": [filename], "bytes": [size]})


def _records(layout: WarcLayout, page: dict, date: str) -> Iterator[bytes]:
    record_id = UUID(page["record"], version=3)
    capture_fields = {"WARC-Date": date, "WARC-Target-URI": _encode_uri(page["url"])}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **capture_fields,
        "WARC-Payload-Digest": format_digest_field(sha1(page["payload"]).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["id"],
    }
    if page["original"] not in (None, page["record"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{UUID(page['original'], version=3).urn}>",
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record(fields | revisit_fields, _HTTP_RESPONSE_HEADER)
        return

    message = _HTTP_RESPONSE_HEADER + encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    offsets = range(0, len(message), layout.segment_bytes)
    yield serialize_record(
        fields | {"WARC-Segment-Number": 1 if offsets[1:] else None},
        message[: layout.segment_bytes],
    )
    for segment_number, offset in enumerate(offsets[1:], start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
            **capture_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if offset == offsets[-1] else None
            ),
        }
        yield serialize_record(
            continuation_fields, message[offset : offset + layout.segment_bytes]
        )


def _encode_uri(url: bytes | None) -> str:
    """Percent-encode characters that are invalid in a URI, which prevents header injection."""
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _build_warcinfo(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, b"software: ballotmill\r\nformat: WARC File Format 1.1\r\n"
    )


# Reading WARC files and reassembling segmented records.
#
# Tasks stream each file once and decode unsegmented records during the scan. Segments can be in any file, so they are
# grouped by origin record id and sorted by number. They are decoded as one stream, since a segment may end in the
# middle of a chunk or chunk header. The stream's length must match the total declared by the last segment.
# Unless payloads are requested, a segmented record is never fully buffered, so it may exceed a task's memory.

_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "file",
                "record_id",
                "record_type",
                "url",
                "content_type",
                "refers_to_record",
            ),
            pa.string(),
        ),
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
    }
)
_SCAN_SCHEMA = pa.schema([*_RECORD_SCHEMA, *_SEGMENT_SCHEMA])
_ROW_OVERHEAD_BYTES = 500


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` of each archive in a folder, from its manifest if present, else all .warc and .warc.gz files."""
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        manifest_df = spark.read.parquet(escape_glob(f"{folder.path}/manifest"))
        return manifest_df.select(
            F.concat(F.lit(f"{folder.path}/"), "file").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder.path)).select("path")


def read_archives(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files in the `path` column, returning one row per logical record.

    `payload_bytes` and the hex SHA-1 `payload_digest` describe the payload without transfer framing; a revisit has
    only its declared digest. Corrupt data never fails the job. A record with missing or conflicting segments, a wrong
    total length, malformed chunks or a digest mismatch has `problem` set and no payload. A truncated file yields the
    records read so far plus one row with `problem` set. Duplicate records are preserved.
    """
    files = files.select("path").repartition(get_shuffle_partitions(files), "path")
    scanned_df = files.mapInArrow(
        partial(_scan_files, with_payloads), from_arrow_schema(_SCAN_SCHEMA)
    )
    staging_dir = new_output_path(files.sparkSession, "warc-records")
    scanned_df = materialize(scanned_df, staging_dir)

    # Deduplicate segments first, so that each group holds at most one record's bytes.
    header = F.when(F.col("number") == 1, F.struct(*_RECORD_SCHEMA.names))
    segments = scanned_df.where(F.col("origin").isNotNull()).groupBy(
        *_SEGMENT_SCHEMA.names
    )
    segments = segments.agg(
        F.min(header).alias("head"), F.count(header).alias("copies")
    )
    sort_keys = "origin", F.asc_nulls_last("number"), "head", "copies"
    sorted_df = segments.repartition("origin").sortWithinPartitions(*sort_keys)
    reassembled_df = materialize(
        sorted_df.mapInArrow(
            partial(_reassemble_records, with_payloads),
            from_arrow_schema(_RECORD_SCHEMA),
        ),
        staging_dir,
    )
    return (
        scanned_df.where(F.col("origin").isNull())
        .select(*_RECORD_SCHEMA.names)
        .union(reassembled_df)
    )


def resolve_captured_pages(records: DataFrame) -> DataFrame:
    """Return response and revisit records without payloads, joining each revisit to its original response.

    A revisit gets the response's payload size, and its page id as `refers_to`. If the response is missing, corrupt
    or has a different digest, both are null and `problem` is set.
    """
    records = records.drop("payload")
    responses_df = records.where(F.col("record_type") == "response")
    join_keys = ["refers_to_record", "payload_digest"]
    originals = responses_df.where(F.col("problem").isNull()).groupBy(
        F.col("record_id").alias(join_keys[0]), join_keys[1]
    )
    originals = originals.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits_df = records.where(F.col("record_type") == "revisit").drop("payload_bytes")
    revisits_df = HotKeys(revisits_df, join_keys).join(
        revisits_df, originals, "record_id"
    )
    revisits_df = revisits_df.withColumn(
        "problem", F.when(F.isnull("payload_bytes"), "the revisited record is missing")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + len(
            row.get("payload") or row.get("block") or b""
        )
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _scan_files(with_payloads: bool, batches: Batches) -> Batches:
    paths = (path for batch in batches for path in to_python_strings(batch["path"]))
    return _to_record_batches(
        (row for path in paths for row in _scan_file(path, with_payloads)), _SCAN_SCHEMA
    )


def _scan_file(path: str, with_payloads: bool) -> Iterator[dict]:
    fs, fs_path = resolve_arrow_path(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), BLOCK_BYTES
    ) as stream:
        try:
            for fields, block in read_records(
                gzip.open(stream) if path.endswith(".gz") else stream
            ):
                yield _build_scan_row(path, fields, block, with_payloads)
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": path, "problem": str(error)}


def _build_scan_row(
    path: str, fields: dict[str, str], block: bytes, with_payloads: bool
) -> dict:
    record = {
        "file": path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "content_type": fields.get("content-type"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": parse_integer_field(fields, "page-id"),
        "payload_digest": parse_sha1_field(fields.get("warc-payload-digest", "")),
    }
    if "warc-segment-number" not in fields:
        return _decode_payload(record, io.BytesIO(block), with_payloads)
    if not (origin_id := fields.get("warc-segment-origin-id", record["record_id"])):
        return record | {"problem": "a segment names no origin"}
    return record | {
        "origin": origin_id,
        "number": parse_integer_field(fields, "warc-segment-number"),
        "total_length": parse_integer_field(fields, "warc-segment-total-length"),
        "block": block,
    }


def _decode_payload(record: dict, block: BinaryIO, with_payloads: bool) -> dict:
    if record.get("record_type") == "revisit":
        return record
    is_http = (record.get("content_type") or "").lower().startswith("application/http")
    digest, size, chunks = sha1(), 0, []
    try:
        for chunk in iter_payload(block, is_http):
            digest.update(chunk)
            size += len(chunk)
            if with_payloads:
                chunks.append(chunk)
    except FramingError as error:
        return record | {"problem": str(error)}
    if record.get("payload_digest") not in (None, digest.hexdigest()):
        return record | {"problem": "the payload does not have the stated digest"}
    record = record | {"payload_bytes": size, "payload_digest": digest.hexdigest()}
    return record | {"payload": b"".join(chunks)} if with_payloads else record


def _reassemble_records(with_payloads: bool, batches: Batches) -> Batches:
    def iter_records() -> Iterator[dict]:
        rows = (
            row
            for block in split_batches(batches, "block")
            for row in block.to_pylist()
        )
        for origin_id, segments in groupby(rows, itemgetter("origin")):
            first = next(segments)
            record = _reassemble_record(
                first["head"] or {"record_id": origin_id},
                chain([first], segments),
                with_payloads,
            )
            yield from repeat(record, max(first["copies"], 1))

    return _to_record_batches(iter_records(), _RECORD_SCHEMA)


def _reassemble_record(
    record: dict, segments: Iterable[dict], with_payloads: bool
) -> dict:
    """Decode a record from its segments.

    Decoding may stop early. The remaining segments are still validated, since a segment error is the root cause of
    any payload error.
    """
    blocks = _iter_validated_blocks(segments)
    decoded = _decode_payload(
        record, io.BufferedReader(ConcatenatedStream(blocks)), with_payloads
    )
    try:
        deque(blocks, maxlen=0)
    except FramingError as error:
        return record | {"problem": str(error)}
    return decoded


def _iter_validated_blocks(segments: Iterable[dict]) -> Iterator[bytes]:
    """Yield the blocks of sorted segments, checking for consecutive numbering from 1 and the declared total length."""
    prev_number, bytes_read, total_length = 0, 0, None
    for segment in segments:
        if prev_number and segment["number"] == prev_number:
            raise FramingError("two different segments have one number")
        if segment["number"] != prev_number + 1:
            raise FramingError("a segment is missing")
        prev_number = prev_number + 1
        bytes_read = bytes_read + len(segment["block"])
        total_length = segment["total_length"]
        yield segment["block"]
    if total_length is None:
        raise FramingError("a segment is missing")
    if bytes_read != total_length:
        raise FramingError("the segments do not have the stated total length")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC in segments of at most 16 KiB, with revisits for duplicate payloads, and read them back."""
    pages = spark.read.parquet(escape_glob(f"{data_dir}/pages.parquet"))
    archive_dir = out_dir or new_output_path(spark, "archives")
    write_archives(pages, archive_dir, WarcLayout(segment_bytes=16 << 10))
    pages = resolve_captured_pages(
        read_archives(list_archive_files(spark, archive_dir), with_payloads=False)
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


# Equivalent DuckDB query, run against views named after the input tables.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), revisits AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS problem
FROM revisits
"""
