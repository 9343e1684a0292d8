"""Write WARC archives, convert whole-file gzip archives to a splittable format, and read them in parallel.

A WARC file compressed as a single gzip stream is not splittable. `normalise` decompresses it once, rewrites
each record as a separate gzip member and stores the member offsets in a sidecar index. `read_records` then
distributes ranges of records across any number of tasks.

Each task attempt writes uniquely named files, and each step returns only the paths from successful attempts.
Always read from the returned paths: after an executor failure, the directory may also contain orphaned files.
Locations must be accessible to all executors and supported by `pyarrow.fs`.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, length, sha2, when

from tallyhouse.llm import warc_records
from tallyhouse.llm.tasks import cast_id, map_batches, iter_slices, text_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.transforms import spread
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import Scratch, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URI = "about:blank"
INDEX_SUFFIX = ".index.jsonl"
# Size of each read range within an archive, in compressed bytes.
RANGE_BYTES = 1 << 20
BATCH_BYTES = 1 << 22

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 28,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to whole-file gzip archives and return each `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a
    response, and the rest as revisit records that reference it and contain only the HTTP headers. Rows tied for
    the lowest id and rows with a null id are written as responses. Null html is treated as empty. The writer
    rolls over to a new archive once the uncompressed size reaches `archive_bytes`.
    """
    payload = text_of("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        cast_id("page_id"),
        col("url").cast("string"),
        payload,
        sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = hashed_pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    digest_groups = dedup_candidates.groupBy("digest").agg(
        expr("min(struct(page_id, url)) AS first"), expr("max(page_id) AS last")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = Folder(pages.sparkSession, output_dir).make("")
    write_partition = partial(
        _write_archives,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    with Scratch(pages.sparkSession) as scratch:
        originals = scratch.materialize(
            digest_groups.where("first.page_id < last").select("digest", "first")
        )
        annotated_pages = lookup_join(hashed_pages, originals, "digest", "left")
        annotated_pages = annotated_pages.withColumn(
            "first", when(expr("first.page_id < page_id"), col("first"))
        )
        return materialize(map_batches(annotated_pages, write_partition, "path string"))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file matching a glob pattern, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise(archives: DataFrame, output_dir: str, level: int = 1) -> DataFrame:
    """Rewrite each archive at `path` with one gzip member per record, and write a sidecar index.

    Returns `source`, the new `path`, `n_records` and `error`. Sources may be single-member gzip, multi-member
    gzip or uncompressed. Records are copied byte for byte, in bounded memory. For a corrupt archive, only the
    complete records before the corruption are retained and indexed, and `error` describes the failure.
    """
    folder = Folder(archives.sparkSession, output_dir).make("")

    def rewrite_partition(batches):
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            path = _new_archive_path(folder)
            with _open_input(source) as raw, _open_output(path) as output, _open_output(
                path + INDEX_SUFFIX
            ) as index:
                record_count, error = _rewrite_archive(
                    _decompress_if_gzip(raw), output, index, level
                )
            error = pa.array([error], pa.string())
            yield pa.record_batch(
                {
                    "source": [source],
                    "path": [path],
                    "n_records": [record_count],
                    "error": error,
                }
            )

    schema = "source string, path string, n_records long, error string"
    return materialize(
        map_batches(_repartition_paths(archives), rewrite_partition, schema)
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the indexes of normalised archives as `path`, `offset`, `length`, `record_type`, `record_id` and `url`."""

    def read_index_lines(batches):
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_input(path + INDEX_SUFFIX) as index:
                while lines := index.readlines(BATCH_BYTES):
                    yield pa.record_batch(
                        {
                            "path": [path] * len(lines),
                            "entry": pa.array(lines, pa.string()),
                        }
                    )

    lines = map_batches(
        _repartition_paths(archives), read_index_lines, "path string, entry string"
    )
    return lines.select(
        "path", from_json("entry", _INDEX_SCHEMA).alias("entry")
    ).select("path", "entry.*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. Filter the index first to fetch a subset.

    Returns `record_type`, `url`, the WARC `fields` and `http_fields` keyed by lowercase name, and the raw
    `payload`. The read fails if a response does not match its SHA-256 payload digest.
    """
    entries = index.selectExpr(
        "path", "offset", "length", f"offset DIV {RANGE_BYTES} AS range"
    )
    headers_ddl = "fields map<string, string>, http_fields map<string, string>"
    schema = f"record_type string, url string, {headers_ddl}, payload binary"
    return map_batches(
        spread(entries, "path", "range").sortWithinPartitions("path", "offset"),
        _fetch_records,
        schema,
    )


def _write_archives(
    batches, folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for page in pages:
        path = _new_archive_path(folder)
        with _open_output(path) as raw, gzip.GzipFile(
            "", "wb", level, raw, mtime=0
        ) as archive:
            bytes_written = archive.write(_build_page_record(page, date))
            while bytes_written < archive_bytes and (page := next(pages, None)):
                bytes_written += archive.write(_build_page_record(page, date))
        yield pa.record_batch({"path": [path]})


def _build_page_record(page: dict, date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], page['digest'], date))).urn}>"

    original = page["first"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.escape_uri(page["url"]) or NO_URI,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": warc_records.escape_uri(original["url"])
            or NO_URI,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return warc_records.serialise_record(
        fields,
        _HTTP_HEAD % len(page["payload"]) + (b"" if original else page["payload"]),
    )


def _rewrite_archive(
    stream: BinaryIO, output: BinaryIO, index: BinaryIO, level: int
) -> tuple[int, str | None]:
    record_count = 0
    try:
        while header := warc_records.read_header(stream):
            offset, compressor = output.tell(), zlib.compressobj(
                level, wbits=_GZIP_MEMBER
            )
            # Buffer output until the record is complete, flushing early only if it exceeds the buffer size.
            buffer = compressor.compress(header.raw)
            for chunk in warc_records.read_block(stream, header):
                if len(buffer) > warc_records.COPY_BYTES:
                    output.write(buffer)
                    buffer = b""
                buffer += compressor.compress(chunk)
            output.write(
                buffer
                + compressor.compress(warc_records.RECORD_END)
                + compressor.flush()
            )
            entry = {
                "offset": offset,
                "length": output.tell() - offset,
                "record_type": header.fields.get("warc-type"),
                "record_id": header.fields.get("warc-record-id"),
                "url": header.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            record_count += 1
    except (
        warc_records.MalformedArchive,
        gzip.BadGzipFile,
        zlib.error,
        EOFError,
    ) as exc:
        return record_count, str(exc)
    return record_count, None


def _fetch_records(batches) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, members in groupby(entries, itemgetter("path")):
        records, buffered_bytes = [], 0
        with _open_input(path) as archive:
            for member in members:
                archive.seek(member["offset"])
                records.append(
                    _parse_record(
                        zlib.decompress(archive.read(member["length"]), _GZIP_MEMBER)
                    )
                )
                buffered_bytes += member["length"] + len(records[-1]["payload"])
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = warc_records.read_header(stream)
    fields = header.fields
    http_header = b""
    payload = stream.read(header.block_bytes)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    algorithm, _, digest = fields.get("warc-payload-digest", "").lower().partition(":")
    if (
        fields.get("warc-type") == "response"
        and algorithm == "sha256"
        and len(digest) == 64
    ):
        if hashlib.sha256(payload).hexdigest() != digest:
            raise warc_records.MalformedArchive(
                f"the payload of {fields.get('warc-record-id')} has another digest"
            )
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_fields": warc_records.parse_fields(http_header),
        "payload": payload,
    }


def _repartition_paths(archives: DataFrame) -> DataFrame:
    """Repartition the distinct paths evenly. The list is so small that Spark would otherwise use a single task."""
    return spread(archives.select("path").dropna().distinct())


def _new_archive_path(folder: str) -> str:
    return posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz")


def _decompress_if_gzip(raw: io.BufferedReader) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=raw, mode="rb")
        if raw.peek(2).startswith(b"\x1f\x8b")
        else raw
    )


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which is not percent-encoded, to a filesystem and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open_input(location: str) -> io.BufferedReader:
    filesystem, path = _resolve_location(location)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 16)


def _open_output(location: str) -> BinaryIO:
    filesystem, path = _resolve_location(location)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 16)
