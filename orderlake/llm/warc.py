"""WARC archives (ISO 28500): building records, normalising whole-file gzip, and indexed reads.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once, writes each record as a separate gzip member, and lists
the members in a sidecar index. This enables parallel reads and random access to single records.

Tasks stream the files through `pyarrow.fs`, so paths must be URIs that it can open.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.columns import null_to_empty
from orderlake.operators.joins import lookup
from orderlake.sources import files
from orderlake.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "fault": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def build_warc_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Serialize each (`page_id`, `url`, `html`) row to a binary WARC `record`.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the lowest id become response records and the
    rest become revisit records. Null ids are ignored when finding the lowest, so if all are null,
    all rows become responses. A null URL is written as `about:blank`, and line breaks in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no records.
    """
    payload = null_to_empty("html").cast("binary")
    digest = sha2(payload, 256).alias("sha")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"), digest)
    digest_groups = hashed_pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("sha")
    originals = digest_groups.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    hashed_pages = lookup(
        hashed_pages, materialize(originals.where(col("copies") > 1)), "sha"
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "sha"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    record = concat(
        warc_header, lit(_HEADER_TERMINATOR), "block", lit(_HEADER_TERMINATOR)
    )
    return hashed_pages.withColumn("block", block).select(record.alias("record"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under `folder`."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise_archives(sources: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the archive at each `path` into a new folder, with one gzip member per record.

    Record bytes and order are preserved, and any gzip member layout is accepted. Each archive gets
    a sidecar index with one JSON line per record. Files are moved to deterministic names only once
    complete, so task retries are idempotent. Memory use is independent of archive and record size.

    Returns one row per `source` with the new `archive` name, its number of `records`, and an error
    message in `fault` if the source is corrupt; records before the corruption are kept. Null and
    duplicate paths are ignored, and empty input leaves the folder empty.
    """
    spark = sources.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    folder = files.get_qualified_uri(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(**row, folder=folder, level=level)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = materialize(sources.select(col("path").alias("source"))).dropna().distinct()
    archives = paths.withColumn("archive", concat(md5("source"), lit(".warc.gz")))
    partitioned = archives.repartition(max(paths.count(), 1))
    return materialize(
        partitioned.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's location, type and URL from a normalised folder's sidecar indexes."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    index: DataFrame, folder: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the records referenced by `index`, which may be any subset of the folder's index.

    Returns `archive`, `offset`, `headers` (with lowercase names) and `payload`, the content block
    with any HTTP header stripped. Reads are partitioned into splits of `split_bytes`, regardless
    of archive size.
    """
    folder = files.get_qualified_uri(index.sparkSession, folder)
    split = floor(col("offset") / split_bytes).alias("split")
    entries = index.select("archive", split, "offset", "length")
    num_partitions = 1 + (entries.agg(F.sum("length")).first()[0] or 0) // split_bytes

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (archive, _), split_entries in groupby(
                batch.to_pylist(), itemgetter("archive", "split")
            ):
                file_system, path = _resolve_filesystem(f"{folder}/{archive}")
                with file_system.open_input_file(path) as file:
                    records = [_fetch_record(file, entry) for entry in split_entries]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    partitioned = entries.repartition(
        num_partitions, "archive", "split"
    ).sortWithinPartitions("archive", "offset")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_page_captures(records: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit, resolving revisits to their responses.

    Returns `page_id`, `payload_bytes`, `payload_digest` (hex SHA-256 of the stored payload),
    `record_type` and, for revisits, the original page id in `refers_to`. If a revisit's response
    is missing, `payload_bytes`, `payload_digest` and `refers_to` are null.
    """
    headers = col("headers")
    metadata = records.select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("bytes"),
        sha2("payload", 256).alias("digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original"),
    )
    metadata = materialize(metadata)
    responses = metadata.where(col("record_type") == "response")
    originals = responses.groupBy("record_id").agg(
        F.min(struct("page_id", "bytes", "digest")).alias("of")
    )
    revisits = metadata.where(col("record_type") == "revisit")
    resolved = lookup(revisits, originals, {"original": "record_id"})
    revisit_captures = resolved.select(
        "page_id", "of.bytes", "of.digest", "record_type", "of.page_id"
    )
    response_captures = responses.select(
        "page_id", "bytes", "digest", "record_type", lit(None)
    )
    output_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return revisit_captures.union(response_captures).toDF(*output_columns)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing within a task, and move it to `uri` on success."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@") if ":/" in uri else uri)


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's record id."""
    hex_digest = md5(concat_ws(":", page_id_col, "sha"))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _normalise_archive(
    source: str, archive: str, folder: str, level: int, limit: int | None = None
) -> dict:
    """Rewrite one archive, or its first `limit` records."""
    file_system, path = _resolve_filesystem(source)
    num_records, error, next_offset = 0, None, 0
    with (
        file_system.open_input_stream(path, None, _BUFFER_BYTES) as compressed,
        gzip.open(compressed) as stream,
        new_file(f"{folder}/{archive}{INDEX_SUFFIX}") as index,
        new_file(f"{folder}/{archive}") as output,
    ):
        try:
            while num_records != limit and (raw_header := _read_header(stream)):
                headers = _parse_header(raw_header)
                _write_gzip_member(
                    output,
                    raw_header,
                    stream,
                    int(headers.get("content-length", "")),
                    level,
                )
                entry = {
                    "archive": archive,
                    "offset": next_offset,
                    "length": output.tell() - next_offset,
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                num_records, next_offset = num_records + 1, output.tell()
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
        has_partial_member = output.tell() > next_offset
    if has_partial_member:
        _normalise_archive(source, archive, folder, level, limit=num_records)
    return {
        "source": source,
        "archive": archive,
        "records": num_records,
        "fault": error,
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read a record header including its terminating blank line, or return empty bytes at EOF."""
    raw_header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if not raw_header and is_blank:
            continue
        raw_header += line
        if not raw_header.startswith(b"WARC/") or len(raw_header) >= _MAX_HEADER_BYTES:
            raise ValueError("found no record head where one should be")
        if is_blank:
            return bytes(raw_header)
    if raw_header:
        raise EOFError("the archive ends inside a record's head")
    return b""


def _parse_header(raw_header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _write_gzip_member(
    output: BinaryIO, raw_header: bytes, stream: BinaryIO, length: int, level: int
) -> None:
    """Write one gzip member containing the header and the next `length` bytes of the stream."""
    if length < 0:
        raise ValueError("a record has a negative length")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    buffer = compressor.compress(raw_header)
    while length:
        chunk = stream.read(min(length, _BUFFER_BYTES))
        if not chunk:
            raise EOFError("the archive ends inside a record's block")
        buffer += compressor.compress(chunk)
        length -= len(chunk)
        if len(buffer) >= _BUFFER_BYTES:
            output.write(buffer)
            buffer = b""
    output.write(buffer + compressor.compress(_HEADER_TERMINATOR) + compressor.flush())


def _fetch_record(file: pa.NativeFile, entry: dict) -> dict:
    member = file.read_at(entry["length"], entry["offset"])
    record = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    headers = _parse_header(_read_header(record))
    payload = record.read(int(headers["content-length"]))
    if headers.get("content-type", "").startswith("application/http"):
        payload = b"".join(re.split(rb"\r?\n\r?\n", payload, maxsplit=1)[1:])
    return entry | {"headers": headers, "payload": payload}
