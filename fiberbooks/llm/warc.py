"""Write WARC archives, normalise whole-file gzip to per-record gzip, and read records by index.

An archive stored as a single gzip stream can only be read sequentially. Normalisation decompresses it once,
recompresses each record as a separate gzip member, and writes a sidecar index of member offsets. This allows random
access to records and lets multiple tasks read one archive in parallel.

Tasks stream files through `pyarrow.fs`, so folders must be on a supported file system that all executors can
access. Files are written under a temporary name and renamed on completion.
"""

import base64
import gzip
import hashlib
import json
import posixpath
import shutil
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain, groupby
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
    count,
    floor,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fiberbooks.llm.corpus import text_digest, text_or_empty
from fiberbooks.llm.tasks import SLICE_BYTES, ship_package, slice_batches
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.skew import get_shuffle_partitions
from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import materialize

# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
    "payload_digest string, payload_bytes bigint"
)
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 4 << 20
GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 16 << 20
_MAX_PENDING_BYTES = 2 << 20
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_DOUBLE_CRLF = b"\r\n\r\n"


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert rows of `page_id`, `url` and `html` to WARC records, treating null html as an empty payload.

    Payloads of at least `min_revisit_bytes` are deduplicated. The page with the smallest id (then url; nulls first)
    becomes the response, and the rest become revisits with a null `payload` and a `response` reference. Rows that
    match on all three columns produce identical records. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        text_digest(payload).alias("content"),
    )
    page = struct("page_id", "url")
    digests = materialize(
        rows.where(F.length("payload") >= min_revisit_bytes).select(
            "content", page.alias("page")
        )
    )
    first_per_digest = digests.groupBy("content").agg(
        F.min("page").alias("first"), count("*").alias("pages")
    )
    duplicates = materialize(first_per_digest.where(col("pages") > 1))
    is_revisit = coalesce(col("first") != page, lit(False))
    response = struct(
        _build_record_id(col("first")).alias("record_id"), "first.page_id", "first.url"
    )
    return lookup_join(
        rows, duplicates, ["content"], "left", skewed_like=digests
    ).select(
        _build_record_id(page).alias("record_id"),
        "page_id",
        "url",
        unhex(sha1("payload")).alias("sha1"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, response).alias("response"),
    )


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_TIME,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = GZIP_LEVEL,
) -> DataFrame:
    """Write the output of `plan_records` as whole-file gzip archives of about `archive_bytes` before compression.

    Returns each archive's `path`. Every task attempt uses new file names, so rely on these paths rather than listing
    the folder. URL characters that are unsafe in a header are percent-encoded; a page without a URL gets a URN.
    """
    target = Folder(records.sparkSession, folder).uri
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = f"{target}/{uuid.uuid4().hex}.warc.gz"
            with _create_atomically(path) as file, _open_gzip_member(
                file, level
            ) as stream:
                for row in chain([first_row], rows):
                    stream.write(_format_record(row, warc_date))
                    if stream.tell() >= archive_bytes:
                        break
            yield {"path": path}

    return materialize(_map_rows(records, write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each `.warc.gz` file in a folder."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return files.select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = GZIP_LEVEL
) -> DataFrame:
    """Rewrite the archive at each distinct `path` into `folder`, with one gzip member per record and a sidecar index.

    Records are streamed in bounded chunks, preserving their bytes and order regardless of the input's gzip member
    layout. If an archive is corrupt, the preceding records are kept and indexed, and no part of the corrupt record is
    output, regardless of its size. Retries are idempotent.

    Returns one row per archive: its `source`, new `path`, number of `records`, and the `error` that stopped it, if any.
    """
    target = Folder(archives.sparkSession, folder).uri
    filesystem, directory = _resolve_uri(target)
    filesystem.create_dir(directory)
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives))
    )
    schema = "source string, path string, records bigint, error string"
    return materialize(
        _map_rows(
            paths,
            lambda rows: (
                _normalise_archive(row["path"], target, level) for row in rows
            ),
            schema,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, adding the archive `path` to each entry."""
    root = Folder(spark, folder).uri
    entries = spark.read.json(
        root, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn("path", concat(lit(f"{root}/"), "archive"))


def read_records(index: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the records referenced by `read_index` entries. Filter the index first to read a subset.

    `payload` is the content block without HTTP headers, or null for a revisit. `payload_digest` is the base32 SHA-1
    of the payload as read, or the declared digest for a revisit.
    """
    block = floor(col("offset") / READ_BYTES)
    byte_ranges = index.select("path", "offset", "length").repartition(
        get_shuffle_partitions(index), "path", block
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, members in groupby(rows, lambda row: row["path"]):
            with _open(path) as file:
                for member in members:
                    yield _parse_record(
                        gzip.decompress(
                            file.read_at(member["length"], member["offset"])
                        )
                    )

    schema = RECORD_SCHEMA + (", payload binary" if with_payloads else "")
    return _map_rows(
        byte_ranges.sortWithinPartitions("path", "offset"), read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from `read_records` to its response, adding that payload and page id (as `refers_to`).

    Both are null if the response is missing from `records`.
    """
    records = materialize(records)
    payload_columns = [
        column for column in ("payload_bytes", "payload") if column in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    resolved = lookup_join(
        records.where(is_revisit).drop(*payload_columns),
        responses,
        ["refers_to_record"],
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def build_catalogue(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise archives into a folder, read every record back through the indexes, and return its metadata.

    Revisits report their response's payload size. Unlike `normalise_archives`, raises `ValueError` on any corruption.
    """
    if (
        corrupt_archive := normalise_archives(archives, folder)
        .dropna(subset=["error"])
        .first()
    ):
        raise ValueError(f"{corrupt_archive.source}: {corrupt_archive.error}")
    records = resolve_revisits(
        read_records(read_index(archives.sparkSession, folder), with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".warc.gz").lstrip("._")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    result = {"source": source, "path": f"{folder}/{name}", "records": 0, "error": None}
    # Open the index first so that it is committed last and never references a missing archive.
    with _create_atomically(result["path"] + INDEX_SUFFIX) as index, _create_atomically(
        result["path"]
    ) as archive, _open(source) as file:
        stream = gzip.GzipFile(fileobj=file, mode="rb")
        try:
            while raw_header := _read_head(stream):
                headers, offset = _parse_headers(raw_header), archive.tell()
                length = int(headers.get("content-length", ""))
                with _staged_write(archive, length, folder) as staging:
                    _copy_record(raw_header, length, stream, staging, level)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    **_extract_identity_fields(headers),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                result["records"] += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            result["error"] = f"{type(error).__name__}: {error}"
    return result


def _copy_record(
    raw_header: bytes, length: int, source: BinaryIO, target: BinaryIO, level: int
) -> None:
    """Copy a record to `target` as a single gzip member."""
    with _open_gzip_member(target, level) as member:
        member.write(raw_header)
        while length > 0 and (chunk := source.read(min(length, SLICE_BYTES))):
            length -= member.write(chunk)
        if length or source.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("A record does not end where its Content-Length says.")
        member.write(_DOUBLE_CRLF)


@contextmanager
def _staged_write(target: BinaryIO, size: int, folder: str) -> Iterator[BinaryIO]:
    """Yield a stream that is copied to `target` only on success. Large writes spill to a hidden file in `folder`."""
    if size <= _MAX_PENDING_BYTES:
        yield (staging := BytesIO())
        target.write(staging.getvalue())
        return
    filesystem, spill_path = _resolve_uri(f"{folder}/.{uuid.uuid4().hex}.pending")
    staging = filesystem.open_output_stream(spill_path)
    try:
        with staging:
            yield staging
        with filesystem.open_input_stream(spill_path) as spill_file:
            shutil.copyfileobj(spill_file, target, SLICE_BYTES)
    finally:
        filesystem.delete_file(spill_path)


def _read_head(stream: BinaryIO) -> bytes:
    """Read a record's version line and headers through the blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a WARC version.")
    raw_header = bytearray(line)
    while line not in (b"", b"\r\n", b"\n"):
        raw_header += (line := stream.readline(_MAX_HEADER_BYTES - len(raw_header)))
    if raw_header and not line:
        raise ValueError("A record's headers do not end.")
    return bytes(raw_header)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _extract_identity_fields(headers: Mapping[str, str]) -> dict:
    column_to_header = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: headers.get(name) for column, name in column_to_header.items()}


def _parse_record(record: bytes) -> dict:
    raw_header = _read_head(BytesIO(record))
    headers = _parse_headers(raw_header)
    payload = record[len(raw_header) : -len(_DOUBLE_CRLF)]
    page_id = headers.get("page-id", "")
    row = {
        **_extract_identity_fields(headers),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
    }
    if row["record_type"] == "revisit":
        declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        return {
            **row,
            "refers_to_record": headers.get("warc-refers-to"),
            "payload_digest": declared_digest or None,
        }
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_DOUBLE_CRLF)[2]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        **row,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _format_record(row: Mapping, warc_date: str) -> bytes:
    response, block = row["response"], b""
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _build_target_uri(row),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "Page-ID": row["page_id"],
    }
    if response:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = response["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _build_target_uri(response)
        headers["WARC-Refers-To-Date"] = warc_date
    else:
        headers["Content-Type"] = "application/http; msgtype=response"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}"
        block = http.encode() + _DOUBLE_CRLF + row["payload"]
    headers["Content-Length"] = len(block)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _build_target_uri(page: Mapping) -> str:
    return (
        quote(page["url"], _URI_SAFE_CHARACTERS)
        if page["url"]
        else page["record_id"].strip("<>")
    )


def _build_record_id(page: Column) -> Column:
    """Build a name-based UUID from the page and its content digest, so that ids are deterministic across retries."""
    digest = md5(concat(to_json(page), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _open_gzip_member(file: BinaryIO, level: int) -> gzip.GzipFile:
    return gzip.GzipFile(
        filename="", mode="wb", compresslevel=level, fileobj=file, mtime=0
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, "/:@") if ":/" in uri else uri)


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _create_atomically(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success."""
    filesystem, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, slicing its input and output to bound memory use."""
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in transform(
            row for batch in slice_batches(batches) for row in batch.to_pylist()
        ):
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result.values()))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
