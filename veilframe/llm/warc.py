"""Read and write WARC files (ISO 28500), one file per task and one record at a time.

Files are opened through PyArrow, so folders can be local or on any filesystem it supports.
"""

import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from veilframe.sources import files
from veilframe.workspace import materialize

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

# A header line longer than this indicates that the file is not a valid archive.
MAX_LINE_BYTES = 16 << 20

_RECORD_TEMPLATE = b"WARC/1.1\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "payload": pa.binary(),
    }
)


def write_records(records: DataFrame, folder: str, gzip_level: int = 6) -> DataFrame:
    """Write rows with ``head`` and binary ``block`` columns to a new folder of ``.warc.gz`` files.

    ``head`` holds a record's header lines, excluding the version and Content-Length. Each record is
    a separate gzip member. Returns the ``name`` and ``n_records`` of each file. Files are committed
    only when complete, a retried task overwrites its own output, and the folder is committed once
    all files are written.
    """
    spark = records.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists")

    with files.staged_folder(spark, folder) as staging_dir:
        files.make_folder(spark, staging_dir)
        uri = files.qualify_path(spark, staging_dir)
        df = records.select(spark_partition_id(), col("head").cast("binary"), "block")
        manifest = df.mapInArrow(
            lambda batches: _write_file(batches, uri, gzip_level),
            "name string, n_records bigint",
        )
        return materialize(manifest)


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read all records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has ``archive``, ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``concurrent_to`` and ``refers_to``. The content block is split into ``http_head`` and
    ``payload``, and parsed into ``fields`` if it holds WARC fields. ``payload_bytes`` and
    ``payload_sha1`` are computed on the raw payload, without decoding transfer encodings.
    Truncated or invalid archives raise an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row, n_bytes in _read_file(path, with_payloads):
                rows.append(row)
                if (buffered_bytes := buffered_bytes + n_bytes) >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)

    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(read, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, gzip_level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next((batch for batch in batches if len(batch)), None)) is None:
        return
    filesystem, folder = _resolve_path(folder)
    filename = f"part-{first_batch[0][0].as_py():05}.warc.gz"
    n_records = 0
    tmp = posixpath.join(folder, f"_{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        tmp, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for batch in chain([first_batch], batches):
            for header, block in zip(batch["head"], batch["block"]):
                data = block.as_py()
                record = _RECORD_TEMPLATE % (header.as_py(), len(data), data)
                stream.write(gzip.compress(record, gzip_level, mtime=0))
            n_records += len(batch)
    filesystem.move(tmp, posixpath.join(folder, filename))
    yield pa.record_batch({"name": [filename], "n_records": [n_records]})


def _read_file(path: str, with_payloads: bool) -> Iterator[tuple[tuple, int]]:
    """Yield each record as a row, along with its approximate size in bytes."""
    filesystem, fs_path = _resolve_path(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path), CHUNK_BYTES
    ) as stream:
        lines = iter(lambda: stream.readline(MAX_LINE_BYTES), b"")
        for record_idx, version in enumerate(filter(bytes.strip, lines)):
            fields = _parse_headers(
                b"\n".join(iter(lambda: next(lines, b"").rstrip(b"\r\n"), b""))
            )
            # Generate a fallback id so that records without one stay distinguishable.
            headers = {"warc-record-id": f"<{path}#{record_idx}>", **dict(fields)}
            if (
                not version.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"{path} holds something that is no WARC record")
            length = int(headers["content-length"])
            block = _read_block(
                _read_chunks(stream, length, path), headers, with_payloads
            )
            row = (
                path,
                *map(
                    headers.get,
                    ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
                ),
                [value for name, value in fields if name == "warc-concurrent-to"],
                headers.get("warc-refers-to"),
                *block,
            )
            yield row, length + 100 * len(fields)


def _read_block(
    chunks: Iterator[bytes], headers: dict[str, str], with_payload: bool
) -> tuple:
    content_type = headers.get("content-type", "").lower()
    prefix = next(chunks, b"")
    has_fields = content_type.startswith("application/warc-fields")
    http_head = None
    if content_type.startswith("application/http") and (
        separator := _BLANK_LINE.search(prefix)
    ):
        http_head = prefix[: separator.start()].decode("latin-1")
        prefix = prefix[separator.end() :]
    digest = hashlib.sha1()
    size = 0
    payload_chunks = []
    for chunk in chain([prefix], chunks):
        digest.update(chunk)
        size += len(chunk)
        if with_payload or has_fields:
            payload_chunks.append(chunk)
    payload = b"".join(payload_chunks)
    fields = _parse_headers(payload) if has_fields else None
    return (
        http_head,
        fields,
        size,
        digest.hexdigest(),
        payload if with_payload else None,
    )


def _read_chunks(stream: io.BufferedReader, length: int, path: str) -> Iterator[bytes]:
    while length:
        if not (chunk := stream.read(min(length, CHUNK_BYTES))):
            raise ValueError(f"{path} ends inside a record")
        length -= len(chunk)
        yield chunk


def _parse_headers(data: bytes) -> list[tuple[str, str]]:
    """Parse headers into (lowercase name, value) pairs, unfolding indented continuation lines."""
    text = (
        data.decode(errors="replace")
        .replace("\r", "")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in text.split("\n"))
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and path.

    Spark leaves special characters unescaped, whereas PyArrow expects a valid URI.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path).replace(" ", "%20"))
