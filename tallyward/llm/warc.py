"""Write web pages to WARC 1.1 archives and list the records in existing archives.

Tasks stream files through PyArrow filesystems, so memory use stays low for any archive size.
The directory must be accessible to all executors: HDFS, an object store or a shared disk.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.files import HadoopPath
from tallyward.llm.batches import iter_chunks
from tallyward.llm.text import null_to_empty
from tallyward.operators.frames import alias_columns
from tallyward.scratch import materialize

ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 64 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_RECORD_DDL = "archive string, offset long, length long, digest binary, record_id string, target_uri string"
_READ_BYTES = 2**20
# Enough to detect a header. Longer headers are later read up to the terminating blank line.
_HEAD_BYTES = 2**12
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_START_PATTERN = re.compile(rb"WARC/[01]\.\d+\r\n[A-Za-z-]+:")


def build_resource_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build one binary WARC ``record`` per page from its ``page_id``, ``url`` and ``html``.

    Null HTML becomes an empty content block and a null URL becomes ``about:blank``. Whitespace and
    control characters in a URL are replaced with ``%20``. The record ID is a hash of the page.
    """
    block = null_to_empty("html")
    uri = F.coalesce(
        F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
    )
    page_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), uri, block))
    header_fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            page_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        ),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    ]
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block, F.lit("\r\n")
    )
    return pages.select(record.cast("binary").alias("record"))


def write_archives(
    records: DataFrame, directory: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write each ``record`` as a gzip member, rolling over files at about ``archive_bytes``.

    The directory must be empty or absent. Files are renamed into place once complete, and task
    retries reuse the same names. Returns each ``archive``'s name, ``records`` and ``bytes``.
    """
    target = HadoopPath(records.sparkSession, directory)
    if target.names():
        raise FileExistsError(f"{directory} is not empty")
    target.make_folder()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = chain.from_iterable(
            iter_chunks(batch["record"] for batch in batches)
        )
        members = (
            gzip.compress(content, compresslevel=4, mtime=0) for content in contents
        )
        for file_index, first_member in enumerate(members):
            name = f"part{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            sizes = write_file(
                uri, name, _take_until_size(archive_bytes, first_member, members)
            )
            archive_stats = {
                "archive": name,
                "records": len(sizes),
                "bytes": sum(sizes),
            }
            yield pa.RecordBatch.from_pylist([archive_stats])

    non_null = records.select("record").dropna()
    return materialize(
        non_null.mapInArrow(write_partition, "archive string, records long, bytes long")
    )


def list_records(
    spark: SparkSession, directory: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """List and hash the records of every ``.warc`` and ``.warc.gz`` file under ``directory``.

    Files are read in splits of ``split_bytes``. A record spans from one WARC header, or gzip member
    that begins with one, to the next. Embedded lengths and checksums are not trusted, so
    corruption never hides subsequent records, and every byte belongs to exactly one record.
    An empty file yields one record of length 0; a missing or empty directory yields none.

    Returns:
        ``archive`` (the relative path), ``offset``, ``length``, the SHA-256 ``digest`` of the
        stored bytes, and the ``record_id`` and ``target_uri`` if the header can be parsed.
    """
    source = HadoopPath(spark, directory)
    if not source.exists():
        return spark.createDataFrame([], _RECORD_DDL)
    uri = source.uri
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(uri)
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    archive = F.substr("path", F.lit(len(uri) + 2))
    splits = files.select(*alias_columns(archive=archive, start=F.explode(offsets)))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            name, start = split["archive"], split["start"]
            with open_file(uri, name) as file:
                records = _read_split_records(file, name, start, start + split_bytes)
                yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)

    # An explicit partition count stops Spark from coalescing these small rows into one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(num_partitions, "archive", "start").mapInArrow(
        scan_splits, _RECORD_DDL
    )


def open_file(directory_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, root = _resolve_filesystem(directory_uri)
    return filesystem.open_input_file(f"{root}/{name}")


def write_file(directory_uri: str, name: str, chunks: Iterable[bytes]) -> list[int]:
    """Write a file atomically and return the size of each chunk."""
    filesystem, root = _resolve_filesystem(directory_uri)
    tmp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        sizes = [file.write(chunk) for chunk in chunks]
    filesystem.move(tmp_path, f"{root}/{name}")
    return sizes


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _take_until_size(
    byte_budget: int, first: bytes, rest: Iterator[bytes]
) -> Iterator[bytes]:
    for member in chain([first], rest):
        yield member
        byte_budget -= len(member)
        if byte_budget <= 0:
            return


def _read_split_records(
    file: pa.NativeFile, archive: str, start: int, end: int
) -> Iterator[dict]:
    """Yield the records that start within a split. The last one may extend past its end."""
    offset, header = (0, b"") if start == 0 else (None, b"")
    compressed = archive.endswith(".gz")
    headers = _scan_headers(file, start, compressed)
    for next_offset, next_header in chain(headers, [(file.size(), None)]):
        if offset is not None and (next_offset > offset or next_header is None):
            digest = hashlib.sha256()
            for pos in range(offset, next_offset, _READ_BYTES):
                digest.update(file.read_at(min(_READ_BYTES, next_offset - pos), pos))
            if header and _BLANK_LINE not in header:
                header = _read_full_header(file, offset, next_offset, compressed)
            header = header.partition(_BLANK_LINE)[0]
            yield {
                "archive": archive,
                "offset": offset,
                "length": next_offset - offset,
                "digest": digest.digest(),
                "record_id": _get_header_field(header, b"WARC-Record-ID"),
                "target_uri": _get_header_field(header, b"WARC-Target-URI"),
            }
        if next_offset >= end:
            return
        offset, header = next_offset, next_header


def _scan_headers(
    file: pa.NativeFile, start: int, compressed: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and leading bytes of each record header at or after ``start``."""
    magic = re.compile(_GZIP_MAGIC if compressed else b"WARC/")
    for chunk_offset in range(start, file.size(), _READ_BYTES):
        data = file.read_at(_READ_BYTES + _HEAD_BYTES, chunk_offset)
        for match in magic.finditer(data):
            header = data[match.start() : match.start() + _HEAD_BYTES]
            header = _decompress_header(header) if compressed else header
            if match.start() < _READ_BYTES and _HEADER_START_PATTERN.match(header):
                yield chunk_offset + match.start(), header


def _read_full_header(
    file: pa.NativeFile, start: int, end: int, compressed: bool
) -> bytes:
    """Read a header through its blank line. If it is truncated, return only complete lines."""
    chunks = (
        file.read_at(min(_HEAD_BYTES, end - pos), pos)
        for pos in range(start, end, _HEAD_BYTES)
    )
    header = bytearray()
    for chunk in _decompress_member(chunks) if compressed else chunks:
        header += chunk
        if _BLANK_LINE in header[-len(chunk) - len(_BLANK_LINE) :]:
            return bytes(header)
    return bytes(header).rpartition(b"\r\n")[0]


def _decompress_member(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a gzip member, stopping at the first error.

    Uses small increments because the output of a failed call is lost.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    with suppress(zlib.error):
        for chunk in chunks:
            while decompressed := decompressor.decompress(chunk, 16):
                yield decompressed
                chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                return


def _decompress_header(member: bytes) -> bytes:
    """Decompress a gzip member up to the end of its WARC header or the first error."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    header = b""
    try:
        while (
            member
            and len(header) < _HEAD_BYTES
            and _BLANK_LINE not in header
            and not decompressor.eof
        ):
            header += decompressor.decompress(member, max(len(header), 64))
            member = decompressor.unconsumed_tail
    except zlib.error:
        return header
    return header


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].decode(errors="replace")
