"""Read and write WARC 1.1 files as DataFrames with ``head`` and ``payload`` columns.

``head`` holds a record's WARC header and, if it has one, its HTTP header, byte for byte. A serialized record is
``head`` followed by ``payload`` and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import InvalidInputError
from outskirts.llm.batches import Batches, map_text_batches, slice_text_batches
from outskirts.llm.work import releasing_shuffles

RECORD_SCHEMA = "head binary, payload binary"
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RECORDS_PER_BATCH = 256
_CHUNKS_PER_FILE = 16


def build_record_header(
    fields: Mapping[str, Column], http_header: Column, payload_bytes: Column
) -> Column:
    """Build the ``head`` of an HTTP response record, omitting fields whose value is null."""
    fields = {
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + payload_bytes,
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def header_field(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc(
    records: DataFrame, path: str, file_bytes: int = 1 << 24, compression_level: int = 1
) -> None:
    """Write a new directory of WARC files with one gzip member per record, as crawlers do.

    A file holds up to 16 chunks of records. Each chunk is at most ``file_bytes`` / 16 bytes, or a single oversized
    record. Large pages therefore produce more files rather than files too large to read back.

    Output goes through Spark's text writer, which commits each task's output once on any file system but names
    the files ``*.txt``. The writer appends a separator to every row. Here that is a NUL byte, which replaces the
    chunk's last byte: the most significant byte of its last gzip member's size field.
    """

    def compress_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record
            for batch in slice_text_batches(batches, "record")
            for record in batch["record"].to_pylist()
        )
        for chunk in _chunk_members(
            (
                gzip.compress(record, compression_level, mtime=0)
                for record in raw_records
            ),
            file_bytes // _CHUNKS_PER_FILE,
        ):
            yield pa.record_batch(
                {
                    "run": [
                        (chunk + gzip.compress(b"", mtime=0) if chunk[-1] else chunk)[
                            :-1
                        ]
                    ]
                }
            )

    record = F.concat("head", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END))
    chunks = map_text_batches(
        records.dropna(subset="head").select(record.alias("record")),
        compress_batches,
        "run binary",
    )
    with releasing_shuffles(records.sparkSession):
        writer = chunks.select(F.col("run").cast("string")).write.option(
            "maxRecordsPerFile", _CHUNKS_PER_FILE
        )
        writer.text(path, compression="none", lineSep="\0")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``. A corrupt file fails the job with an error that names it.

    Spark loads each file whole in a single task, so it must fit in memory and be smaller than 2 GB.
    """

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
                try:
                    for records in batched(
                        parse_records(gzip.open(stream) if is_gzipped else stream),
                        _RECORDS_PER_BATCH,
                    ):
                        yield pa.record_batch(
                            [list(column) for column in zip(*records)],
                            names=["head", "payload"],
                        )
                except (
                    InvalidInputError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise InvalidInputError(
                        f"{file_path} is damaged: {error}"
                    ) from error

    return map_text_batches(
        spark.read.format("binaryFile").load(path).select("path", "content"),
        parse_files,
        RECORD_SCHEMA,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Content-Length delimits records, so payloads may contain any bytes."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise InvalidInputError("a record does not start with WARC/")
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise InvalidInputError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise InvalidInputError(
                "a record does not end where its Content-Length says"
            )
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, blank_line, block = block.partition(RECORD_END)
            header += http_header + blank_line
        yield header, block


def _chunk_members(members: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into chunks of at most ``max_bytes``. An oversized member gets its own chunk."""
    chunk = bytearray()
    for member in members:
        if chunk and len(chunk) + len(member) > max_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += member
    if chunk:
        yield bytes(chunk)
