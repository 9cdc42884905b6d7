"""List archive files with Spark and stream them within tasks on any file system that Arrow supports."""

from __future__ import annotations

import io
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from quotelake.sources import files

GZIP_MAGIC = b"\x1f\x8b\x08"
# Read compressed data in small chunks, since each can expand 1000x when decompressed.
READ_CHUNK_BYTES = 2**13
# Maximum decompressed bytes to buffer per gzip member before its checksum is verified.
MAX_BUFFER_BYTES = 64 * 2**20


def folder_uri(spark: SparkSession, directory: str) -> str:
    """Return a fully qualified, percent-encoded URI with a trailing slash, so executors resolve the same directory."""
    fs, path = files.resolve_path(spark, directory)
    return f"{fs.makeQualified(path).toUri().toASCIIString().rstrip('/')}/"


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list files matching ``pattern``; ``file`` is the percent-encoded path relative to ``directory``."""
    fs, path = files.resolve_path(spark, directory)
    depth = fs.makeQualified(path).depth()
    matched_files = spark.read.format("binaryFile").load(
        directory, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    relative_path = regexp_extract(
        "_metadata.file_path", rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.+)", 1
    )
    return matched_files.select(relative_path.alias("file"))


@contextmanager
def open_archive(
    uri: str, on_damage: Callable[[int], object] = lambda size: None
) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing ``.gz`` files with ``read_valid_gzip_members``."""
    fs, path = _resolve_uri(uri)
    with fs.open_input_file(path) as raw:
        stream = io.BufferedReader(raw, 2**20)
        yield (
            io.BufferedReader(
                _ConcatenatedStream(read_valid_gzip_members(stream, on_damage))
            )
            if uri.endswith(".gz")
            else stream
        )


def read_valid_gzip_members(
    stream: BinaryIO,
    on_damage: Callable[[int], object],
    held_bytes: int = MAX_BUFFER_BYTES,
) -> Iterator[bytes]:
    """Yield decompressed chunks from a multi-member gzip stream until EOF, tolerating truncation.

    A corrupt member is skipped entirely: ``on_damage`` receives its compressed size and reading resumes at the next
    member. Corruption detected after ``held_bytes`` raises an error, since part of the member was already yielded.
    """
    start = 0
    while True:
        decompressor = zlib.decompressobj(wbits=31)
        buffer = []
        size = 0
        end = stream.seek(start)
        try:
            while not decompressor.eof and (chunk := stream.read(READ_CHUNK_BYTES)):
                buffer.append(decompressor.decompress(chunk))
                size, end = size + len(buffer[-1]), end + len(chunk) - len(
                    decompressor.unused_data
                )
                if size > held_bytes:
                    yield from buffer
                    buffer.clear()
        except zlib.error:
            if size > held_bytes:
                raise
            end = _find_next_member(stream, start + 1)
            on_damage(end - start)
        else:
            yield from buffer
            if not decompressor.eof:
                return
        start = end


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip magic bytes at or after ``offset``, or of EOF if there are none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(READ_CHUNK_BYTES + len(GZIP_MAGIC))
        prefix, magic, _ = chunk.partition(GZIP_MAGIC)
        if magic or len(chunk) <= READ_CHUNK_BYTES:
            return offset + len(prefix)
        offset += READ_CHUNK_BYTES


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self.parts = filter(None, parts)
        self.part = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self.part.readinto(buffer):
            return bytes_read
        self.part = io.BytesIO(next(self.parts, b""))
        return self.part.readinto(buffer)


def write_archive(
    uri: str, records: Iterable[bytes], compression_level: int = 4
) -> None:
    """Write each record as a separate gzip member, so readers can seek to any record.

    Writes to a temporary file and renames it on completion, so a failed or duplicate task leaves no partial archive.
    """
    fs, path = _resolve_uri(uri)
    directory = posixpath.dirname(path)
    fs.create_dir(directory)
    temp_path = f"{directory}/_{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as output:
        for record in records:
            output.write(zlib.compress(record, compression_level, wbits=31))
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="%/:@"))
