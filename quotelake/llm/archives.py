"""Convert legacy ARC archives to WARC, and read WARC archives.

Each ARC file becomes one WARC file with its record order preserved. Conversion takes two passes: the first builds
an index of payload digests, which Spark uses to find duplicates across the collection, and the second rewrites the
files. Only index rows are shuffled, never payloads, and each task holds one record in memory at a time.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.archive_files import (
    folder_uri,
    list_files,
    open_archive,
    write_archive,
)
from quotelake.llm.archive_records import (
    HTTP_HEAD,
    ArcReader,
    digest,
    record_id,
    build_warc_record,
    read_warc_records,
)
from quotelake.session import shuffle_partitions
from quotelake.sources import files
from quotelake.sources.scratch import materialize

INDEX_SCHEMA = "file string, number long, record_id string, target_uri string, date string, http_head string, payload_key string"
COUNT_COLUMNS = (
    "response",
    "revisit",
    "resource",
    "metadata",
    "truncated",
    "skipped_bytes",
)
# Maps output column names to WARC header fields.
COLUMN_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BATCH_BYTES = 8 * 2**20


def convert_arcs(
    spark: SparkSession, source: str, target: str, order_by: Column | None = None
) -> DataFrame:
    """Write a WARC file under ``target`` for each ``.arc`` or ``.arc.gz`` file under ``source``.

    HTTP responses become ``response`` records, other captures ``resource`` and version blocks ``metadata``.
    Responses are deduplicated by payload, including empty payloads: the first keeps its payload and the rest become
    ``revisit`` records. ``order_by`` defines the order and can use ``target_uri``, ``date`` and ``http_head``.
    It defaults to earliest date first; nulls sort last, and ties are broken by file and record position.

    Returns one row per ``file`` with its ``warc_file`` and ``COUNT_COLUMNS``. Corrupt regions and gzip members are
    skipped and counted in ``skipped_bytes`` (see ``read_valid_gzip_members``). Incomplete records are marked as
    truncated. Empty files are ignored. ``target`` must be empty.
    """
    if files.children(spark, target):
        raise FileExistsError(f"{target} isn't empty.")
    files.make_folder(spark, target)
    source_uri = folder_uri(spark, source)
    target_uri = folder_uri(spark, target)
    arc_files = materialize(list_files(spark, source, "*.{arc,arc.gz}"))
    index = materialize(
        _flat_map_files(
            arc_files, lambda file: _index_responses(source_uri, file), INDEX_SCHEMA
        )
    )

    sort_key = col("date") if order_by is None else order_by
    capture = struct("record_id", "target_uri", "date")
    first_capture = F.min(
        struct(isnull(sort_key), sort_key, "file", "number", capture.alias("capture"))
    )["capture"]
    payload_groups = index.groupBy("payload_key").agg(
        first_capture.alias("original"), count("*").alias("captures")
    )
    revisits = index.join(
        materialize(payload_groups.where(col("captures") > 1)), "payload_key"
    )
    revisits = revisits.where(col("record_id") != col("original.record_id")).select(
        "file", "number", "original"
    )

    def convert_group(group: pa.Table) -> pa.Table:
        originals = dict(
            zip(group["number"].to_pylist(), group["original"].to_pylist())
        )
        return pa.Table.from_pylist(
            [_convert_file(source_uri, target_uri, group["file"][0].as_py(), originals)]
        )

    manifest = revisits.unionByName(arc_files, allowMissingColumns=True).repartition(
        shuffle_partitions(spark), "file"
    )
    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return materialize(
        manifest.groupBy("file").applyInArrow(
            convert_group, f"file string, warc_file string, {counts_ddl}"
        )
    )


def read_warcs(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``directory``, returning one row per record.

    The columns are ``file``, the keys of ``COLUMN_FIELDS``, ``http_head``, ``payload`` (null unless
    ``with_payloads``), ``payload_bytes`` (stored size) and ``is_intact`` (whether the block matches its declared
    length and SHA-1). A region that can't be decompressed yields a row with only ``file`` set and ``is_intact`` false.
    """
    base_uri = folder_uri(spark, directory)

    def read_records(file: str) -> Iterator[tuple]:
        corrupt_sizes: list[int] = []
        with open_archive(base_uri + file, corrupt_sizes.append) as stream:
            for fields, block in read_warc_records(stream):
                head_match = fields.get("content-type", "").startswith(
                    "application/http"
                ) and HTTP_HEAD.match(block)
                payload = block[head_match.end() :] if head_match else block
                declared_digest = fields.get("warc-block-digest", "")
                is_intact = str(len(block)) == fields.get("content-length")
                is_intact &= not declared_digest.startswith(
                    "sha1:"
                ) or declared_digest == digest(block)
                content = head_match[0].decode("latin-1") if head_match else None, (
                    payload if with_payloads else None
                )
                yield file, *map(fields.get, COLUMN_FIELDS.values()), *content, len(
                    payload
                ), is_intact
        for _ in corrupt_sizes:
            yield file, *[None] * len(COLUMN_FIELDS), None, None, None, False

    string_columns_ddl = ", ".join(
        f"{name} string" for name in ("file", *COLUMN_FIELDS, "http_head")
    )
    schema = (
        f"{string_columns_ddl}, payload binary, payload_bytes long, is_intact boolean"
    )
    return _flat_map_files(
        list_files(spark, directory, "*.{warc,warc.gz}"), read_records, schema
    )


def _index_responses(base_uri: str, file: str) -> Iterator[tuple]:
    """Yield a file's index rows. SHA-1 collisions can be forged, so the payload key includes a second hash."""
    with open_archive(base_uri + file) as stream:
        for record_index, record in enumerate(ArcReader(stream)):
            if (http_head := record.http_head) and not record.is_truncated:
                payload = record.content[len(http_head) :]
                key = digest(payload) + xxhash.xxh3_64_hexdigest(payload)
                yield file, record_index, record.warc_id(
                    file, record_index
                ), record.uri, record.date, http_head.decode("latin-1"), key


def _convert_file(
    source_uri: str, target_uri: str, file: str, originals: dict[int, dict]
) -> dict:
    warc_file = f"{file}.warc.gz"
    counts = Counter(dict.fromkeys(COUNT_COLUMNS, 0))
    warcinfo_id = record_id(f"warc:{warc_file}")

    def convert_records(reader: ArcReader) -> Iterator[bytes]:
        for record_index, record in enumerate(reader):
            if record_index == 0:
                yield _build_warcinfo(
                    warcinfo_id, record.date, warc_file, reader.version
                )
            counts["revisit" if record_index in originals else record.warc_type] += 1
            counts["truncated"] += record.is_truncated
            id_fields = {
                "WARC-Record-ID": record.warc_id(file, record_index),
                "WARC-Warcinfo-ID": warcinfo_id,
            }
            yield record.as_warc(id_fields, originals.get(record_index))
        counts["skipped_bytes"] += reader.skipped_bytes

    with open_archive(
        source_uri + file, lambda size: counts.update(skipped_bytes=size)
    ) as stream:
        write_archive(target_uri + warc_file, convert_records(ArcReader(stream)))
    return {"file": file, "warc_file": warc_file, **counts}


def _build_warcinfo(
    warcinfo_id: str, date: str, warc_file: str, arc_version: int
) -> bytes:
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": warcinfo_id, "WARC-Date": date}
    fields |= {
        "WARC-Filename": posixpath.basename(warc_file),
        "Content-Type": "application/warc-fields",
    }
    metadata = f"software: quotelake\r\nformat: WARC 1.1\r\ndescription: converted from ARC version {arc_version}\r\n"
    return build_warc_record(fields, metadata.encode())


def _flat_map_files(
    file_paths: DataFrame, read_file: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``read_file`` to each ``file`` and pass the resulting rows to Spark in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch["file"].to_pylist()
            for row in read_file(file)
        ):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return file_paths.repartition(
        shuffle_partitions(file_paths.sparkSession)
    ).mapInArrow(read_partition, schema)
