"""Compaction jobs that rewrite a store into a few files, dropping duplicate and invalid lines.

Source files are never modified, so an interrupted run loses no data; the target store must differ from
the source. Lines are deduplicated and counted before parsing, since up to half of them are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from quotelake.operators.csv_lines import parse_lines
from quotelake.operators.payloads import parse_archive_records, is_complete_record
from quotelake.sources.csv_store import CsvStore
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.raw_archive import RawArchive, folder_date
from quotelake.sources.scratch import cached, materialize


def compact_files(
    lines: DataFrame, target: CsvStore, quarantine: Quarantine, load: str = "compaction"
) -> DataFrame:
    """Write each daily file's distinct valid lines to ``target`` in time order and return per-file statistics."""
    line_counts = lines.groupBy("object_key", "csv_line").agg(
        count("*").alias("copies")
    )
    is_valid = col("quote_minute").isNotNull()
    time_range_aggs = F.min("quote_minute").alias("first_minute"), F.max(
        "quote_minute"
    ).alias("last_minute")
    with cached(
        parse_lines(line_counts).select(*line_counts.columns, "quote_minute")
    ) as parsed:
        quarantine.put_lines(parsed.filter(~is_valid), load)
        target.write_files(parsed.filter(is_valid))
        return materialize(
            parsed.groupBy("object_key").agg(
                *_line_count_aggregates(is_valid), *time_range_aggs
            )
        )


def compact_objects(
    lines: DataFrame, target: RawArchive, quarantine: Quarantine
) -> DataFrame:
    """Write each archive date partition's distinct complete records to ``target`` and return per-day statistics."""
    line_counts = lines.groupBy(folder_date().alias("ingest_date"), "line").agg(
        count("*").alias("copies")
    )
    is_valid = col("good")
    with cached(
        parse_archive_records(line_counts).select(
            *line_counts.columns, is_complete_record().alias("good")
        )
    ) as parsed:
        rejects = parsed.filter(~is_valid).withColumn("reason", lit("not_a_record"))
        quarantine.put(
            rejects,
            "archive-compaction",
            origin="ingest_date",
            content="line",
            copies="copies",
        )
        target.write_lines(parsed.filter(is_valid), "compacted")
        return materialize(
            parsed.groupBy("ingest_date").agg(*_line_count_aggregates(is_valid))
        )


def _line_count_aggregates(is_valid: Column) -> list[Column]:
    """Build count aggregates over distinct lines and their ``copies``; ``lines_read`` is the sum of the others."""
    return [
        F.sum("copies").alias("lines_read"),
        F.sum(when(is_valid, 0).otherwise(col("copies"))).alias("bad_lines"),
        F.sum(when(is_valid, col("copies") - 1).otherwise(0)).alias("repeats_dropped"),
        count_if(is_valid).alias("lines_kept"),
    ]
