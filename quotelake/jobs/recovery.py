"""Recovery jobs for consumer outages: backfill missing records and rebuild quotes from the archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, trim, when

from quotelake.operators.csv_lines import quotes_of_lines
from quotelake.operators.feed_quality import filter_to_missing_minutes
from quotelake.operators.payloads import (
    parse_archive_records,
    validate_records,
    to_usd_quotes,
    is_complete_record,
    filter_priced_records,
)
from quotelake.operators.quotes import QUOTE_COLUMNS, with_minute
from quotelake.sources.csv_store import CsvStore
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.raw_archive import RawArchive
from quotelake.sources.scratch import cached
from quotelake.sources.table import Table


def catch_up(
    records: DataFrame, archive: RawArchive, older_lines: DataFrame | None = None
) -> DataFrame:
    """Backfill priced records whose sequence numbers are missing from the archive, and return the added records.

    ``older_lines`` are lines archived elsewhere and also count as present. Records are written to a new
    archive part, so existing objects are never modified. The job is idempotent.
    """
    spark = records.sparkSession
    lines = archive.read_lines(spark)
    if older_lines is not None:
        lines = lines.unionByName(older_lines)
    archived_keys = (
        parse_archive_records(lines).select("sequence_number").dropna().distinct()
    )
    priced_records = filter_priced_records(records).dropDuplicates(["sequence_number"])
    missing_records = priced_records.join(archived_keys, "sequence_number", "anti")
    part_name = f"catch-up-{uuid.uuid4().hex}"
    archive.write(missing_records, part_name)
    return archive.read_records(spark, part_name)


def reprocess_missed(
    records: DataFrame, store: CsvStore, older_lines: DataFrame | None = None
) -> None:
    """Append deduplicated, valid records for each (ticker, minute) that has no valid line in ``store``.

    ``older_lines`` are lines stored elsewhere and also count as present. The job is idempotent, since
    backfilled minutes are no longer missing on a rerun.
    """
    lines = store.read_lines(records.sparkSession).select("csv_line")
    if older_lines is not None:
        lines = lines.union(older_lines.select("csv_line"))
    quotes = (
        to_usd_quotes(validate_records(records))
        .select("sequence_number", *QUOTE_COLUMNS)
        .distinct()
    )
    store.append(filter_to_missing_minutes(with_minute(quotes), quotes_of_lines(lines)))


def replay(lines: DataFrame, table: Table, quarantine: Quarantine) -> None:
    """Rebuild the USD quotes in ``table`` from the distinct records in the archive ``lines``.

    Archive objects overlap, so records are deduplicated and counted first to parse each payload only once.
    """
    is_complete = is_complete_record()
    entries = parse_archive_records(lines.filter(trim("line") != "")).select(
        is_complete.alias("is_record"),
        when(is_complete, col("sequence_number"))
        .otherwise(col("object_key"))
        .alias("sequence_number"),
        when(is_complete, col("payload")).otherwise(col("line")).alias("payload"),
    )
    records = entries.groupBy(*entries.columns).agg(count("*").alias("copies"))
    reason = when(col("is_record"), col("reason")).otherwise("not_a_record")
    with cached(
        validate_records(records).withColumn("reason", reason)
    ) as validated_records:
        rejected_records = validated_records.filter(col("reason").isNotNull())
        quarantine.put(
            rejected_records,
            "replay",
            origin="sequence_number",
            content="payload",
            copies="copies",
        )
        table.replace_partitions(to_usd_quotes(validated_records))
