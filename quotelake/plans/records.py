"""Queries on poll responses, stream records and the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.jobs import compaction, publish, quote_table, recovery
from quotelake.operators import deliveries, feed_quality, payloads
from quotelake.operators.csv_lines import quotes_of_lines
from quotelake.operators.quotes import QUOTE_COLUMNS, with_minute
from quotelake.plans import inputs
from quotelake.sources.lake import Lake
from quotelake.sources.raw_archive import explode_object_lines
from quotelake.sources.readers import read_table


def publish_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid JSON poll response to the stream as one line; return the landing folder's records."""
    lake = Lake.scratch(spark)
    publish.publish_responses(
        read_table(spark, data_dir, "poll_responses"), lake.landing, lake.quarantine
    )
    return lake.landing.read(spark).select(
        "response_id", "partition_key", "payload", "price_count"
    )


def poll_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new quote counts and quote age per pair and day, for tuning the polling interval."""
    return deliveries.daily_freshness(read_table(spark, data_dir, "poll_responses"))


def delivery_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate quotes per ticker and day, split into producer duplicates and stream redeliveries."""
    return deliveries.daily_duplicate_counts(inputs.delivered_quotes(spark, data_dir))


def normalize_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid delivery to a ticker, timestamp, quote minute and USD prices."""
    quotes = with_minute(inputs.delivered_quotes(spark, data_dir))
    return quotes.select(
        "sequence_number", "pair", "ticker", "rate_time", "quote_minute", "bid", "ask"
    )


def supported_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stream quotes for the listed pairs, deduplicated by record, with prices as quoted."""
    return payloads.listed_quotes(
        read_table(spark, data_dir, "stream_records"),
        inputs.instruments(spark, data_dir),
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stream records that fail validation; return each with its rejection reason."""
    quarantine = Lake.scratch(spark).quarantine
    quarantine.put_records(
        payloads.validate_records(read_table(spark, data_dir, "stream_records")),
        "records",
    )
    return quarantine.read(spark).select(
        col("origin").alias("sequence_number"),
        "arrived_at",
        col("content").alias("payload"),
        "reason",
        col("copies").alias("deliveries"),
    )


def archive_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw archive with missing stream records that contain a price; return the added records."""
    added_records = recovery.catch_up(
        read_table(spark, data_dir, "stream_records"),
        Lake.scratch(spark).archive,
        older_lines=explode_object_lines(read_table(spark, data_dir, "raw_archive")),
    )
    return added_records.select("sequence_number", "ingest_date", "payload")


def replay_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the USD quotes from the archive's overlapping objects; return the rebuilt table."""
    lake = Lake.scratch(spark)
    recovery.replay(
        explode_object_lines(read_table(spark, data_dir, "raw_archive")),
        lake.replayed_quotes,
        lake.quarantine,
    )
    return lake.replayed_quotes.read(spark).select(
        "sequence_number", *QUOTE_COLUMNS, "copies"
    )


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small, overlapping archive objects into a few files per day; report the lines dropped per day."""
    lake = Lake.scratch(spark)
    lines = explode_object_lines(read_table(spark, data_dir, "raw_archive"))
    return compaction.compact_objects(lines, lake.archive, lake.quarantine)


def unprocessed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker-minutes that are present in the stream but missing from the CSV store."""
    return feed_quality.find_missing_minutes(
        inputs.delivered_quotes(spark, data_dir), inputs.csv_quotes(spark, data_dir)
    )


def reprocess_missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the records for minutes missing from the CSV store; return the added lines."""
    store = Lake.scratch(spark).store
    recovery.reprocess_missed(
        read_table(spark, data_dir, "stream_records"),
        store,
        inputs.csv_lines(spark, data_dir),
    )
    return quotes_of_lines(store.read_lines(spark)).withColumnRenamed(
        "rate_time", "quote_minute"
    )


def merge_stream_into_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's quotes into a copy of the quote table; return it, one row per ticker and timestamp."""
    lake = Lake.scratch(spark)
    quote_table.import_quotes(
        read_table(spark, data_dir, "usd_quotes"), lake.quotes, lake.quarantine
    )
    quote_table.merge_records(
        read_table(spark, data_dir, "stream_records"), lake.quotes, lake.quarantine
    )
    return lake.quotes.read(spark).drop("quote_date")
