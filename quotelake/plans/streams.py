"""Streaming queries that process a source table to completion and return the contents of the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from quotelake.functions.prices import metrics_as_doubles
from quotelake.jobs.daily import backfill
from quotelake.jobs.publish import publish_responses
from quotelake.jobs.serving import last_days_as_known
from quotelake.operators.charts import historical_series
from quotelake.operators.csv_lines import added_lines, parse_lines
from quotelake.operators.quotes import QUOTE_COLUMNS, TICKER_DAY_KEYS
from quotelake.plans import inputs
from quotelake.sources.lake import Lake
from quotelake.sources.readers import read_table, stream_table
from quotelake.sources.scratch import create_scratch_folder
from quotelake.streaming import consumers, daily, dedup, poll_delivery, views
from quotelake.streaming.runner import await_all


def stream_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stream record that contains a price, partitioned by arrival date; return the archive."""
    archive = Lake.scratch(spark).archive
    consumers.start_archiver(
        stream_table(spark, data_dir, "stream_records"), archive
    ).awaitTermination()
    return archive.read_records(spark)


def stream_ingest_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid stream record to the CSV store as a USD quote; return the stored rows."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "stream_records")
    consumers.start_processor(records, lake.store, lake.quarantine).awaitTermination()
    day_folder = substring_index("object_key", "/", 4).alias("folder")
    return parse_lines(lake.store.read_lines(spark)).select(
        day_folder, "ticker", "quote_minute", "bid", "ask"
    )


def stream_two_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archiver and processor concurrently on one stream; reconcile record counts by arrival date."""
    lake = Lake.scratch(spark)
    sinks = lake.archive, lake.store, lake.quarantine
    await_all(
        consumers.start_consumers(
            stream_table(spark, data_dir, "stream_records"), *sinks
        )
    )
    return consumers.account_for_records(
        read_table(spark, data_dir, "stream_records"), *sinks
    )


def polls_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run poll responses through the producer, consumers and CSV store; return the resulting daily table."""
    lake = Lake.scratch(spark)
    table = lake.daily(spark)
    publish_responses(
        read_table(spark, data_dir, "poll_responses"), lake.landing, lake.quarantine
    )
    await_all(
        consumers.start_consumers(
            lake.landing.stream(spark), lake.archive, lake.store, lake.quarantine
        )
    )
    backfill(lake.store.read_lines(spark), table, lake.quarantine)
    return table.read(spark).select(*TICKER_DAY_KEYS, *metrics_as_doubles())


def stream_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw stream records to a daily table; return that table."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "stream_records")
    table = lake.live_daily("delivered_daily")
    daily.start_records_to_daily(
        records, lake.delivered_quotes, table, lake.quarantine
    ).awaitTermination()
    return table.read(spark)


def stream_to_history_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream into a copy of the daily table and serve historical chart requests from it."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "stream_records")
    table = lake.daily(spark, by_month=True)
    table.replace_partitions(inputs.history(spark, data_dir))
    daily.start_records_to_history(records, table, lake.quarantine).awaitTermination()
    return historical_series(inputs.requests(spark, data_dir), table.read(spark))


def stream_to_24h_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stream's quotes and serve each 24-hour chart request from those received by the request time."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "stream_records")
    consumers.start_quote_logger(
        records, lake.delivered_quotes, lake.quarantine
    ).awaitTermination()
    return last_days_as_known(inputs.requests(spark, data_dir), lake.delivered_quotes)


def stream_append_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stream quotes to a copy of the CSV store and compact to one file per key; return per-file stats."""
    lake = Lake.scratch(spark)
    records = stream_table(spark, data_dir, "stream_records")
    existing_lines = inputs.storable_lines(spark, data_dir)
    lake.store.write_files(existing_lines, order=())
    consumers.start_processor(records, lake.store, lake.quarantine).awaitTermination()
    lake.store.join_pieces(spark)
    return added_lines(existing_lines, lake.store.read_lines(spark))


def stream_poll_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream record count and first arrival time for each polled quote."""
    view = poll_delivery.polled_quotes(create_scratch_folder(spark, "polled-quotes"))
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("poll_responses", "stream_records")
    ]
    view.start(poll_delivery.union_payload_streams(*streams)).awaitTermination()
    return view.read(spark)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's daily metrics as quotes arrive; return the daily table."""
    table = Lake.scratch(spark).live_daily("daily_metrics")
    daily.start_daily_metrics(
        stream_table(spark, data_dir, "usd_quotes"), table
    ).awaitTermination()
    return table.read(spark)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote stream, keeping distinct prices at the same timestamp; return the written quotes."""
    quote_log = Lake.scratch(spark).quote_log("distinct_quotes")
    dedup.start_dedup(
        stream_table(spark, data_dir, "usd_quotes"), quote_log
    ).awaitTermination()
    return quote_log.read(spark).select(*QUOTE_COLUMNS)


def _refresh_and_read(
    view: views.LiveView, spark: SparkSession, data_dir: str, source: str = "usd_quotes"
) -> DataFrame:
    view.start(stream_table(spark, data_dir, source)).awaitTermination()
    return view.read(spark)


def stream_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-minute mean prices used by the 24-hour chart."""
    return _refresh_and_read(
        views.minute_means(create_scratch_folder(spark, "minute-means")),
        spark,
        data_dir,
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a view of the latest quote per ticker."""
    view = views.latest_quotes(
        create_scratch_folder(spark, "board"),
        lambda session: inputs.instruments(session, data_dir),
    )
    return _refresh_and_read(view, spark, data_dir)


def stream_sliding_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-ticker aggregates over a 24-hour window that slides every hour."""
    return _refresh_and_read(
        views.sliding_summaries(create_scratch_folder(spark, "sliding")),
        spark,
        data_dir,
    )


def stream_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ticker's per-minute EUR cross rate, regardless of which of the two quotes arrives first."""
    return _refresh_and_read(
        views.euro_rates(create_scratch_folder(spark, "euro-rates")), spark, data_dir
    )


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one breakout alert per ticker, day and direction for bids outside the previous day's range."""
    view = views.range_breakouts(
        create_scratch_folder(spark, "breakouts"),
        lambda session: inputs.history(session, data_dir),
    )
    return _refresh_and_read(view, spark, data_dir)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain session windows of feed activity per ticker; a late quote may merge two sessions."""
    return _refresh_and_read(
        views.quote_sessions(create_scratch_folder(spark, "sessions")), spark, data_dir
    )


def stream_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of the price service's priced, error and malformed responses per pair and hour."""
    return _refresh_and_read(
        views.poll_health(create_scratch_folder(spark, "poll-health")),
        spark,
        data_dir,
        "poll_responses",
    )
