"""CLI commands. Each function's parameters become its options and its docstring becomes its help text.

Jobs read from the lake's stream and stores by default; pass a Parquet path to override the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from quotelake.functions.times import DAY, PACIFIC, as_utc
from quotelake.jobs import compaction, daily, quote_table, recovery, retirement, serving
from quotelake.jobs.publish import publish_responses
from quotelake.operators import charts
from quotelake.operators.csv_lines import quotes_of_lines
from quotelake.operators.quotes import usable_quotes
from quotelake.plans.catalog import QUERIES
from quotelake.sources import files, schemas
from quotelake.sources.csv_store import CsvStore, is_file_for_day
from quotelake.sources.lake import Lake
from quotelake.sources.raw_archive import RawArchive, explode_object_lines
from quotelake.sources.readers import read_parquet, stream_folder
from quotelake.streaming import consumers
from quotelake.streaming.daily import start_records_to_daily, start_records_to_history
from quotelake.streaming.live_tables import get_live_table, read_live_table
from quotelake.streaming.poll_delivery import union_payload_streams, polled_quotes
from quotelake.streaming.runner import await_all


def publish(
    spark: SparkSession, lake: Lake, responses: str, load: str = "publish"
) -> None:
    """Publish valid JSON poll responses to the quote stream, skipping those already published."""
    publish_responses(
        read_parquet(spark, responses, schemas.POLL_RESPONSES),
        lake.landing,
        lake.quarantine,
        load,
    )


def consume(
    spark: SparkSession,
    lake: Lake,
    only: str | None = None,
    records: str | None = None,
    run_on: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Archive stream records and append their USD quotes to the CSV store."""
    stream = _read_record_stream(spark, lake, records, files_per_batch)
    await_all(
        consumers.start_consumers(
            stream, lake.archive, lake.store, lake.quarantine, only=only, run_on=run_on
        )
    )


def account(spark: SparkSession, lake: Lake, records: str | None = None) -> DataFrame:
    """Count delivered, archived, processed and rejected records by arrival date."""
    return consumers.account_for_records(
        _read_records(spark, lake, records), lake.archive, lake.store, lake.quarantine
    )


def records_to_daily(
    spark: SparkSession,
    lake: Lake,
    records: str | None = None,
    run_on: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Update a live daily table directly from stream records, including arbitrarily late data."""
    stream = _read_record_stream(spark, lake, records, files_per_batch)
    table = lake.live_daily("delivered_daily")
    start_records_to_daily(
        stream, lake.delivered_quotes, table, lake.quarantine, run_on=run_on
    ).awaitTermination()


def records_to_history(
    spark: SparkSession,
    lake: Lake,
    records: str | None = None,
    run_on: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Load stream records into the stored daily table, upserting by ticker and trade date."""
    stream = _read_record_stream(spark, lake, records, files_per_batch)
    start_records_to_history(
        stream, lake.daily(spark), lake.quarantine, run_on=run_on
    ).awaitTermination()


def poll_delivery(
    spark: SparkSession,
    lake: Lake,
    responses: str,
    records: str | None = None,
    run_on: bool = False,
) -> None:
    """Track which polled quotes have reached the stream, reading poll responses from a landing directory."""
    response_stream = stream_folder(spark, responses, schemas.POLL_RESPONSES)
    payloads = union_payload_streams(
        response_stream, _read_record_stream(spark, lake, records, None)
    )
    polled_quotes(lake.path("polled_quotes")).start(
        payloads, run_on=run_on
    ).awaitTermination()


def live(
    spark: SparkSession,
    lake: Lake,
    table: str,
    source: str,
    run_on: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Update a live table by streaming quotes or poll responses from a landing directory."""
    target = get_live_table(lake, table)
    target.start(
        stream_folder(spark, source, target.source_schema, files_per_batch),
        run_on=run_on,
    ).awaitTermination()


def show(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Show the current contents of a live table."""
    return read_live_table(spark, lake, table)


def rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count quarantined rows by load and reason, most frequent first."""
    grouped = lake.quarantine.read(spark).groupBy("load", "reason")
    return grouped.agg(F.sum("copies").alias("rows")).orderBy(
        desc("rows"), "load", "reason"
    )


def nightly(
    spark: SparkSession,
    lake: Lake,
    run_date: date | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Load the daily table from yesterday's CSV files."""
    run_date = run_date or datetime.now(UTC).date()
    day_lines = _read_lines(spark, lake, lines, run_date - DAY)
    return daily.load_yesterday(day_lines, run_date, lake.daily(spark), lake.quarantine)


def backfill(
    spark: SparkSession,
    lake: Lake,
    first: date | None = None,
    last: date | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Backfill the daily table from the CSV store, for all dates or a date range."""
    return daily.backfill(
        _read_lines(spark, lake, lines), lake.daily(spark), lake.quarantine, first, last
    )


def import_history(
    spark: SparkSession, lake: Lake, history: str, by_month: bool = False
) -> None:
    """Upsert historical daily metrics into the daily table by ticker and trade date."""
    daily.upsert_days(
        read_parquet(spark, history, schemas.DAILY_HISTORY), lake.daily(spark, by_month)
    )


def upsert_daily(
    spark: SparkSession, lake: Lake, quotes: str | None = None
) -> DataFrame:
    """Recompute every ticker-day in the quote table and upsert it into the daily table."""
    return daily.upsert_from_quotes(
        _read_quotes(spark, lake, quotes), lake.daily(spark), lake.quarantine
    )


def repair_late(
    spark: SparkSession, lake: Lake, quotes: str | None = None
) -> DataFrame:
    """Recompute only the daily table's ticker-days with quotes that arrived after the trade date."""
    return daily.repair_late_days(
        _read_quotes(spark, lake, quotes), lake.daily(spark), lake.quarantine
    )


def repair_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Replace each duplicated or invalid ticker-day in the daily table with one consistent row."""
    return daily.repair_stored_days(spark, lake.daily(spark))


def import_quotes(
    spark: SparkSession, lake: Lake, quotes: str, load: str = "import-quotes"
) -> None:
    """Import quotes into the quote table, keeping the latest arrival per ticker and timestamp."""
    quote_table.import_quotes(
        read_parquet(spark, quotes, schemas.USD_QUOTES),
        lake.quotes,
        lake.quarantine,
        load,
    )


def merge_quotes(
    spark: SparkSession,
    lake: Lake,
    records: str | None = None,
    load: str = "merge-records",
) -> None:
    """Upsert the stream's quotes into the quote table."""
    quote_table.merge_records(
        _read_records(spark, lake, records), lake.quotes, lake.quarantine, load
    )


def catch_up(
    spark: SparkSession,
    lake: Lake,
    records: str | None = None,
    objects: str | None = None,
) -> DataFrame:
    """Backfill price records missing from the raw archive, e.g. after a consumer outage."""
    older_lines = _read_object_lines(spark, objects) if objects else None
    return recovery.catch_up(
        _read_records(spark, lake, records), lake.archive, older_lines
    )


def reprocess(spark: SparkSession, lake: Lake, records: str | None = None) -> None:
    """Backfill ticker-minutes missing from the CSV store, e.g. after a consumer outage."""
    recovery.reprocess_missed(_read_records(spark, lake, records), lake.store)


def replay(spark: SparkSession, lake: Lake, objects: str | None = None) -> None:
    """Rebuild the USD quotes from the raw archive."""
    recovery.replay(
        _read_archive_lines(spark, lake, objects), lake.replayed_quotes, lake.quarantine
    )


def join_pieces(spark: SparkSession, lake: Lake, day: date | None = None) -> None:
    """Merge the parts of each daily CSV file into one file, for all dates or one. Stop the processor first."""
    lake.store.join_pieces(spark, [day] if day else None)


def retire(spark: SparkSession, lake: Lake, run_date: date | None = None) -> DataFrame:
    """Move daily files older than yesterday to cold storage, if they have been loaded into the daily table."""
    run_date = run_date or datetime.now(UTC).date()
    history = lake.daily(spark).read(spark)
    return retirement.archive_expired_files(
        lake.store, lake.cold_store, history, run_date
    )


def compact(
    spark: SparkSession,
    lake: Lake,
    into: str,
    day: date | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Compact the CSV store, or one day of it, into another directory, dropping duplicate and invalid lines."""
    _require_distinct_paths(spark, into, lake.store.path)
    load = f"compaction-{day or 'all'}"
    return compaction.compact_files(
        _read_lines(spark, lake, lines, day), CsvStore(into), lake.quarantine, load
    )


def compact_archive(
    spark: SparkSession, lake: Lake, into: str, objects: str | None = None
) -> DataFrame:
    """Compact the raw archive into another directory, as a few deduplicated files per day."""
    _require_distinct_paths(spark, into, lake.archive.path)
    return compaction.compact_objects(
        _read_archive_lines(spark, lake, objects), RawArchive(into), lake.quarantine
    )


def history_chart(
    spark: SparkSession,
    lake: Lake,
    tickers: Sequence[str],
    metrics: Sequence[str] = ("close_bid", "close_ask"),
    start: str | None = None,
    end: str | None = None,
    daily_table: str = "daily",
) -> DataFrame:
    """Show currencies' daily metrics over a date range, side by side."""
    return charts.overlay_by_date(
        _read_daily_rows(spark, lake, daily_table), tickers, metrics, start, end
    )


def day_chart(
    spark: SparkSession,
    lake: Lake,
    tickers: Sequence[str],
    moment: datetime | None = None,
    zone: str = PACIFIC,
) -> DataFrame:
    """Show per-minute prices for the last 24 hours. Reads only two daily files per currency."""
    moment, tickers = as_utc(moment or datetime.now(UTC)), [
        ticker.upper() for ticker in tickers
    ]
    lines = lake.store.read_lines(spark, [moment.date() - DAY, moment.date()], tickers)
    return charts.overlay_last_24h(quotes_of_lines(lines), tickers, moment, zone)


def serve(
    spark: SparkSession,
    lake: Lake,
    requests: str,
    chart: str,
    zone: str = PACIFIC,
    daily_table: str = "daily",
) -> DataFrame:
    """Return the labelled series for every request of the given chart type in a request table."""
    chart_requests = read_parquet(spark, requests, schemas.CHART_REQUESTS)
    if chart == "historical":
        return charts.historical_series(
            chart_requests, _read_daily_rows(spark, lake, daily_table)
        )
    if chart == "last_24h":
        return serving.last_days_from_files(chart_requests, lake.store, zone)
    return serving.last_days_as_known(chart_requests, lake.delivered_quotes, zone)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[name](spark, data_dir)


def _read_daily_rows(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return (
        lake.daily(spark).read(spark)
        if name == "daily"
        else read_live_table(spark, lake, name)
    )


def _read_record_stream(
    spark: SparkSession, lake: Lake, path: str | None, files_per_batch: int | None
) -> DataFrame:
    if path:
        return stream_folder(spark, path, schemas.STREAM_RECORDS, files_per_batch)
    return lake.landing.stream(spark, files_per_batch)


def _read_records(spark: SparkSession, lake: Lake, path: str | None) -> DataFrame:
    return (
        read_parquet(spark, path, schemas.STREAM_RECORDS)
        if path
        else lake.landing.read(spark)
    )


def _read_lines(
    spark: SparkSession, lake: Lake, path: str | None, day: date | None = None
) -> DataFrame:
    if not path:
        return lake.store.read_lines(spark, [day] if day else None)
    lines = read_parquet(spark, path, schemas.QUOTE_LINES)
    return lines.filter(is_file_for_day(day)) if day else lines


def _read_quotes(spark: SparkSession, lake: Lake, path: str | None) -> DataFrame:
    return usable_quotes(
        read_parquet(spark, path, schemas.USD_QUOTES)
        if path
        else lake.quotes.read(spark)
    )


def _read_object_lines(spark: SparkSession, path: str) -> DataFrame:
    return explode_object_lines(read_parquet(spark, path, schemas.RAW_ARCHIVE))


def _read_archive_lines(
    spark: SparkSession, lake: Lake, objects: str | None
) -> DataFrame:
    lines = lake.archive.read_lines(spark)
    return lines.unionByName(_read_object_lines(spark, objects)) if objects else lines


def _require_distinct_paths(spark: SparkSession, target: str, source: str) -> None:
    if files.is_same_path(spark, target, source):
        raise ValueError(
            "Compacting a store into itself could lose lines; name another folder."
        )


COMMANDS = (
    publish,
    consume,
    account,
    records_to_daily,
    records_to_history,
    poll_delivery,
    live,
    show,
    rejects,
    nightly,
    backfill,
    import_history,
    upsert_daily,
    repair_late,
    repair_history,
    import_quotes,
    merge_quotes,
    catch_up,
    reprocess,
    replay,
    join_pieces,
    retire,
    compact,
    compact_archive,
    history_chart,
    day_chart,
    serve,
    query,
)
