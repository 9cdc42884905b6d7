"""Streaming jobs that keep a daily table correct despite late or duplicate quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper
from pyspark.sql.streaming import StreamingQuery

from quotelake.jobs.daily import quarantine_unstorable_days
from quotelake.operators.bars import (
    bars_from_candidates,
    daily_summaries,
    deciding_quotes,
    get_boundary_quotes,
    merge_bar_candidates,
)
from quotelake.operators.payloads import (
    validate_records,
    to_usd_quotes,
    drop_valid_payloads,
)
from quotelake.operators.quotes import (
    QUOTE_COLUMNS,
    TICKER_DAY_KEYS,
    lower_tickers,
    usable_quotes,
    with_trade_date,
)
from quotelake.sources import schemas
from quotelake.sources.log import AppendLog
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.scratch import cached, materialize
from quotelake.sources.table import Table
from quotelake.streaming.runner import start_foreach_batch


def _merge_batch_into_state(
    state_path: str, quotes: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the state table; return all tickers' metrics for its dates, and its ticker-day keys.

    The table at ``state_path`` holds the few candidate quotes that determine each ticker's daily bar. The batch
    is reduced to its own candidates before merging, so the cost is independent of how many quotes those dates
    have already received.
    """

    def merge_candidates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_bar_candidates(existing_df.unionByName(updates_df))

    dated_df = with_trade_date(quotes.select(*QUOTE_COLUMNS))
    summaries_df = materialize(daily_summaries(dated_df))
    state_table = Table(
        state_path, f"{schemas.QUOTE}, trade_date date", ("trade_date",)
    )
    affected_dates = state_table.merge(
        materialize(
            deciding_quotes(get_boundary_quotes(dated_df, summaries_df), summaries_df)
        ),
        merge_candidates,
        f"batch-{batch_id}",
    )
    return bars_from_candidates(
        state_table.read(quotes.sparkSession, affected_dates)
    ), summaries_df.select(*TICKER_DAY_KEYS)


def update_daily_metrics(daily: Table, quotes: DataFrame, batch_id: int) -> None:
    """Update the dates in ``daily`` affected by a batch of quotes. ``quotes`` is evaluated twice."""
    metrics_df, _ = _merge_batch_into_state(
        f"{daily.path}/_state/deciding_quotes", quotes, batch_id
    )
    daily.replace_partitions(metrics_df)


def start_daily_metrics(
    quotes: DataFrame, daily: Table, *, run_on: bool = False
) -> StreamingQuery:
    """Start a query that maintains each ticker's daily metrics from USD quotes, including the current day."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_daily_metrics(daily, batch_df, batch_id)

    return start_foreach_batch(
        usable_quotes(quotes).select(*QUOTE_COLUMNS),
        write_batch,
        daily.path,
        run_on=run_on,
    )


def start_records_to_daily(
    records: DataFrame,
    quotes: AppendLog,
    daily: Table,
    quarantine: Quarantine,
    *,
    run_on: bool = False,
) -> StreamingQuery:
    """Start an end-to-end query that validates records, stores their USD quotes and updates the daily table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.put_records(batch_df, f"daily-chain-{batch_id:08}")
            quotes.add(to_usd_quotes(batch_df), batch_id)
            update_daily_metrics(daily, to_usd_quotes(batch_df), batch_id)

    return start_foreach_batch(
        drop_valid_payloads(validate_records(records)),
        write_batch,
        daily.path,
        run_on=run_on,
    )


def start_records_to_history(
    records: DataFrame, history: Table, quarantine: Quarantine, *, run_on: bool = False
) -> StreamingQuery:
    """Start a query that upserts daily metrics into the history table used by the charts.

    Each ticker-day quoted in the stream replaces the existing rows for that ticker and date, matching the
    ticker case-insensitively. All other rows are preserved.
    """

    def upsert_ticker_days(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        update_keys_df = updates_df.select(col("ticker").alias("quoted"), "trade_date")
        unchanged_df = existing_df.withColumn("quoted", upper("ticker")).join(
            update_keys_df, update_keys_df.columns, "anti"
        )
        return unchanged_df.drop("quoted").unionByName(lower_tickers(updates_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"history-chain-{batch_id:08}"
        with cached(batch_df):
            quarantine.put_records(batch_df, load_id)
            metrics_df, batch_keys_df = _merge_batch_into_state(
                f"{history.path}/_state/deciding_quotes",
                to_usd_quotes(batch_df),
                batch_id,
            )
        updates_df = materialize(
            metrics_df.join(batch_keys_df, batch_keys_df.columns, "semi")
        )
        history.merge(
            quarantine_unstorable_days(updates_df, quarantine, load_id),
            upsert_ticker_days,
        )

    return start_foreach_batch(
        drop_valid_payloads(validate_records(records)),
        write_batch,
        history.path,
        run_on=run_on,
    )
