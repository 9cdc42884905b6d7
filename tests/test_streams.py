"""Streaming results must match the batch SQL regardless of batch boundaries, arrival order, restarts and replays."""

from __future__ import annotations

import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.functions.times import DAY, HOUR, MINUTE
from quotelake.jobs.serving import last_days_as_known
from quotelake.operators.charts import historical_series
from quotelake.operators.quotes import QUOTE_COLUMNS
from quotelake.sources import schemas
from quotelake.sources.readers import read_table, stream_folder, stream_table
from quotelake.streaming import daily, dedup, poll_delivery, views
from tests.compare import run_sql
from tests.tables import (
    at,
    make_df,
    payload,
    get_query_plan,
    record,
    collect_rows,
    write_table,
)

NOON = at("2015-11-03 12:00")


def run_pipeline(spark, records_df, lake, data_dir):
    table = lake.live_daily("daily")
    daily.start_records_to_daily(
        records_df, lake.delivered_quotes, table, lake.quarantine
    ).awaitTermination()
    return table.read(spark)


def run_history_chart(spark, records_df, lake, data_dir):
    table = lake.daily(spark, by_month=True)
    if not Path(table.path).exists():
        table.replace_partitions(read_table(spark, data_dir, "daily_history"))
    daily.start_records_to_history(
        records_df, table, lake.quarantine
    ).awaitTermination()
    return historical_series(
        read_table(spark, data_dir, "chart_requests"), table.read(spark)
    )


def run_poll_delivery(spark, records_df, lake, data_dir):
    view = poll_delivery.polled_quotes(lake.path("view"))
    view.start(
        poll_delivery.union_payload_streams(
            stream_table(spark, data_dir, "poll_responses"), records_df
        )
    ).awaitTermination()
    return view.read(spark)


def run_daily_metrics(spark, quotes_df, lake, data_dir):
    daily.start_daily_metrics(quotes_df, lake.live_daily("daily")).awaitTermination()
    return lake.live_daily("daily").read(spark)


def run_dedup(spark, quotes_df, lake, data_dir):
    dedup.start_dedup(quotes_df, lake.quote_log("log")).awaitTermination()
    return lake.quote_log("log").read(spark).select(*QUOTE_COLUMNS)


def make_view_runner(view_factory):
    def run_view(spark, stream_df, lake, data_dir):
        extra_args = {
            views.latest_quotes: [
                lambda session: read_table(session, data_dir, "instruments")
            ],
            views.range_breakouts: [
                lambda session: read_table(session, data_dir, "daily_history")
            ],
        }
        view = view_factory(lake.path("view"), *extra_args.get(view_factory, []))
        view.start(stream_df).awaitTermination()
        return view.read(spark)

    return run_view


def delete_last_commits(lake):
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commit_dirs = list(Path(lake.root).glob("*/_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for file in commit_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes rows to a new file in the source directory and reads the directory as a stream."""

    def land_rows(schema, rows):
        source_dir = tmp_path / "source"
        write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", schema, rows
        )
        return stream_folder(spark, str(source_dir), schema)

    return land_rows


def test_late_record_updates_only_its_date_partition(spark, lake, land):
    def ingest_quotes(*quotes):
        rows = [record(bid, NOON, payload("EUR_USD", ts, bid, 9)) for ts, bid in quotes]
        return run_pipeline(spark, land(schemas.STREAM_RECORDS, rows), lake, None)

    ingest_quotes((NOON - 5 * DAY, 2), (NOON, 3))
    unaffected_files = lake.live_daily("daily").read(spark, ["2015-11-03"]).inputFiles()
    ingest_quotes((NOON, 0))
    daily_df = ingest_quotes((NOON - 5 * DAY - HOUR, 1))
    assert sorted(collect_rows(daily_df, "open_bid", "close_bid")) == [(1, 2), (3, 3)]
    assert (
        lake.live_daily("daily").read(spark, ["2015-11-03"]).inputFiles()
        == unaffected_files
    )
    assert lake.delivered_quotes.read(spark).count() == 3
    assert collect_rows(lake.quarantine.read(spark), "reason") == [("bad_price",)]


def list_data_files(path):
    return set(Path(path).glob("*=*/**/part-*"))


@pytest.mark.parametrize(
    "build",
    [
        views.minute_means,
        views.euro_rates,
        views.sliding_summaries,
        views.quote_sessions,
    ],
)
def test_view_update_does_not_read_or_rewrite_existing_files(spark, lake, build):
    view = build(lake.path("view"))
    view.update(
        make_df(
            spark,
            schemas.QUOTE,
            [("EUR", NOON - n * MINUTE, 1.0, 2.0) for n in range(700)],
        ),
        0,
    )
    existing_files = list_data_files(view.table.path)
    for file in existing_files:
        # Corrupt the file so that any read fails.
        file.write_bytes(b"damaged")
    view.update(make_df(spark, schemas.QUOTE, [("EUR", NOON, 1.0, 2.0)]), 1)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(view.table.path) ^ existing_files
    )
    assert rows_written == (24 if build is views.sliding_summaries else 1)


def test_compaction_leaves_one_file_per_date_and_preserves_totals(spark, lake):
    view = views.minute_means(lake.path("view"))
    view = replace(view, table=replace(view.table, batches_per_era=3))
    for batch_id in (0, 1, 2, 2, 3):
        quotes = [("EUR", ts, 1.0 + batch_id, 9.0) for ts in (NOON, NOON - DAY)]
        view.update(make_df(spark, schemas.QUOTE, quotes), batch_id)
    assert collect_rows(view.read(spark), "bid", "row_count") == [(2.5, 4)] * 2
    assert len(list_data_files(view.table.path)) == view.table.read(spark).count() == 4


def test_dedup_pushes_down_batch_time_range_to_log_scan(spark, lake, monkeypatch):
    log, captured_plans = lake.quote_log("log"), []
    quotes = [("EUR", NOON - n * MINUTE, 1.0, 2.0) for n in range(700)]
    dedup.append_new_quotes(log, make_df(spark, schemas.QUOTE, quotes), 0)
    dedup.append_new_quotes(
        log, make_df(spark, schemas.QUOTE, [*quotes[::7], ("EUR", NOON, 1.0, 3.0)]), 1
    )
    assert log.read(spark).count() == 701

    monkeypatch.setattr(
        type(log),
        "add",
        lambda self, df, batch_id: captured_plans.append(get_query_plan(df)),
    )
    dedup.append_new_quotes(log, make_df(spark, schemas.QUOTE, quotes[:1]), 2)
    assert (
        "GreaterThanOrEqual(rate_time,2015-11-03T12:00), LessThan(rate_time,2015-11-03T12:01)"
        in captured_plans[0]
    )
