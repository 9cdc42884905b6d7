"""End-to-end CLI tests, from synthetic poll responses to chart rows."""

from __future__ import annotations

import shlex
import uuid

import pytest

from quotelake import cli
from quotelake.commands import COMMANDS
from quotelake.functions.times import DAY, MINUTE
from quotelake.sources import schemas
from quotelake.sources.csv_store import CsvStore
from quotelake.streaming.live_tables import LIVE_TABLES
from tests.tables import (
    at,
    make_daily_row,
    parse_date,
    payload,
    record,
    collect_rows,
    write_table,
)

NOON = at("2015-11-03 12:00")


@pytest.fixture
def quotelake(spark, lake, tmp_path, monkeypatch):
    """Provide a CLI runner for the test lake. Given ``columns``, it returns those output columns as sorted rows."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, *columns):
        output_path = str(tmp_path / uuid.uuid4().hex)
        cli.main(
            [
                *shlex.split(command),
                "--lake",
                lake.root,
                *(["--output", output_path] if columns else []),
            ]
        )
        return (
            sorted(collect_rows(spark.read.parquet(output_path), *columns))
            if columns
            else None
        )

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_each_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_catalog_query_prints_rows(spark, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["query", "--name", "daily_metrics", "--data-dir", odd_dir])
    assert "close_ask" in capsys.readouterr().out


def test_pipeline_from_poll_responses_to_charts(spark, lake, quotelake, tmp_path):
    responses = [
        payload("EUR_USD", NOON - DAY, 1.0, 2.0, indent="\t"),
        payload("EUR_USD", NOON, 1.25, 2.0, indent="\t"),
        payload("EUR_USD", NOON, 1.25, 2.0),
        payload("USD_JPY", NOON + MINUTE, 125, 128),
        '{"code": 40}',
        "Service unavailable",
    ]
    polls = [
        (response_id, "EUR_USD", NOON, text)
        for response_id, text in enumerate(responses)
    ]
    quotelake("consume")
    quotelake(
        f"publish --responses {write_table(tmp_path / 'polls.parquet', schemas.POLL_RESPONSES, polls)}"
    )
    count_columns = "delivered", "archived", "processed", "rejected"
    quotelake("consume --only processor")
    assert quotelake("account", *count_columns) == [(5, 0, 4, 1)]
    quotelake("consume --files-per-batch 10")
    assert quotelake("account", *count_columns) == [(5, 4, 4, 1)]
    assert quotelake("rejects", "reason", "rows") == [("no_price", 1), ("not_json", 1)]

    assert quotelake("nightly --run-date 2015-11-04", "ticker", "close_bid") == [
        ("EUR", 1.25),
        ("JPY", 0.008),
    ]
    assert quotelake("backfill --last 2015-11-02", "ticker", "close_bid") == [
        ("EUR", 1.0)
    ]
    history = quotelake(
        "history-chart --tickers eur JPY --metrics max_bid --start '2015 11 1'", "*"
    )
    assert history == [
        (parse_date("2015-11-02"), 1.0, None),
        (parse_date("2015-11-03"), 1.25, 0.008),
    ]
    last_24h = quotelake(
        "day-chart --tickers eur jpy --moment 2015-11-03T12:00:30",
        "ticker",
        "local_minute",
    )
    assert last_24h == [("EUR", at("2015-11-03 04:00"))]
    requests = [
        (n, NOON, "eur", "no_thanks", kind, "", "", ["min_bid"])
        for n, kind in enumerate(("historical", "daily"))
    ]
    serve = f"serve --requests {write_table(tmp_path / 'requests.parquet', schemas.CHART_REQUESTS, requests)}"
    assert quotelake(f"{serve} --chart historical", "series", "price") == [
        ("EUR_min_bid", 1.0),
        ("EUR_min_bid", 1.25),
    ]
    assert quotelake(f"{serve} --chart last_24h", "series", "price") == [
        ("EUR_ask", 2.0),
        ("EUR_bid", 1.25),
    ]

    assert quotelake(
        f"compact --into {tmp_path / 'compact'} --day 2015-11-02", "lines_kept"
    ) == [(1,)]
    assert quotelake(f"compact --into {tmp_path / 'compact'}", "repeats_dropped") == [
        (0,),
        (0,),
        (1,),
    ]
    assert CsvStore(str(tmp_path / "compact")).read_lines(spark).count() == 3
    with pytest.raises(ValueError, match="into itself"):
        quotelake(f"compact --into file:{lake.store.path}/")


def test_recovery_and_maintenance_from_external_tables(
    spark, lake, quotelake, tmp_path
):
    late_record = record(1, NOON + DAY, payload("EUR_USD", NOON, 1.5, 2))
    records = write_table(
        tmp_path / "records.parquet", schemas.STREAM_RECORDS, [late_record]
    )
    quotes = write_table(
        tmp_path / "quotes.parquet", schemas.USD_QUOTES, [("GBP", NOON, 3.0, 4.0, NOON)]
    )
    history = write_table(
        tmp_path / "history.parquet",
        schemas.DAILY_HISTORY,
        [make_daily_row("xau", NOON.date(), 9)],
    )

    assert quotelake(f"catch-up --records {records}", "payload") == [(late_record[3],)]
    assert quotelake(
        f"compact-archive --into {tmp_path / 'compact'}", "lines_kept"
    ) == [(1,)]
    quotelake("replay")
    quotelake(f"reprocess --records {records}")
    quotelake(f"records-to-daily --records {records}")
    assert (
        lake.replayed_quotes.read(spark).count()
        == lake.store.read_lines(spark).count()
        == 1
    )
    assert quotelake("show --table delivered_daily", "close_bid") == [(1.5,)]
    assert quotelake(
        "history-chart --daily-table delivered_daily --tickers eur", "eur_close_bid"
    ) == [(1.5,)]
    quotelake("join-pieces")

    quotelake(f"import-quotes --quotes {quotes}")
    quotelake(f"merge-quotes --records {records}")
    quotelake(f"import-history --history {history} --by-month")
    assert quotelake("repair-late", "ticker", "late_rows") == [("EUR", 1)]
    assert quotelake("upsert-daily", "ticker", "outcome") == [
        ("eur", "replaced"),
        ("gbp", "inserted"),
    ]
    closes = collect_rows(lake.daily(spark).read(spark), "ticker", "close_bid")
    assert sorted(closes) == [("eur", 1.5), ("gbp", 3), ("xau", 9)]
    assert quotelake("repair-history", "outcome") == [("beyond_repair",)] * 3


def test_stream_records_populate_history_and_delivery_report(quotelake, tmp_path):
    text = payload("USD_JPY", NOON, 125, 128)
    records = write_table(
        tmp_path / "records.parquet", schemas.STREAM_RECORDS, [record(1, NOON, text)]
    )
    polls = write_table(
        tmp_path / "polls.parquet", schemas.POLL_RESPONSES, [(7, "USD_JPY", NOON, text)]
    )
    quotelake(f"records-to-history --records {records}")
    assert quotelake("history-chart --tickers jpy", "jpy_close_bid") == [(0.008,)]
    quotelake(f"poll-delivery --responses {polls} --records {records}")
    assert quotelake("show --table polled_quotes", "response_id", "record_count") == [
        (7, 1)
    ]


def test_live_tables_can_be_updated_shown_and_read_as_parquet(
    spark, lake, quotelake, odd_dir, pool
):
    def update_and_check(table):
        source = "poll_responses" if table == "poll_health" else "usd_quotes"
        quotelake(f"live --table {table} --source {odd_dir}/{source}.parquet")
        return (
            0
            < len(quotelake(f"show --table {table}", "*"))
            <= spark.read.parquet(lake.path(table)).count()
        )

    quotelake(f"import-history --history {odd_dir}/daily_history.parquet --by-month")
    assert all(list(pool.map(update_and_check, LIVE_TABLES)))
