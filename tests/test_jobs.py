"""Tests for batch job output and idempotency. Invalid input is synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from quotelake.functions.times import MINUTE
from quotelake.jobs import compaction, daily, publish, quote_table, recovery, retirement
from quotelake.operators.history_quality import audit_history
from quotelake.operators.quotes import QUOTE_COLUMNS
from quotelake.sources import schemas
from quotelake.sources.csv_store import CsvStore
from quotelake.sources.raw_archive import RawArchive, explode_object_lines
from quotelake.sources.readers import read_table
from tests.tables import (
    make_archive_line,
    at,
    collect_row_counts,
    make_daily_row,
    make_df,
    parse_date,
    payload,
    record,
    collect_rows,
)

MONDAY = parse_date("2015-11-02")
TUESDAY = parse_date("2015-11-03")
WEDNESDAY = parse_date("2015-11-04")
NOON = at("2015-11-03 12:00")


def make_quote_lines_df(spark, *lines):
    keys = [
        f"{line[:3]}/{line[4:14].replace('-', '/')}/TODAYS-DATA.csv" for line in lines
    ]
    return make_df(spark, schemas.QUOTE_LINES, list(zip(keys, lines)))


def read_close_bids(spark, table):
    return sorted(collect_rows(table.read(spark), "ticker", "trade_date", "close_bid"))


def try_parse_json(text):
    try:
        return [json.loads(text)]
    except (TypeError, ValueError):
        return None


def test_valid_json_responses_are_published_once_with_values_preserved(
    spark, lake, data_dir
):
    responses = read_table(spark, data_dir, "poll_responses")
    for batch in (responses.filter("response_id % 2 = 0"), responses, responses):
        publish.publish_responses(batch, lake.landing, lake.quarantine)

    parsed = {
        response_id: try_parse_json(text)
        for response_id, text in collect_rows(responses, "response_id", "response_text")
    }
    published = sorted(
        collect_rows(
            lake.landing.read(spark),
            "response_id",
            "partition_key",
            "payload",
            "price_count",
        )
    )
    assert [row[0] for row in published] == sorted(
        response_id for response_id in parsed if parsed[response_id]
    )
    for response_id, partition_key, line, price_count in published:
        (body,) = parsed[response_id]
        prices = body.get("prices") if isinstance(body, dict) else None
        assert (partition_key, json.loads(line)) == ("filler", body)
        assert price_count == (len(prices) if isinstance(prices, list) else None)
        assert not set(line) & set("\r\n")
    assert len(published) + lake.quarantine.read(spark).count() == len(parsed)


@pytest.mark.parametrize("by_month", [False, True])
def test_nightly_rerun_overwrites_only_target_date(spark, lake, by_month):
    existing = make_df(
        spark,
        schemas.DAILY_HISTORY,
        [make_daily_row("eur", MONDAY, 5), make_daily_row("gbp", TUESDAY, 6)],
    )
    lake.daily(spark, by_month).replace_partitions(existing)
    lines = make_quote_lines_df(
        spark,
        "EUR,2015-11-03 00:00,1.3,2",
        "eur,2015-11-03 23:59,1.1,2",
        "EUR,2015-11-03 12:00,None,2",
        "EUR,2015-11-04 00:00,9,9",
        "EUR,2015-11-04 00:01,9",
    )
    for _ in range(2):
        report = daily.load_yesterday(
            lines, WEDNESDAY, lake.daily(spark), lake.quarantine
        )
    assert sorted(collect_rows(report, "ticker", "close_bid")) == [
        ("EUR", 1.3),
        ("eur", 1.1),
    ]
    assert read_close_bids(spark, lake.daily(spark)) == [
        ("eur", MONDAY, 5),
        ("eur", TUESDAY, Decimal("1.1")),
    ]
    assert collect_rows(lake.quarantine.read(spark), "content", "copies") == [
        ("EUR,2015-11-03 12:00,None,2", 1)
    ]


def test_backfill_respects_date_range_and_writes_one_row_per_day(spark, lake):
    lines = make_quote_lines_df(
        spark, *[f"EUR,2015-11-0{day} 10:00,{day},9" for day in (2, 3, 4)] * 2
    )
    table = lake.daily(spark)
    daily.backfill(lines, table, lake.quarantine, TUESDAY, TUESDAY)
    assert read_close_bids(spark, table) == [("eur", TUESDAY, 3)]
    daily.backfill(lines, table, lake.quarantine)
    assert read_close_bids(spark, table) == [
        ("eur", MONDAY, 2),
        ("eur", TUESDAY, 3),
        ("eur", WEDNESDAY, 4),
    ]


def test_loading_one_ticker_preserves_other_tickers_on_same_date(spark, lake):
    table = lake.daily(spark)
    for ticker in ("gbp", "JPY"):
        daily.upsert_days(
            make_df(spark, schemas.DAILY_HISTORY, [make_daily_row(ticker, TUESDAY, 7)]),
            table,
        )
        quotes = make_df(spark, schemas.USD_QUOTES, [(ticker, NOON, 1.0, 2.0, NOON)])
        quote_table.import_quotes(quotes, lake.quotes, lake.quarantine)
    daily.backfill(
        make_quote_lines_df(spark, "EUR,2015-11-03 10:00,3,9"), table, lake.quarantine
    )
    assert read_close_bids(spark, table) == [
        ("eur", TUESDAY, 3),
        ("gbp", TUESDAY, 7),
        ("jpy", TUESDAY, 7),
    ]
    assert sorted(collect_rows(lake.quotes.read(spark), "ticker", "outcome")) == [
        ("JPY", "kept"),
        ("gbp", "kept"),
    ]


@pytest.mark.parametrize(
    ("job", "yen"), [(daily.upsert_from_quotes, 3), (daily.repair_late_days, 7)]
)
def test_recomputed_days_replace_only_matching_rows(spark, lake, job, yen):
    existing = [
        make_daily_row(ticker, TUESDAY, 7)
        for ticker in ("eur", "eur", "gbp", "gbp", "jpy")
    ]
    quotes = [
        ("EUR", NOON, 1.0, 9.0, at("2015-11-04")),
        ("EUR", NOON + MINUTE, 2.0, 9.0, NOON),
    ]
    quotes += [("JPY", NOON, 3.0, 9.0, at("2015-11-03 23:59:59"))]
    table = lake.daily(spark)
    table.replace_partitions(make_df(spark, schemas.DAILY_HISTORY, existing))
    for _ in range(2):
        job(make_df(spark, schemas.USD_QUOTES, quotes), table, lake.quarantine)
        assert [row[::2] for row in read_close_bids(spark, table)] == [
            ("eur", 2),
            ("gbp", 7),
            ("gbp", 7),
            ("jpy", yen),
        ]


def test_merge_records_is_idempotent(spark, lake, odd_dir):
    quote_table.import_quotes(
        read_table(spark, odd_dir, "usd_quotes"), lake.quotes, lake.quarantine
    )
    snapshots = []
    for _ in range(2):
        quote_table.merge_records(
            read_table(spark, odd_dir, "stream_records"), lake.quotes, lake.quarantine
        )
        snapshots.append(
            collect_row_counts(lake.quotes.read(spark), *QUOTE_COLUMNS, "arrived_at")
        )
    assert snapshots[0] == snapshots[1]
    assert set(collect_row_counts(lake.quarantine.read(spark), "load")) == {
        ("import-quotes",),
        ("merge-records",),
    }


def test_catch_up_adds_missing_records_once_without_modifying_existing_objects(
    spark, lake
):
    records = [record(n, NOON, payload("EUR_USD", NOON, n, 9)) for n in (1, 2, 3)]
    existing_object = Path(lake.archive.path, "2015/11/03/RAW-DATA-1")
    existing_object.parent.mkdir(parents=True)
    existing_object.write_text(
        text := f"{make_archive_line(records[0])}\n{make_archive_line(records[1])[:-1]}"
    )
    delivered = make_df(
        spark,
        schemas.STREAM_RECORDS,
        [*records, *records, record(4, NOON, '{"code": 1}')],
    )

    assert (
        sorted(
            collect_rows(recovery.catch_up(delivered, lake.archive).drop("ingest_date"))
        )
        == records[1:]
    )
    assert recovery.catch_up(delivered, lake.archive).isEmpty()
    assert existing_object.read_text() == text
    recovery.replay(
        lake.archive.read_lines(spark), lake.replayed_quotes, lake.quarantine
    )
    assert sorted(collect_rows(lake.replayed_quotes.read(spark), "bid")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_replay_is_idempotent_and_line_counts_reconcile(spark, lake, odd_dir):
    lines = explode_object_lines(read_table(spark, odd_dir, "raw_archive"))
    snapshots = []
    for _ in range(2):
        recovery.replay(lines, lake.replayed_quotes, lake.quarantine)
        snapshots.append(collect_row_counts(lake.replayed_quotes.read(spark)))
    assert snapshots[0] == snapshots[1]
    copies = collect_rows(lake.replayed_quotes.read(spark), "copies") + collect_rows(
        lake.quarantine.read(spark), "copies"
    )
    assert sum(count for (count,) in copies) == lines.filter("line <> ''").count()


def test_file_compaction_sorts_by_time_and_is_idempotent(
    spark, lake, odd_dir, tmp_path
):
    for _ in range(2):
        report = compaction.compact_files(
            read_table(spark, odd_dir, "quote_lines"), lake.store, lake.quarantine
        )
    for partition_dir in Path(lake.store.path).glob("*/*/*/*/part=*"):
        lines = [
            line
            for part in sorted(partition_dir.glob("part-*"))
            for line in part.read_text().splitlines()
        ]
        assert lines == sorted(lines, key=lambda line: line.split(",")[1])

    rerun_report = compaction.compact_files(
        lake.store.read_lines(spark), CsvStore(str(tmp_path / "again")), lake.quarantine
    )
    expected = collect_rows(
        report.filter("lines_kept > 0"), "object_key", "lines_kept", "lines_kept"
    )
    assert sorted(
        collect_rows(rerun_report, "object_key", "lines_read", "lines_kept")
    ) == sorted(expected)


def test_compaction_preserves_all_keys_and_date_filter_matches_edge_case_keys(
    spark, lake
):
    dated_keys = [
        f"{ticker}/2015/11/03/{name}"
        for ticker, name in (("Ünï", "a.csv"), ("..", ".."), ("*", "a b:c+%41~"))
    ]
    dated_keys += [
        f"{'é' * 300}/2015/11/03/{'x' * 400}",
        "EUR/2015/11/03/~arrived-2015-11-03",
    ]
    keys = [*dated_keys, "", "%" * 80, "x" * 400, "x" * 401, "a/b/2015/11/03/c"]
    lines = make_df(
        spark,
        schemas.QUOTE_LINES,
        [(key, "EUR,2015-11-03 10:00,1,2") for key in keys * 2],
    )
    for _ in range(2):
        report = compaction.compact_files(lines, lake.store, lake.quarantine)
    assert dict(collect_rows(report, "object_key", "lines_kept")) == dict.fromkeys(
        keys, 1
    )

    def read_keys(*filters):
        return sorted(
            key
            for (key,) in collect_rows(
                lake.store.read_lines(spark, *filters), "object_key"
            )
        )

    assert read_keys() == sorted(keys)
    assert (
        read_keys([TUESDAY])
        == read_keys([TUESDAY], [key.split("/")[0] for key in dated_keys])
        == sorted(dated_keys)
    )


def test_archive_compaction_preserves_replayed_quotes_and_is_idempotent(
    spark, lake, odd_dir, tmp_path
):
    lines = explode_object_lines(read_table(spark, odd_dir, "raw_archive"))
    replays = []
    report = compaction.compact_objects(lines, lake.archive, lake.quarantine)
    compacted = lake.archive.read_lines(spark)
    for source in (lines, compacted):
        recovery.replay(source, lake.replayed_quotes, lake.quarantine)
        replays.append(
            collect_row_counts(lake.replayed_quotes.read(spark).drop("copies"))
        )
    assert replays[0] == replays[1]
    rerun_report = compaction.compact_objects(
        compacted, RawArchive(str(tmp_path / "again")), lake.quarantine
    )
    expected = collect_row_counts(report, "ingest_date", "lines_kept", "lines_kept")
    assert (
        collect_row_counts(rerun_report, "ingest_date", "lines_read", "lines_kept")
        == expected
    )
    assert len(compacted.inputFiles()) == len(expected)


def test_reprocessing_adds_records_for_missing_minutes_once(spark, lake):
    lake.store.append(
        make_df(spark, schemas.QUOTE, [("EUR", NOON, 7.0, 9.0)]), "earlier"
    )
    records = [
        record(n, NOON, payload("EUR_USD", NOON + n * MINUTE / 2, n, 9))
        for n in (1, 2, 3, 3)
    ]
    for _ in range(2):
        recovery.reprocess_missed(
            make_df(spark, schemas.STREAM_RECORDS, records), lake.store
        )
    expected = [
        "EUR,2015-11-03 12:00,7.0,9.0",
        "EUR,2015-11-03 12:01,2.0,9.0",
        "EUR,2015-11-03 12:01,3.0,9.0",
    ]
    assert sorted(collect_rows(lake.store.read_lines(spark), "csv_line")) == [
        (line,) for line in expected
    ]


def test_publish_accumulates_rejects_without_duplicating_on_rerun(spark, lake):
    for response_id, text in ((1, "down"), (2, "still down"), (2, "still down")):
        responses = make_df(
            spark, schemas.POLL_RESPONSES, [(response_id, "EUR_USD", NOON, text)]
        )
        publish.publish_responses(responses, lake.landing, lake.quarantine)
    assert sorted(collect_rows(lake.quarantine.read(spark), "content", "copies")) == [
        ("down", 1),
        ("still down", 1),
    ]


@pytest.mark.parametrize("price", [2e18, 1e-21])
def test_price_outside_decimal_range_never_overwrites_existing_row(spark, lake, price):
    table = lake.daily(spark)
    table.replace_partitions(
        make_df(spark, schemas.DAILY_HISTORY, [make_daily_row("eur", TUESDAY, 7)])
    )
    quotes = make_df(
        spark,
        schemas.USD_QUOTES,
        [("EUR", NOON, price, 1.0, NOON), ("JPY", NOON, 3.0, 4.0, NOON)],
    )
    daily.upsert_from_quotes(quotes, table, lake.quarantine)
    lines = make_quote_lines_df(
        spark, f"EUR,2015-11-03 10:00,{price},1", "JPY,2015-11-03 10:00,3,4"
    )
    daily.load_yesterday(lines, WEDNESDAY, table, lake.quarantine)
    with pytest.raises(Exception, match="doesn't fit decimal"):
        daily.upsert_days(
            make_df(spark, schemas.DAILY_METRICS, [("eur", TUESDAY, *[price] * 8)]),
            table,
        )
    assert read_close_bids(spark, table) == [("eur", TUESDAY, 7), ("jpy", TUESDAY, 3)]
    assert collect_row_counts(lake.quarantine.read(spark), "origin", "reason") == {
        ("eur/2015-11-03", "price_out_of_range"): 2
    }


def test_audit_after_repair_flags_only_unrepairable_days(spark, lake, data_dir):
    table = lake.daily(spark, by_month=True)
    table.replace_partitions(read_table(spark, data_dir, "daily_history"))
    report = daily.repair_stored_days(spark, table)
    assert set(collect_rows(report, "outcome")) == {("repaired",), ("beyond_repair",)}
    unrepairable = collect_rows(
        report.filter("outcome = 'beyond_repair'"), "ticker", "trade_date"
    )
    assert set(
        collect_rows(audit_history(table.read(spark)), "ticker", "trade_date")
    ) == set(unrepairable)


def test_backfill_ignores_invalid_lines_outside_date_range(spark, lake):
    lines = make_quote_lines_df(
        spark,
        *[
            f"EUR,2015-11-0{day} 10:00,{bid},9"
            for day in (2, 3, 4)
            for bid in (1, None)
        ],
    )
    daily.backfill(lines, lake.daily(spark), lake.quarantine, TUESDAY, TUESDAY)
    assert collect_rows(lake.quarantine.read(spark), "content") == [
        ("EUR,2015-11-03 10:00,None,9",)
    ]


def test_archival_recovers_from_failure_and_includes_late_lines_on_next_run(
    spark, lake, monkeypatch
):
    history = make_df(
        spark,
        schemas.DAILY_HISTORY,
        [make_daily_row("eur", day, 1) for day in (MONDAY, TUESDAY)],
    )
    quotes = [
        (ticker, ts, 1.0, 2.0)
        for ticker in ("EUR", "JPY")
        for ts in (NOON, at("2015-11-02 23:59"))
    ]
    lake.store.append(make_df(spark, schemas.QUOTE, quotes * 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CsvStore, "retire", Mock(side_effect=OSError("made-up failure")))
        retirement.archive_expired_files(
            lake.store, lake.cold_store, history, WEDNESDAY
        )
    retirement.archive_expired_files(lake.store, lake.cold_store, history, WEDNESDAY)

    lake.store.append(make_df(spark, schemas.QUOTE, quotes[1:2]))
    lake.store.join_pieces(spark)
    assert lake.store.read_lines(spark, [MONDAY], ["EUR"]).count() == 1
    report = retirement.archive_expired_files(
        lake.store, lake.cold_store, history, WEDNESDAY
    )
    expected = [
        ("retired", 0, 3),
        ("recent", 2, 0),
        ("not_loaded", 2, 0),
        ("recent", 2, 0),
    ]
    assert [row[2:] for row in sorted(collect_rows(report))] == expected
