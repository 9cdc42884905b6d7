"""Tests for tables, the CSV store, archive, quarantine and scratch directories, including interrupted writes."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME
from pyspark.sql import functions as F

from quotelake.functions.times import DAY
from quotelake.operators.quotes import aggregate_by_keys
from quotelake.sources import files, schemas, scratch
from quotelake.sources.csv_store import CsvStore
from quotelake.sources.table import Table, upsert_by_keys, write_partitions
from tests.tables import (
    at,
    collect_row_counts,
    make_df,
    parse_date,
    record,
    collect_rows,
)

COUNTS_SCHEMA = "name string, total bigint, day int"
QUOTES = [
    ("EUR", at("2015-10-31 23:59:30"), 1.1, 1.2),
    ("EUR", at("2015-11-01 00:00"), 1.3, 1.4),
    ("JPY", at("2015-11-01 00:00"), 1 / 119.8, 1 / 13691.5),
]


def add_up(stored, changes):
    return aggregate_by_keys(
        stored.unionByName(changes), ("name", "day"), {"total": F.sum}
    )


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


@pytest.fixture
def table(tmp_path):
    return Table(str(tmp_path / "counts"), COUNTS_SCHEMA, ("day",))


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, table
):
    assert table.read(spark).isEmpty()
    table.replace_partitions(
        make_df(
            spark, COUNTS_SCHEMA, [("a", 1, 1), ("a", 2, 2), ("a", 3, 2), ("b", 4, 2)]
        )
    )
    unaffected_files = table.read(spark, ["1"]).inputFiles()
    affected_partitions = table.merge(
        make_df(spark, COUNTS_SCHEMA, [("a", 9, 2), ("c", 8, 3)]),
        upsert_by_keys("name", "day"),
    )
    assert sorted(affected_partitions) == ["2", "3"]
    assert sorted(collect_rows(table.read(spark))) == [
        ("a", 1, 1),
        ("a", 9, 2),
        ("b", 4, 2),
        ("c", 8, 3),
    ]
    assert table.read(spark, ["1"]).inputFiles() == unaffected_files


def test_merge_is_idempotent_per_change_id(spark, table):
    for change_id in ("first", "first", "second", "second"):
        table.merge(make_df(spark, COUNTS_SCHEMA, [("a", 1, 1)]), add_up, change_id)
    assert collect_rows(table.read(spark)) == [("a", 2, 1)]
    remaining_markers = [
        path.relative_to(table.path).as_posix()
        for path in Path(table.path).glob("_merges/*/*")
    ]
    assert sorted(remaining_markers) == [
        "_merges/applied/second",
        "_merges/opening/first",
    ]


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, table, monkeypatch
):
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1), ("b", 1, 2)])
    original_move = files.move
    table.append(df, "first")

    def fail_at_second_partition(session, source, target):
        if "day=2" in target:
            raise OSError("made-up failure")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_at_second_partition)
        table.append(df, "second")
    table.append(df, "second")
    assert collect_row_counts(table.read(spark)) == {("a", 1, 1): 2, ("b", 1, 2): 2}


@pytest.mark.parametrize(
    ("has_rows", "marker", "loses_files"),
    [
        (False, "/applied/", False),
        (True, "/complete", False),
        (True, "/applied/", False),
        (True, "/applied/", True),
    ],
)
def test_interrupted_merge_completes_on_retry(
    spark, table, monkeypatch, has_rows, marker, loses_files
):
    if has_rows:
        table.replace_partitions(
            make_df(spark, COUNTS_SCHEMA, [("a", 10, 1), ("b", 20, 1)])
        )
    changes_df = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1), ("a", 1, 2)])
    original_touch = files.touch

    def fail_at_marker(session, path):
        if marker in path:
            raise OSError("made-up failure")
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", fail_at_marker)
        table.merge(changes_df, add_up, "change")
    if loses_files:
        # Simulate a crash between dropping the old partition and moving the new one into place.
        for file in Path(table.path, "day=1").glob("*.parquet"):
            file.unlink()

    table.merge(changes_df, add_up, "change")
    first_day_rows = [("a", 11, 1), ("b", 20, 1)] if has_rows else [("a", 1, 1)]
    assert sorted(collect_rows(table.read(spark))) == sorted(
        [*first_day_rows, ("a", 1, 2)]
    )


def test_interrupted_compaction_leaves_one_file_per_partition_on_retry(
    spark, lake, monkeypatch
):
    for quotes in (QUOTES, QUOTES[1:], QUOTES[1:]):
        lake.store.append(make_df(spark, schemas.QUOTE, quotes))
    expected_lines = collect_row_counts(
        lake.store.read_lines(spark), "object_key", "csv_line"
    )
    unaffected_files = lake.store.read_lines(
        spark, [parse_date("2015-10-31")]
    ).inputFiles()

    def fail_after_deleting_files(*args):
        for part_file in Path(lake.store.path).glob("ticker=JPY/*/*/*/*/part-*"):
            part_file.unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "quotelake.sources.table.write_partitions", fail_after_deleting_files
        )
        lake.store.join_pieces(spark)
    lake.store.join_pieces(spark)
    assert (
        collect_row_counts(lake.store.read_lines(spark), "object_key", "csv_line")
        == expected_lines
    )
    assert len(lake.store.read_lines(spark).inputFiles()) == 3
    assert (
        lake.store.read_lines(spark, [parse_date("2015-10-31")]).inputFiles()
        == unaffected_files
    )


@pytest.mark.parametrize(
    ("step", "most_per_file"), [("append", 20), ("join_pieces", 1)]
)
def test_jvm_calls_per_additional_daily_file_are_bounded(
    spark, tmp_path, monkeypatch, step, most_per_file
):
    def count_jvm_calls(num_days):
        store = CsvStore(str(tmp_path / str(num_days)))
        client = spark.sparkContext._gateway._gateway_client
        quotes_df = make_df(
            spark,
            schemas.QUOTE,
            [("EUR", at("2015-10-01") + n * DAY, 1.0, 2.0) for n in range(num_days)],
        )
        steps = {
            "append": lambda: store.append(quotes_df),
            "join_pieces": lambda: store.join_pieces(spark),
        }
        for _ in range(2):
            store.append(quotes_df)
        with monkeypatch.context() as patch:
            patch.setattr(
                client, "send_command", send_spy := Mock(wraps=client.send_command)
            )
            steps[step]()
        # Exclude Py4J memory commands: objects are released asynchronously, so their count is nondeterministic.
        return sum(
            not call.args[0].startswith(MEMORY_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    one_day_calls = count_jvm_calls(1)
    one_month_calls = count_jvm_calls(31)
    assert one_month_calls - one_day_calls <= 30 * most_per_file


def test_compaction_reads_only_fragmented_partitions_and_stages_unpartitioned(
    spark, lake, monkeypatch
):
    for quotes in (QUOTES, QUOTES[::2]):
        lake.store.append(make_df(spark, schemas.QUOTE, quotes))
    # Simulate corruption so any read fails. This file needs no compaction but shares its ticker and day with files that do.
    (unfragmented_file,) = Path(lake.store.path).glob("ticker=EUR/*/*/day=01/*/part-*")
    unfragmented_file.rename(f"{unfragmented_file}.gz")
    staged_partition_dirs = []

    def capture_staged_partition_dirs(*args):
        staged_partition_dirs.append(
            list(Path(lake.store.path, "_merges/staged").rglob("*=*"))
        )
        write_partitions(*args)

    monkeypatch.setattr(
        "quotelake.sources.table.write_partitions", capture_staged_partition_dirs
    )
    lake.store.join_pieces(spark)
    assert staged_partition_dirs == [[]]
    compacted_contents = sorted(
        part_file.read_text() for part_file in Path(lake.store.path).rglob("part-*.txt")
    )
    assert [(text[:14], text.count("\n")) for text in compacted_contents] == [
        ("EUR,2015-10-31", 2),
        ("JPY,2015-11-01", 2),
    ]


def test_move_contents_handles_special_characters_and_skips_markers_and_existing_files(
    spark, tmp_path
):
    source = tmp_path / "from [a] {b} %41*"
    target = tmp_path / "to é"
    moved_paths = ["a=1/b=%2A +/new", "a=1/b=2/new", "a=2/b=1/new", "new"]
    for name in (*moved_paths, "a=1/b=%2A +/kept", "_SUCCESS", "a=1/.hidden"):
        write_text(source / name, "new")
    write_text(target / "a=1/b=%2A +/kept", "old")
    files.move_contents(spark, str(source), str(target))
    actual = {
        path.relative_to(target).as_posix(): path.read_text()
        for path in target.rglob("*")
        if path.is_file()
    }
    assert actual == {**dict.fromkeys(moved_paths, "new"), "a=1/b=%2A +/kept": "old"}


def test_csv_store_reads_only_requested_daily_files_in_both_layouts(spark, lake):
    lake.store.append(make_df(spark, schemas.QUOTE, QUOTES), "1")
    for directory in (
        "EUR/2015/11/01",
        "GBP/2015/11/01",
        "EUR/2015/11/02",
        "_temporary/0/1/2",
    ):
        write_text(
            Path(lake.store.path, directory, "TODAYS-DATA.csv"),
            "EUR,2015-11-01 05:00,1,2\n",
        )
    lines_df = lake.store.read_lines(
        spark, [parse_date("2015-11-01"), parse_date("2015-12-24")], ["EUR", "XAU", "*"]
    )
    assert len(lines_df.inputFiles()) == 2
    assert collect_row_counts(lines_df, "object_key") == {
        ("EUR/2015/11/01/TODAYS-DATA.csv",): 2
    }
    assert lake.store.read_lines(spark, [parse_date("2015-11-01")]).count() == 4
    assert lake.store.read_lines(spark, tickers=["EUR"]).count() == 4
    assert lake.store.read_lines(spark).count() == 6
    assert lake.store.read_lines(spark, [parse_date("2000-01-01")]).isEmpty()


def test_archive_round_trips_records_exactly(spark, lake):
    # Synthetic payloads covering the characters that JSON Lines must escape.
    raw_payloads = ['{\n\t"a": "\\"q\\""}\r\n', "Zu spät ✗ 🙂   \x00", " ", ""]
    records = [
        record(n, at("2015-10-31 23:59:59.999999"), text)
        for n, text in enumerate(raw_payloads)
    ]
    lake.archive.write(make_df(spark, schemas.STREAM_RECORDS, records), "one")
    assert sorted(collect_rows(lake.archive.read_records(spark))) == [
        (*row, parse_date("2015-10-31")) for row in records
    ]
    assert Path(lake.archive.path, "year=2015/month=10/day=31").is_dir()

    write_text(Path(lake.archive.path, "2015/10/27/RAW-DATA-1"), "first\nsecond")
    key_counts = collect_row_counts(lake.archive.read_lines(spark), "object_key")
    assert (key_counts.total(), key_counts["2015/10/27/RAW-DATA-1",]) == (6, 2)


def test_repeated_load_preserves_quarantined_rows_without_double_counting(spark, lake):
    assert lake.quarantine.read(spark).isEmpty()
    loads = (
        ("one", "old", 2),
        ("two", "old", 2),
        ("one", None, 2),
        ("one", None, 2),
        ("one", "old", 3),
    )
    for load_id, text, copies in loads:
        rejected_df = make_df(
            spark,
            "file string, text string, reason string",
            [("f", text, "why")] * copies,
        )
        lake.quarantine.put(rejected_df, load_id, origin="file", content="text")
    quarantined_df = (
        lake.quarantine.read(spark).groupBy("load", "content").sum("copies")
    )
    assert set(collect_rows(quarantined_df)) == {
        ("one", "old", 3),
        ("one", None, 2),
        ("two", "old", 2),
    }


def test_materialized_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch.scope():
        materialized_df = scratch.materialize(spark.range(3))
        paths = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
    assert not any(path.exists() for path in paths)


def test_cluster_without_checkpoint_dir_raises():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)
