"""Tests for jobs whose tasks fail mid-execution, as happens on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from quotelake.jobs import daily, publish
from quotelake.operators.quotes import usable_quotes
from quotelake.sources.lake import Lake
from quotelake.sources.readers import read_table
from quotelake.sources.table import upsert_by_keys
from tests.compare import assert_same_rows


def fail_first_task_attempt(df):
    """Wrap ``df`` so that every task reading it fails on its first attempt, after emitting all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def published(spark, responses, lake):
    publish.publish_responses(responses, lake.landing, lake.quarantine)
    return lake.landing.read(spark)


def archived(spark, records, lake):
    for write_id in ("first", "second"):
        lake.archive.write(records, write_id)
    return lake.archive.read_records(spark)


def backfilled(spark, lines, lake):
    daily.backfill(lines, lake.daily(spark), lake.quarantine)
    return lake.daily(spark).read(spark)


def logged(spark, quotes, lake):
    lake.quote_log("log").add(usable_quotes(quotes), 0)
    return lake.quote_log("log").read(spark)


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("poll_responses", published),
        ("stream_records", archived),
        ("quote_lines", backfilled),
        ("usd_quotes", logged),
    ],
)
def test_task_retries_produce_same_output(spark, odd_dir, tmp_path, table, job):
    input_df = read_table(spark, odd_dir, table)
    expected = job(spark, input_df, Lake(str(tmp_path / "steady"))).toArrow()
    assert_same_rows(
        job(
            spark, fail_first_task_attempt(input_df), Lake(str(tmp_path / "shaky"))
        ).toArrow(),
        expected,
    )


def test_permanent_write_failure_leaves_table_unchanged(spark, odd_dir, lake):
    table = lake.daily(spark, by_month=True)
    history_df = read_table(spark, odd_dir, "daily_history")
    table.replace_partitions(history_df)
    failing_df = history_df.withColumn(
        "close_bid", when(col("ticker") == "xau", raise_error("made-up")).otherwise(1)
    )
    for write in (
        table.replace_partitions,
        lambda df: table.merge(df, upsert_by_keys("ticker", "trade_date")),
    ):
        with pytest.raises(Exception, match="made-up"):
            write(failing_df)
        assert_same_rows(
            table.read(spark).drop("month").toArrow(), history_df.toArrow()
        )
