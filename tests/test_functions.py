"""Tests for column expressions: date parsing, time zone conversion and time arithmetic."""

from __future__ import annotations

from datetime import UTC
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from quotelake.functions import times
from quotelake.functions.form_fields import parse_metrics, parse_date_text
from tests.tables import at, make_df, parse_date, collect_rows

TIMESTAMPS = [
    at(text)
    for text in (
        "2015-11-01 08:30",
        "2015-11-01 09:30",
        "2015-03-08 09:59:59.999999",
        "2015-03-08 10:00",
        "2015-03-08 02:30",
        "1969-12-31 23:59:59.000001",
        "2286-11-20 17:46:39.999999",
    )
]


def test_parse_date_text_accepts_supported_formats_and_returns_null_otherwise(spark):
    valid = ["2015/01/05", "2015/1/5", "2015-1-05", "2015 01 05", "2015  1\t5"]
    invalid = [
        "2015/02/30",
        "2015/01-05",
        "15/01/05",
        " 2015-01-05",
        "2015-01-05x",
        "2015-01-05\n",
        "2015.01.05",
    ]
    invalid += ["0000/01/05", "2015/001/05", "٢٠١٥/01/05", "2015", "abc", "", None]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed = dict(collect_rows(df.select("text", parse_date_text(col("text")))))
    assert parsed == dict.fromkeys(valid, parse_date("2015-01-05")) | dict.fromkeys(
        invalid
    )


def test_parse_metrics_keeps_distinct_known_metrics_in_first_seen_order(spark):
    rows = [
        (["min_ask", None, "volume", "open_bid", "min_ask", "MAX_BID"],),
        ([],),
        (None,),
    ]
    parsed = make_df(spark, "names array<string>", rows).select(
        parse_metrics(col("names"))
    )
    assert collect_rows(parsed) == [(["min_ask", "open_bid"],), ([],), ([],)]


@pytest.mark.parametrize(
    ("source", "target"), [("UTC", times.PACIFIC), ("Asia/Tokyo", "Asia/Kathmandu")]
)
def test_time_zone_conversion_matches_zoneinfo(spark, source, target):
    df = make_df(spark, "time timestamp_ntz", [(ts,) for ts in TIMESTAMPS])
    expected = [
        ts.replace(tzinfo=ZoneInfo(source)).astimezone(ZoneInfo(target))
        for ts in TIMESTAMPS
    ]
    converted = collect_rows(df.select(times.to_zone("time", target, source)))
    assert converted == [(ts.replace(tzinfo=None),) for ts in expected]


def test_epoch_seconds_round_trip_and_minute_truncation(spark):
    time_col = col("time")
    df = make_df(spark, "time timestamp_ntz", [(ts,) for ts in TIMESTAMPS])
    results = df.select(
        times.from_epoch_seconds(times.epoch_seconds(time_col)),
        times.floor_time(time_col, times.MINUTE),
        times.format_minute(time_col),
    )
    assert collect_rows(results) == [
        (ts, ts.replace(second=0, microsecond=0), f"{ts:%Y-%m-%d %H:%M}")
        for ts in TIMESTAMPS
    ]


def test_as_utc_converts_aware_timestamps_to_naive_utc():
    assert times.as_utc(at("2015-11-01 01:30-08:00")) == at("2015-11-01 09:30")
    assert (
        times.as_utc(TIMESTAMPS[0].replace(tzinfo=UTC))
        == times.as_utc(TIMESTAMPS[0])
        == TIMESTAMPS[0]
    )


def test_weekday_count_for_every_start_day_and_range_length(spark):
    days = [parse_date("2015-10-26") + n * times.DAY for n in range(16)]
    ranges = make_df(
        spark,
        "first date, last date",
        [(start, end) for start in days for end in days if start <= end],
    )
    result = ranges.withColumn(
        "count",
        times.weekdays_before(col("last")) - times.weekdays_before(col("first")),
    )
    for start, end, count in collect_rows(result):
        assert count == sum(start <= day < end and day.weekday() < 5 for day in days)
