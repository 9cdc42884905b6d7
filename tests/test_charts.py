"""Tests for chart parameters and row ordering, which the SQL comparisons don't cover."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from quotelake.functions.times import DAY
from quotelake.operators import charts
from quotelake.operators.joins import join_ordered_series
from quotelake.plans.catalog import QUERIES
from quotelake.sources import schemas
from tests.tables import at, make_daily_row, make_df, parse_date, collect_rows


@pytest.fixture
def history(spark):
    days = {"eur": (4, 1, 3, 2), "JPY": (5, 2)}
    rows = [
        make_daily_row(ticker, parse_date(f"2015-01-0{day}"), day)
        for ticker in days
        for day in days[ticker]
    ]
    return make_df(spark, schemas.DAILY_HISTORY, rows)


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2015/01/02", "2015-1-3", [2, 3]),
        ("2015 01 03", "", [3, 4]),
        ("soon", "2015/01/02", [1, 2]),
        (None, "2015/02/30", [1, 2, 3, 4]),
        ("2015/01/03", "2015/01/02", []),
    ],
)
def test_date_bounds_are_inclusive_and_ignored_when_invalid(history, start, end, days):
    actual = collect_rows(charts.date_range(history, "EUR", ["max_ask"], start, end))
    assert actual == [(parse_date(f"2015-01-0{day}"), day) for day in days]


def test_rejects_unknown_metrics(history):
    with pytest.raises(ValueError, match="Unknown metrics"):
        charts.date_range(history, "eur", ["close_bid", "ticker"])
    with pytest.raises(ValueError, match="Unknown metrics"):
        charts.overlay_by_date(history, ["eur"], ["1; --"])


def test_overlay_aligns_by_date_not_position(history):
    overlay = charts.overlay_by_date(
        history, ["EUR", "jpy", "eur"], ["min_bid"], start="2015/01/02"
    )
    assert overlay.columns == ["trade_date", "eur_min_bid", "jpy_min_bid"]
    assert [row[1:] for row in collect_rows(overlay)] == [
        (2, 2),
        (3, None),
        (4, None),
        (None, 5),
    ]


def test_last_24h_keeps_both_occurrences_of_repeated_dst_hour(spark):
    timestamps = [
        "2015-10-31 10:00:59",
        "2015-10-31 10:01",
        "2015-11-01 08:30",
        "2015-11-01 09:30",
        "2015-11-01 10:01",
    ]
    quotes = make_df(
        spark, schemas.QUOTE, [("EUR", at(ts), 1.0, 2.0) for ts in timestamps]
    )
    overlay = charts.overlay_last_24h(quotes, ["EUR"], at("2015-11-01 02:00-08:00"))
    expected = ["2015-10-31 03:01", "2015-11-01 01:30", "2015-11-01 01:30"]
    assert collect_rows(overlay, "local_minute") == [(at(ts),) for ts in expected]


@pytest.mark.parametrize(
    ("query", "session", "columns"),
    [
        ("historical_chart", "spark", ("request_id", "series", "trade_date")),
        ("historical_chart", "cramped", ("request_id", "series", "trade_date")),
        ("last_24h_chart", "spark", ("request_id", "series", "utc_minute")),
        ("minute_mean", "spark", ("ticker", "utc_minute")),
    ],
)
def test_each_series_is_sorted_by_time(request, odd_dir, query, session, columns):
    series = defaultdict(list)
    for *key, time in collect_rows(
        QUERIES[query](request.getfixturevalue(session), odd_dir), *columns
    ):
        series[tuple(key)].append(time)
    assert max(map(len, series.values())) > 20
    assert all(times == sorted(times) for times in series.values())


def test_only_series_over_array_limit_fall_back_to_sort(cramped, odd_dir):
    series = QUERIES["historical_chart"](cramped, odd_dir).withColumn(
        "task", spark_partition_id()
    )
    partitions_by_ticker = defaultdict(set)
    for label, partition_id in collect_rows(series, "series", "task"):
        partitions_by_ticker[label[:3]].add(partition_id)
    assert max(partitions_by_ticker["SAR"]) < min(partitions_by_ticker["EUR"])


def test_skewed_join_key_is_spread_across_partitions(spark):
    requests = make_df(
        spark,
        "request_id bigint, ticker string",
        [(request_id, "EUR") for request_id in range(4000)],
    )
    points = make_df(
        spark,
        "ticker string, day date",
        [("EUR", parse_date("2015-01-01") + n * DAY) for n in range(5)],
    )
    joined = join_ordered_series(requests, points, ["ticker"], "day")
    partition_sizes = [
        count for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 3


def test_downsampling_is_exact_over_extreme_time_range(spark):
    start, end = at("0001-01-02"), at("9999-12-30")
    timestamps = [
        start,
        start + (end - start) / 2,
        start + (end - start) / 2 + DAY,
        end,
    ]
    quotes = make_df(spark, schemas.QUOTE, [("EUR", ts, 1.0, 2.0) for ts in timestamps])
    assert sorted(collect_rows(charts.downsample(quotes), "bucket_no")) == [
        (0,),
        (99,),
        (100,),
        (199,),
    ]
