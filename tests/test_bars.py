"""Check each daily bar implementation against hand-calculated metrics."""

from __future__ import annotations

import pytest

from quotelake.functions.prices import METRICS
from quotelake.operators import bars
from quotelake.operators.quotes import TICKER_DAY_KEYS, with_trade_date
from quotelake.sources import schemas
from tests.tables import at, make_df, parse_date, collect_rows


def by_shuffling(quotes):
    return bars.aggregate_bars(with_trade_date(quotes), TICKER_DAY_KEYS)


def by_deciding_quotes(quotes):
    summaries = bars.daily_summaries(with_trade_date(quotes))
    return bars.bars_from_candidates(
        bars.deciding_quotes(bars.get_boundary_quotes(quotes, summaries), summaries)
    )


@pytest.fixture(params=[bars.daily_bars, by_shuffling, by_deciding_quotes])
def metrics_of(request, spark):
    def compute_metrics(quotes):
        rows = [
            ("EUR", at(f"2015-10-01 {time}"), bid, ask) for time, bid, ask in quotes
        ]
        (daily_bar,) = collect_rows(
            request.param(make_df(spark, schemas.QUOTE, rows)), *METRICS
        )
        return daily_bar

    return compute_metrics


def test_times_and_prices_are_not_compared_as_strings(metrics_of):
    quotes = [
        ("05:00", 10.5, 10.6),
        ("23:58", 8.1, 8.2),
        ("00:59", 9.5, 9.6),
        ("00:01", 9.9, 10.0),
    ]
    assert metrics_of(quotes) == (9.9, 10.0, 10.5, 10.6, 8.1, 8.2, 8.1, 8.2)


def test_quotes_with_same_timestamp_are_deduplicated_then_averaged(metrics_of):
    opening_quotes = [("00:00", 1.0, 5.0)] * 9 + [
        ("00:00", 1.0, 6.0),
        ("00:00", 4.0, 7.0),
    ]
    assert metrics_of([*opening_quotes, ("12:00", 3.0, 4.0)]) == (
        2.0,
        6.0,
        4.0,
        7.0,
        1.0,
        4.0,
        3.0,
        4.0,
    )


def test_mean_of_equal_prices_stays_within_min_and_max(metrics_of):
    assert (
        metrics_of([("00:00", 0.1, ask) for ask in (1.0, 2.0, 3.0)])[::2] == (0.1,) * 4
    )


def test_local_day_spans_25_hours_when_pacific_dst_ends(spark):
    times = [
        "2015-11-01 06:59",
        "2015-11-01 07:00",
        "2015-11-02 07:59",
        "2015-11-02 08:00",
    ]
    quotes = make_df(
        spark,
        schemas.QUOTE,
        [("EUR", at(time), n + 1.0, 9.0) for n, time in enumerate(times)],
    )
    assert sorted(
        collect_rows(
            bars.local_day_bars(quotes),
            "local_date",
            "open_bid",
            "close_bid",
            "quote_count",
        )
    ) == [
        (parse_date("2015-10-31"), 1.0, 1.0, 1),
        (parse_date("2015-11-01"), 2.0, 3.0, 2),
        (parse_date("2015-11-02"), 4.0, 4.0, 1),
    ]


@pytest.mark.parametrize("lengths", [(7,), (10, 15)])
def test_rejects_bar_lengths_that_do_not_divide_evenly(spark, lengths):
    with pytest.raises(ValueError, match="Bar lengths"):
        bars.intraday_bars(make_df(spark, schemas.QUOTE, []), lengths)
