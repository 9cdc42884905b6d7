"""Tests for sketch estimates against exact results, including groups far larger than the sketch size."""

from __future__ import annotations

import random

import pytest

from quotelake.functions.times import SECOND
from tests import brute_force
from tests.tables import at, write_tables


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    rng = random.Random(5)
    start = at("2015-11-01 23:00")
    timestamps = [start + rng.uniform(0, 7200) * SECOND for _ in range(150_000)]
    quotes = [
        (
            "EUR",
            ts,
            1.0,
            1 + rng.expovariate(5000),
            ts + rng.lognormvariate(1, 2) * SECOND,
        )
        for ts in timestamps
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), {"usd_quotes": quotes + quotes[::3]}
    )


@pytest.fixture(params=["odd_dir", "sample_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_in_rank(row, values, percentiles, rank_error):
    estimates = [row[f"p{percentile}"] for percentile in percentiles]
    assert row.row_count == len(values)
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        tolerance = abs(estimate) * 1e-9
        assert values.min() - tolerance <= estimate <= values.max() + tolerance
        assert (values < estimate - tolerance).sum() <= (
            percentile / 100 + rank_error
        ) * len(values) + 1
        assert (values <= estimate + tolerance).sum() >= (
            percentile / 100 - rank_error
        ) * len(values) - 1


def test_spread_quantiles(run, data_dir):
    quotes = brute_force.read_valid_quotes(data_dir)
    spreads = 10_000 * (quotes.ask - quotes.bid).abs() / ((quotes.bid + quotes.ask) / 2)
    daily_spreads = spreads.groupby([quotes.ticker, quotes.trade_date])
    result = run("approx_spread_quantiles", data_dir).set_index(
        ["ticker", "trade_date"]
    )
    assert len(result) == daily_spreads.ngroups
    for group_key, values in daily_spreads:
        assert_close_in_rank(result.loc[group_key], values, (50, 90, 99), 0.005)


def test_arrival_delays(run, data_dir):
    quotes = brute_force.read(data_dir, "usd_quotes").dropna(subset="rate_time")
    hourly_delays = (
        (quotes.arrived_at - quotes.rate_time)
        .dt.total_seconds()
        .groupby(quotes.arrived_at.dt.floor("h"))
    )
    result = run("approx_arrival_delay", data_dir).set_index("hour_start")
    assert len(result) == hourly_delays.ngroups
    for hour, delays in hourly_delays:
        row = result.loc[hour]
        assert (row.late_rows, row.max_delay) == (
            (delays > 600).sum(),
            pytest.approx(delays.max()),
        )
        assert_close_in_rank(row, delays, (50, 95, 99), 0.002)


def test_distinct_quotes(run, data_dir):
    quotes = brute_force.read_valid_quotes(data_dir)
    quotes = quotes.assign(
        is_first=~quotes.duplicated(["ticker", "rate_time", "bid", "ask"])
    )
    result = run("approx_distinct_quotes", data_dir)
    grains = {
        "ticker_day": ["ticker", "trade_date"],
        "ticker": ["ticker"],
        "day": ["trade_date"],
        "all": [],
    }
    assert set(result.grain) == set(grains)
    for grain, keys in grains.items():
        exact = (
            quotes.assign(grain=grain)
            .groupby(["grain", *keys])
            .is_first.agg(["size", "sum"])
        )
        actual = result[result.grain == grain].set_index(["grain", *keys]).sort_index()
        assert (
            actual.drop(columns=["row_count", "quote_estimate"]).isna().all(axis=None)
        )
        assert actual.row_count.to_dict() == exact["size"].to_dict()
        assert (
            (actual.quote_estimate - exact["sum"]).abs()
            <= (0.05 * exact["sum"]).clip(lower=3)
        ).all()
