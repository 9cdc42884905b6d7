"""Test time-bucketed queries on synthetic quotes with tied prices and timestamps clustered at bucket boundaries."""

from __future__ import annotations

import random

import pytest

from quotelake.functions.times import DAY, MICROSECOND, MINUTE, SECOND
from quotelake.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.tables import at, write_tables

MIDNIGHT = at("2015-11-02")


@pytest.fixture(scope="module")
def border_dir(spark, tmp_path_factory):
    rng = random.Random(11)

    def random_time():
        grid_offset = rng.randrange(-1, 2) * DAY + rng.randrange(-60, 60) * rng.choice(
            [SECOND / 4, 5 * MINUTE]
        )
        return MIDNIGHT + grid_offset + rng.choice([0, 0, 1, -1]) * MICROSECOND

    def random_price():
        return rng.choice([1.0] * 12 + [1.002, 0.998, 1.25, 0.5])

    tickers = rng.choices(["EUR", "JPY", "XAU"], [10, 5, 1], k=1500)
    quotes = [
        (ticker, random_time(), random_price(), random_price() + 1, random_time())
        for ticker in tickers
    ]
    requests = [
        (n, random_time(), ticker, None, None, None, None, None)
        for n, ticker in enumerate(tickers[::5])
    ]
    return write_tables(
        tmp_path_factory.mktemp("borders"),
        {"usd_quotes": quotes, "chart_requests": requests},
    )


@pytest.mark.parametrize(
    "query",
    [
        "daily_time_weighted_price",
        "price_at_request",
        "price_spikes",
        "quotes_in_euro",
        "stale_price_runs",
    ],
)
def test_results_match_reference_sql_for_large_and_small_buckets(
    spark, cramped, pool, border_dir, query
):
    expected = run_sql(get_reference_sql(query), border_dir)
    assert expected.num_rows > 0
    for result in pool.map(
        lambda session: QUERIES[query](session, border_dir).toArrow(), (spark, cramped)
    ):
        assert_same_rows(result, expected)
