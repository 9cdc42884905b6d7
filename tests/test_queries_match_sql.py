"""Compare catalog queries with their reference SQL on sample, edge-case and empty tables, and on large-input code paths."""

from __future__ import annotations

import pytest

from quotelake.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql, get_reference_sql

# Queries that choose an execution strategy based on input size.
SIZE_AWARE_QUERIES = (
    "chart_downsample",
    "daily_metrics",
    "daily_metrics_backfill",
    "daily_time_weighted_price",
    "historical_chart",
    "last_24h_chart",
    "late_recompute",
    "merge_stream_into_quotes",
    "price_at_request",
    "price_spikes",
    "quotes_in_euro",
    "spread_by_hour",
    "stale_price_runs",
    "stream_range_breakouts",
)
CASES = [
    *[
        (query, "spark", data_fixture)
        for data_fixture in ("odd_dir", "sample_dir")
        for query in QUERIES
        if get_reference_sql(query)
    ],
    *[(query, "cramped", "odd_dir") for query in SIZE_AWARE_QUERIES],
    *[(query, "spark", "empty_dir") for query in QUERIES],
]


def run_query(query, session, data_dir):
    return QUERIES[query](session, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request, pool):
    """Submit all selected cases to run concurrently and return their futures, keyed by case."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        case: pool.submit(run_query, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql(request, results, case):
    query, _, data_fixture = case
    result = results[case].result()
    if get_reference_sql(query):
        expected = run_sql(
            get_reference_sql(query), request.getfixturevalue(data_fixture)
        )
        assert_same_rows(result, expected)
    assert (result.num_rows == 0) == (data_fixture == "empty_dir")
