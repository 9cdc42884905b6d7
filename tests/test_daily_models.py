"""Tests for the daily models against brute-force references, synthetic ground truth or held-out data."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from quotelake.functions.times import DAY
from quotelake.models.co_movement import co_moving_groups
from quotelake.models.range_forecast import forecast_ranges
from quotelake.models.regimes import fit_regime_model
from quotelake.models.vectors import has_nonzero_returns, return_vectors
from quotelake.operators.components import connected_components
from quotelake.sources import schemas
from quotelake.sources.readers import read_table
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import make_daily_row, make_df, parse_date, collect_rows, write_tables

FIRST_DAY = parse_date("2014-01-01")


def write_returns(output_dir, returns):
    """Write a daily history table in which each ticker has the given log returns."""
    closes = {
        ticker: np.exp(np.cumsum([0, *series])) for ticker, series in returns.items()
    }
    rows = [
        make_daily_row(ticker, FIRST_DAY + n * DAY, close)
        for ticker in closes
        for n, close in enumerate(closes[ticker])
    ]
    return write_tables(output_dir, {"daily_history": rows})


def assert_leading_eigenvectors(result, data_dir):
    returns = brute_force.daily_returns(data_dir).unstack(fill_value=0)
    returns = returns[returns.any(axis=1)]
    vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    gram = vectors @ vectors.T
    n_factors = min(3, len(vectors))
    eigenvalues = np.linalg.eigvalsh(gram)[::-1][:n_factors]
    loadings = result.pivot(index="ticker", columns="factor_no", values="loading")
    assert (list(loadings.index), list(loadings.columns)) == (
        list(returns.index),
        list(range(1, n_factors + 1)),
    )
    np.testing.assert_allclose(
        result.variance_share,
        eigenvalues[result.factor_no - 1] / len(vectors),
        atol=1e-8,
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(n_factors), atol=1e-6)
    assert (
        np.linalg.norm(
            gram @ loadings.values - loadings.values * eigenvalues, axis=0
        ).max()
        <= 1e-4 * eigenvalues[0]
    )


def test_factors_are_leading_eigenvectors(run, data_dir):
    assert_leading_eigenvectors(run("principal_factors", data_dir), data_dir)


@pytest.mark.parametrize(("tickers", "days"), [(2, 9), (5, 1), (150, 120)])
def test_factors_handle_low_rank_inputs_and_pure_noise(run, tmp_path, tickers, days):
    noise = np.random.default_rng(4).normal(0, 0.01, (tickers, days))
    data_dir = write_returns(
        tmp_path, {f"t{n:03}": series for n, series in enumerate(noise)}
    )
    assert_leading_eigenvectors(run("principal_factors", data_dir), data_dir)


def garch_loss(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    loss = 0.0
    for log_return in returns:
        loss += math.log(variance) + log_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * variance
        )
    return loss, math.sqrt(variance)


def test_garch_fit_is_no_worse_than_grid_search(run, data_dir):
    series = {
        ticker: rows.to_numpy()
        for ticker, rows in brute_force.daily_returns(data_dir).groupby("ticker")
    }
    result = run("garch_volatility", data_dir)
    assert sorted(result.ticker) == [
        ticker
        for ticker, values in series.items()
        if len(values) >= 15 and values.any()
    ]
    for fit in result.itertuples():
        returns = series[fit.ticker]
        grid_losses = [
            garch_loss(returns, alpha / 20, beta / 20)[0]
            for alpha in range(20)
            for beta in range(20 - alpha)
        ]
        assert fit.return_count == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.loss <= min(grid_losses) + 1e-6


def test_range_forecast_mae_is_within_tolerance_of_rolling_mean_baseline(run, data_dir):
    ranges = brute_force.compute_daily_ranges(data_dir)
    baseline = ranges.groupby("ticker").transform(
        lambda series: series.shift().rolling(10, min_periods=1).mean()
    )
    is_scored = baseline.notna() & (
        ranges.index.get_level_values("trade_date") >= parse_date("2015-10-22")
    )
    result = (
        run("daily_range_forecast", data_dir)
        .set_index(["ticker", "trade_date"])
        .sort_index()
    )
    assert list(result.index) == list(ranges[is_scored].index)
    np.testing.assert_allclose(result.actual_range, ranges[is_scored], rtol=1e-9)
    assert (result.predicted_range > 0).all()
    mae = (result.predicted_range - result.actual_range).abs().mean()
    assert mae <= 1.05 * (baseline - ranges)[is_scored].abs().mean()


def test_range_forecast_has_no_lookahead_bias(run, odd_dir, tmp_path):
    day = parse_date("2015-10-27")
    perturbed_rows = [
        (*row[:4], row[4] * 2, *row[5:]) if row[1] >= day and row[0] == "jpy" else row
        for row in EDGE_CASE_TABLES["daily_history"]
    ]
    before, after = (
        run("daily_range_forecast", input_dir)
        .set_index(["trade_date", "ticker"])
        .sort_index()
        .predicted_range
        for input_dir in (
            odd_dir,
            write_tables(tmp_path, {"daily_history": perturbed_rows}),
        )
    )
    np.testing.assert_allclose(before.loc[:day], after.loc[:day], rtol=1e-9)
    assert not np.allclose(before, after)


def test_regimes_detect_injected_turbulent_period_despite_outlier_close(run, tmp_path):
    rng = np.random.default_rng(6)
    volatility = np.repeat([0.002, 0.01, 0.002], [120, 60, 120])
    returns = {
        f"t{scale}": rng.normal(0, scale * volatility) for scale in range(1, 7)
    } | {"peg": np.zeros(300)}
    returns["t1"][50:52] += [5, -5]
    result = run("volatility_regimes", write_returns(tmp_path, returns)).sort_values(
        "trade_date"
    )
    assert set(result.regime[result.ticker == "peg"]) == {"calm"}
    for scale in range(1, 7):
        ticker_rows = result[result.ticker == f"t{scale}"]
        assert (
            (ticker_rows.regime == "turbulent") == (volatility > 0.005)
        ).mean() > 0.95
        assert np.median(
            ticker_rows.regime_volatility / (scale * volatility)
        ) == pytest.approx(1, abs=0.25)


def test_every_return_is_assigned_a_regime(run, data_dir):
    result = (
        run("volatility_regimes", data_dir)
        .set_index(["ticker", "trade_date"])
        .sort_index()
    )
    returns = brute_force.daily_returns(data_dir)
    assert list(result.index) == list(returns.index)
    np.testing.assert_allclose(result.log_return, returns, atol=1e-12)
    assert result.p_turbulent.between(0, 1).all()


def test_co_moving_groups_are_independent_of_block_partitioning(spark, tmp_path):
    factors = np.random.default_rng(8).normal(0, 0.01, (2, 60))
    # Series at adjacent angles are correlated and distant ones are not, so the groups form long chains.
    angles = [*np.arange(0, 2.5, 0.4), *np.arange(3.8, 4.7, 0.4)]
    returns = {
        f"t{n * 7 % 11}": np.array([np.cos(angle), np.sin(angle)]) @ factors
        for n, angle in enumerate(angles)
    }
    data_dir = write_returns(
        tmp_path, returns | {"peg": np.zeros(60), "short": factors[0, :9]}
    )
    groups = co_moving_groups(
        read_table(spark, data_dir, "daily_history"), block_size=5, slice_size=2
    ).toArrow()
    assert_same_rows(groups, run_sql(get_reference_sql("co_moving_groups"), data_dir))
    assert set(groups["group_size"].to_pylist()) == {1, 3, 7}


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(9).sample(range(100), 100)
    edges = [
        *pairwise(path_nodes),
        *[(299, leaf) for leaf in range(200, 299)],
        (500, 500),
    ]
    roots = connected_components(make_df(spark, "one int, other int", edges * 2))
    assert sorted(collect_rows(roots)) == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]


def test_regime_model_raises_when_not_converged(spark, odd_dir):
    vectors = return_vectors(read_table(spark, odd_dir, "daily_history")).filter(
        has_nonzero_returns()
    )
    with pytest.raises(RuntimeError, match="not converged"):
        fit_regime_model(vectors, max_passes=1)


def test_range_forecast_fits_model_on_short_history(spark):
    rows = [
        make_daily_row(
            "eur", parse_date("2015-10-01") + n * DAY, 1, max_bid=1 + 0.01 * 1.2**n
        )
        for n in range(12)
    ]
    history = make_df(spark, schemas.DAILY_HISTORY, rows)
    (forecast,) = forecast_ranges(history, parse_date("2015-10-12")).collect()
    assert forecast.predicted_range > 1.2 * np.mean(
        [np.log1p(0.01 * 1.2**n) for n in range(1, 11)]
    )
