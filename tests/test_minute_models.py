"""Tests for turning points and quote models against brute-force references, synthetic ground truth or held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quotelake.functions.times import HOUR, MINUTE, SECOND
from quotelake.models import anomalies, day_profiles, direction
from quotelake.operators import minutes
from quotelake.operators.quotes import minute_prices
from quotelake.plans.catalog import QUERIES
from quotelake.sources import schemas
from tests import brute_force
from tests.tables import at, collect_row_counts, make_df, collect_rows

CUTOFF = at("2015-11-02")
SHARES = list(day_profiles.SHARE_COLUMNS)


def find_turning_points(prices):
    """Yield reversals in one ticker's (minute, bid) pairs, scanning the entire trend leg for each extremum."""
    leg, is_rising = [], True
    for minute, bid in prices:
        leg.append((minute, bid))
        extremum = (max if is_rising else min)(leg, key=lambda point: point[1])
        if bid <= extremum[1] * 0.995 if is_rising else bid >= extremum[1] * 1.005:
            yield minute, "peak" if is_rising else "trough", *extremum, bid
            leg, is_rising = [(minute, bid)], not is_rising


def test_trend_reversals_are_independent_of_arrow_batch_size(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    by_ticker = brute_force.compute_minute_prices(data_dir).groupby("ticker")
    expected = [
        (ticker, *reversal)
        for ticker, rows in by_ticker
        for reversal in find_turning_points(zip(rows.quote_minute, rows.bid))
    ]
    assert len(expected) > 20
    assert (
        sorted(collect_rows(QUERIES["trend_reversals"](session, data_dir))) == expected
    )


@pytest.mark.parametrize("step", [0.0005, 0.001, 0.0025, 0.005])
def test_trend_reversals_are_independent_of_day_boundaries(spark, step):
    rng = np.random.default_rng(1)
    quotes = []
    expected = []
    for ticker in map(str, range(100, 160)):
        timestamps = [
            CUTOFF + int(offset) * MINUTE
            for offset in rng.integers(1, 240, 500).cumsum()
        ]
        # A discrete price grid produces frequent ties, and the multipliers put some prices exactly on a threshold.
        grid = (1 + step) ** rng.integers(-2, 3, 500).cumsum()
        bids = (grid * rng.choice([1, 0.995, 1.005], 500, p=[0.9, 0.05, 0.05])).tolist()
        quotes += [(ticker, ts, bid, 9.0) for ts, bid in zip(timestamps, bids)]
        expected += [
            (ticker, *reversal)
            for reversal in find_turning_points(zip(timestamps, bids))
        ]
    assert (
        sorted(
            collect_rows(minutes.find_reversals(make_df(spark, schemas.QUOTE, quotes)))
        )
        == expected
    )


def test_trending_tickers_are_segmented_daily_and_pegged_tickers_are_pruned(spark):
    bid_fns = {
        "UP": lambda n: 1.00001**n,
        "DOWN": lambda n: 0.99999**n,
        "PEG": lambda n: 1 + n % 2 / 1000,
    }
    quotes = [
        (ticker, CUTOFF + n * MINUTE, bid_fn(n), 9.0)
        for ticker, bid_fn in bid_fns.items()
        for n in range(14_400)
    ]
    segments = minutes.split_independent_segments(
        minute_prices(make_df(spark, schemas.QUOTE, quotes)), 0.995, 1.005
    )
    segment_sizes = collect_row_counts(segments, "ticker", "stretch")
    assert max(segment_sizes.values()) == 1441
    assert segment_sizes["PEG", 0] == 20


def test_direction_holdout_brier_score_is_within_tolerance_of_last_move_baseline(
    run, data_dir
):
    prices = brute_force.compute_minute_prices(data_dir).dropna()
    prices = prices.assign(
        went_up=prices.after > prices.bid, last_move=np.sign(prices.bid - prices.before)
    )
    examples = prices[prices.after != prices.bid]
    is_training = examples.quote_minute + MINUTE < CUTOFF
    holdout = examples[~is_training]
    baseline = holdout.last_move.map(
        examples[is_training].groupby("last_move").went_up.mean()
    ).fillna(0.5)

    result = run("next_minute_direction", data_dir).sort_values(
        ["ticker", "quote_minute"]
    )
    columns = ["ticker", "quote_minute", "went_up"]
    assert result[columns].values.tolist() == holdout[columns].values.tolist()
    assert result.p_up.between(0, 1).all()
    assert ((result.p_up - result.went_up) ** 2).mean() <= (
        (baseline - holdout.went_up) ** 2
    ).mean() + 0.01


def test_direction_model_trains_only_on_data_before_cutoff(spark):
    alternating = [
        ("EUR", CUTOFF - n * MINUTE, 1.0 + n % 2, 9.0) for n in range(10, 400)
    ]
    rising = [
        ("EUR", CUTOFF + n * MINUTE, 1.0 + n % 10, 9.0)
        for n in range(4000)
        if n % 10 < 3
    ]
    scored = direction.score_directions(
        make_df(spark, schemas.QUOTE, alternating + rising), CUTOFF
    )
    outcomes = collect_rows(scored, "went_up", "p_up")
    assert len(outcomes) == 400
    assert all(went_up and p_up < 0.2 for went_up, p_up in outcomes)


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assign_nearest_centroids(points, labels):
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    return unique_labels[
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ]


def find_min_inertia(points, n_init=60):
    rng, inertias = np.random.default_rng(1), []
    for _ in range(n_init):
        labels = (
            ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(25):
            labels = assign_nearest_centroids(points, labels)
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_day_profiles_match_reference_and_clusters_have_low_inertia(run, data_dir):
    prices = brute_force.compute_minute_prices(data_dir)
    abs_returns = np.log(prices.bid / prices.before).abs()
    bucket_sums = abs_returns.groupby(
        [prices.ticker, prices.quote_minute.dt.date, prices.quote_minute.dt.hour // 6]
    ).sum()
    pivoted = bucket_sums.unstack(fill_value=0).reindex(columns=range(4), fill_value=0)
    expected = pivoted.div(pivoted.sum(axis=1), axis=0).dropna()

    result = (
        run("day_profile_clusters", data_dir)
        .set_index(["ticker", "trade_date"])
        .sort_index()
    )
    points = result[SHARES].to_numpy()
    labels = result.cluster_no.to_numpy()
    assert list(result.index) == list(expected.index)
    np.testing.assert_allclose(points, expected, atol=1e-9)
    assert set(labels) == {0, 1, 2, 3}
    assert (assign_nearest_centroids(points, labels) == labels).mean() >= 0.99
    assert compute_inertia(points, labels) <= 1.05 * find_min_inertia(points)


@pytest.mark.parametrize("firsts", [(0.5,), (0.0, 1.0), (0.0, 0.001, 0.002, 1.0)])
def test_cluster_count_matches_distinct_profile_count(spark, firsts):
    schema = ", ".join(f"{name} double" for name in SHARES)
    profiles = make_df(
        spark, schema, [(share, 1 - share, 0.0, 0.0) for share in firsts] * 3
    )
    clusters = set(
        collect_rows(day_profiles.cluster_profiles(profiles), SHARES[0], "cluster_no")
    )
    assert sorted(cluster_no for _, cluster_no in clusters) == list(range(len(firsts)))


def test_injected_anomalies_rank_highest_with_correct_cause(spark):
    rng, bid, quotes = random.Random(2), 1.1, []
    injected = {100 * n + 50: ("move", "spread", "delay")[n % 3] for n in range(50)}
    for n in range(5000):
        bid = bid * math.exp(rng.gauss(0, 1e-4))
        ts = CUTOFF + n * SECOND
        anomaly_type = injected.get(n)
        price = bid * (1.02 if anomaly_type == "move" else 1)
        spread = 0.01 if anomaly_type == "spread" else rng.uniform(2e-4, 3e-4)
        delay = 30 * HOUR if anomaly_type == "delay" else rng.uniform(1, 5) * SECOND
        quotes.append(("EUR", ts, price, price * (1 + spread), ts + delay))
        # A spread and delay that are anomalous for EUR are normal for this ticker.
        quotes.append(("SLO", ts, 2.0, 2.02, ts + 30 * HOUR))
    scores = anomalies.anomaly_scores(make_df(spark, schemas.USD_QUOTES, quotes * 2))
    top_rows = collect_rows(
        scores.orderBy("score", ascending=False).limit(50),
        "ticker",
        "rate_time",
        "cause",
        "is_unusual",
    )
    assert sorted(top_rows) == [
        ("EUR", CUTOFF + n * SECOND, cause, True) for n, cause in injected.items()
    ]


def test_every_distinct_quote_is_scored_with_its_own_spread(run, data_dir):
    scores = run("quote_anomaly_scores", data_dir)
    distinct_quotes = brute_force.read_valid_quotes(data_dir)[
        ["ticker", "rate_time", "bid", "ask"]
    ].drop_duplicates()
    assert len(distinct_quotes) == len(scores) == len(scores.merge(distinct_quotes))
    np.testing.assert_allclose(
        scores.spread_bp,
        20_000 * (scores.ask - scores.bid).abs() / (scores.ask + scores.bid),
    )
    assert np.isfinite(scores.score).all()
    assert 0 < scores.is_unusual.mean() < 0.2
