"""Calm and turbulent volatility regimes from a two-state hidden Markov model shared by all tickers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    date_from_unix_date,
    inline,
    lit,
    size,
    sqrt,
    when,
)

from quotelake.models.vectors import iter_chunks, has_nonzero_returns, return_vectors
from quotelake.sources.scratch import materialize

# Sufficient statistics emitted by each partition on every pass.
PER_STATE_STATISTICS = ("days", "squares", "stays", "leaves")
STATISTICS = (
    "log_likelihood",
    *(
        f"{name}_{state}"
        for name in PER_STATE_STATISTICS
        for state in ("calm", "turbulent")
    ),
)

# Returns are scaled by each ticker's median absolute non-zero return, which is robust to bad closes.
# This factor converts that median to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826
# Scaled returns are clipped to this magnitude so that a single outlier cannot dominate a state.
MAX_MOVE = 5.0
# Variance floor that stops a state from collapsing onto the zero returns of a pegged currency.
MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: the variance of scaled returns and the self-transition probability of each state."""

    variances: tuple[float, float] = (0.5, 2.0)
    persistence: tuple[float, float] = (0.97, 0.93)

    @property
    def transitions(self) -> np.ndarray:
        calm, turbulent = self.persistence
        return np.array([[calm, 1 - calm], [1 - turbulent, turbulent]])

    @property
    def long_run_shares(self) -> np.ndarray:
        entry_probabilities = 1 - np.array(self.persistence[::-1])
        return entry_probabilities / entry_probabilities.sum()


def predict_regimes(history: DataFrame) -> DataFrame:
    """Predict the ``regime`` and smoothed probability ``p_turbulent`` for each ticker and date with a return.

    ``regime_volatility`` is the ticker's daily volatility in that regime. A ticker whose returns
    are all zero is always labelled calm.
    """
    vectors = materialize(return_vectors(history).where(size("returns") > 0))
    model = fit_regime_model(vectors.where(has_nonzero_returns()))

    def compute_posteriors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            squared_returns, is_observed, scales = _scaled_squared_returns(
                chunk["returns"]
            )
            p_turbulent = _forward_backward(model, squared_returns, is_observed)[0][
                ..., 1
            ] * (scales > 0)
            yield chunk.assign(
                scale=scales,
                chances=[
                    path[mask] for path, mask in zip(p_turbulent.T, is_observed.T)
                ],
            )

    schema = "ticker string, days array<int>, returns array<double>, scale double, chances array<double>"
    posteriors = vectors.mapInPandas(compute_posteriors, schema)
    daily_posteriors = posteriors.select(
        "ticker", "scale", inline(arrays_zip("days", "returns", "chances"))
    )
    is_turbulent = col("chances") > 0.5
    variance = when(is_turbulent, model.variances[1]).otherwise(model.variances[0])
    return daily_posteriors.select(
        "ticker",
        date_from_unix_date("days").alias("trade_date"),
        col("returns").alias("log_return"),
        when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
        col("chances").alias("p_turbulent"),
        (col("scale") * sqrt(variance)).alias("regime_volatility"),
    )


def fit_regime_model(
    vectors: DataFrame, tolerance: float = 1e-4, max_passes: int = 1000
) -> RegimeModel:
    """Run Baum-Welch over all tickers until the log-likelihood per return improves by less than ``tolerance``.

    Expected counts are summed within each partition, so only a few totals are shuffled and collected.
    Raises ``RuntimeError`` if the model has not converged after ``max_passes``.
    """
    model = RegimeModel()
    previous_log_likelihood = -np.inf
    for _ in range(max_passes):
        statistics = _expected_counts(vectors, model)
        day_counts, sum_squares, self_transitions, exit_transitions = statistics[
            1:
        ].reshape(4, 2)
        if not day_counts.any():
            return model
        # Add one pseudo-observation per state from the initial model to stabilise very short histories.
        prior = RegimeModel()
        variances = np.maximum(
            (sum_squares + prior.variances) / (day_counts + 1), MIN_VARIANCE
        )
        persistence = (self_transitions + prior.persistence) / (
            self_transitions + exit_transitions + 1
        )
        order = np.argsort(variances)
        model = RegimeModel(
            tuple(variances[order].tolist()), tuple(persistence[order].tolist())
        )
        mean_log_likelihood = statistics[0] / day_counts.sum()
        if mean_log_likelihood - previous_log_likelihood < tolerance:
            return model
        previous_log_likelihood = mean_log_likelihood
    raise RuntimeError(f"The regime model has not converged in {max_passes} passes.")


def _expected_counts(vectors: DataFrame, model: RegimeModel) -> np.ndarray:
    def compute_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            squared_returns, is_observed, _ = _scaled_squared_returns(chunk["returns"])
            posteriors, transition_counts, log_likelihood = _forward_backward(
                model, squared_returns, is_observed
            )
            day_counts = posteriors[is_observed].sum(axis=0)
            sum_squares = squared_returns[is_observed] @ posteriors[is_observed]
            yield pd.DataFrame(
                [
                    [
                        log_likelihood,
                        *day_counts,
                        *sum_squares,
                        *np.diag(transition_counts),
                        *np.diag(transition_counts[:, ::-1]),
                    ]
                ]
            )

    partial_statistics = vectors.select("returns").mapInPandas(
        compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )
    return np.array(
        partial_statistics.agg(
            *[coalesce(F.sum(name), lit(0.0)) for name in STATISTICS]
        ).first()
    )


def _scaled_squared_returns(
    series: pd.Series,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared scaled returns (one column per ticker), a mask of observed entries and each ticker's scale."""
    lengths = series.map(len).to_numpy()
    is_observed = np.arange(lengths.max())[:, None] < lengths
    squared_returns = np.zeros(is_observed.shape)
    squared_returns.T[is_observed.T] = np.concatenate(series.tolist()) ** 2
    medians = [
        np.median(np.abs(returns[returns != 0])) if returns.any() else 0.0
        for returns in series
    ]
    scales = MAD_TO_STDDEV * np.array(medians)
    return (
        np.minimum(squared_returns / np.where(scales > 0, scales, 1) ** 2, MAX_MOVE**2),
        is_observed,
        scales,
    )


def _forward_backward(
    model: RegimeModel, squared_returns: np.ndarray, is_observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward on a batch of tickers; return posteriors, expected transition counts and log-likelihood."""
    variances = np.array(model.variances)
    transitions = model.transitions
    densities = np.exp(-squared_returns[..., None] / (2 * variances)) / np.sqrt(
        2 * np.pi * variances
    )
    densities[~is_observed] = 1.0

    forward = np.empty_like(densities)
    evidence = np.empty((*squared_returns.shape, 1))
    state_prior = model.long_run_shares
    for day, density in enumerate(densities):
        joint = state_prior * density
        evidence[day] = joint.sum(axis=1, keepdims=True)
        forward[day] = joint / evidence[day]
        state_prior = forward[day] @ transitions

    backward = np.ones_like(densities)
    weighted_backward = densities / evidence
    for day in range(len(densities) - 1, 0, -1):
        weighted_backward[day] *= backward[day]
        backward[day - 1] = weighted_backward[day] @ transitions.T

    transition_counts = transitions * (
        forward[:-1][is_observed[1:]].T @ weighted_backward[1:][is_observed[1:]]
    )
    return (
        np.clip(forward * backward, 0, 1),
        transition_counts,
        float(np.log(evidence).sum()),
    )
