"""A per-ticker GARCH(1,1) volatility model (Bollerslev, 1986) with variance targeting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from quotelake.models.vectors import has_nonzero_returns, return_vectors

SCHEMA = "ticker string, return_count int, alpha double, beta double, loss double, next_volatility double"

# Coarse-to-fine grid search: cover the whole feasible region first, then refine around the best point.
GRID_STEPS = (0.05, 0.01, 0.002)
MAX_PERSISTENCE = 0.9995


def fit_garch(history: DataFrame, min_returns: int = 15) -> DataFrame:
    """Return each ticker's fitted ``alpha`` and ``beta``, their ``loss`` and the next-day volatility forecast.

    With v the mean squared return, the variance starts at v and updates to v (1 - alpha - beta) +
    alpha r^2 + beta s after a return r at variance s. The loss is the sum of ln s + r^2 / s. It can
    have several local minima on short series, so grid search is used instead of gradient descent.
    """

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.itertuples(index=False)
            yield pd.DataFrame(
                [(ticker, len(returns), *_fit(returns)) for ticker, returns in rows]
            )

    series = return_vectors(history).where(
        (size("returns") >= min_returns) & has_nonzero_returns()
    )
    return series.select("ticker", "returns").mapInPandas(fit_partition, SCHEMA)


def _fit(returns: np.ndarray) -> tuple[float, float, float, float]:
    squared_returns = returns**2
    centre, radius = (0.5, 0.5), 0.5
    for step in GRID_STEPS:
        offsets = np.arange(-round(radius / step), round(radius / step) + 1) * step
        alpha, beta = (
            axis.ravel().round(9)
            for axis in np.meshgrid(centre[0] + offsets, centre[1] + offsets)
        )
        is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha = np.abs(alpha[is_feasible])
        beta = np.abs(beta[is_feasible])
        variances = _variance_paths(squared_returns, alpha, beta)
        losses = (
            np.log(variances[:-1]) + squared_returns[:, None] / variances[:-1]
        ).sum(axis=0)
        best_index = losses.argmin()
        centre, radius = (alpha[best_index], beta[best_index]), step
    return *centre, losses[best_index], np.sqrt(variances[-1, best_index])


def _variance_paths(
    squared_returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute the conditional variance before each return and after the last, with one column per parameter pair."""
    target_variance = squared_returns.mean()
    paths = np.vstack(
        [
            np.full(len(alpha), target_variance),
            target_variance * (1 - alpha - beta) + np.outer(squared_returns, alpha),
        ]
    )
    for day in range(len(squared_returns)):
        paths[day + 1] += beta * paths[day]
    return paths
