"""Clustering of trading days by the intraday distribution of their price movement."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from quotelake.operators.minutes import minute_returns
from quotelake.operators.quotes import TICKER_DAY_KEYS
from quotelake.sources.scratch import materialize

PART_HOURS = 6
SHARE_COLUMNS = tuple(f"share_{hour:02}" for hour in range(0, 24, PART_HOURS))

# Cells per dimension of the grid used to select initial centres, independent of the number of days.
GRID_SIZE = 24
NUM_RESTARTS = 30
# Clustering has converged when at most this fraction of days would be reassigned.
CONVERGENCE_TOLERANCE = 0.001


def day_profiles(quotes: DataFrame) -> DataFrame:
    """Compute each quarter-day's share of absolute minute returns per ticker and day, excluding flat days."""
    abs_return = F.abs("log_return")
    bucket = floor(F.hour("quote_minute") / PART_HOURS)
    bucket_sums = [
        F.sum(when(bucket == index, abs_return).otherwise(0)).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    ]
    daily_totals = (
        minute_returns(quotes)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(*bucket_sums)
        .withColumn("total", sum(map(col, SHARE_COLUMNS)))
    )
    shares = [(col(name) / col("total")).alias(name) for name in SHARE_COLUMNS]
    return daily_totals.where(col("total") > 0).select(*TICKER_DAY_KEYS, *shares)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile a ``cluster_no`` using k-means.

    A single k-means run often converges to a poor local optimum, and each iteration scans the data.
    The restarts therefore run on a small weighted grid that Spark aggregates from the profiles, and
    only the best result is refined on the full dataset.
    """
    profiles = materialize(profiles)
    cells, weights = _grid_summary(profiles)
    if not len(cells):
        return profiles.withColumn("cluster_no", lit(0))
    centres = _refine_centres(
        profiles, _select_initial_centres(cells, weights, num_clusters), num_clusters
    )
    return profiles.withColumn("cluster_no", _nearest_centre(centres)["number"])


def _grid_summary(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bin profiles into a grid over their range and return each non-empty cell's mean profile and day count."""
    bounds = profiles.agg(
        *[array(F.min(name), F.max(name)) for name in SHARE_COLUMNS]
    ).first()
    if bounds[0][0] is None:
        return np.empty((0, len(SHARE_COLUMNS))), np.empty(0)
    # Shares sum to 1, so the last one is redundant.
    ranges = zip(SHARE_COLUMNS[:-1], bounds)
    cell_keys = [
        floor((col(name) - low) / ((high - low) or 1) * GRID_SIZE)
        for name, (low, high) in ranges
    ]
    summary = profiles.groupBy(*cell_keys).agg(
        *[avg(name).alias(name) for name in SHARE_COLUMNS], count("*").alias("days")
    )
    cells = (
        summary.select(*SHARE_COLUMNS, "days")
        .toArrow()
        .to_pandas()
        .sort_values(list(SHARE_COLUMNS))
    )
    return cells[list(SHARE_COLUMNS)].to_numpy(), cells["days"].to_numpy()


def _select_initial_centres(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centres of the best weighted k-means++ restart; fewer than requested if there are too few cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centres) < num_clusters and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        while True:
            member_weights = (
                squared_distances(centres).argmin(axis=1)[:, None]
                == np.arange(len(centres))
            ) * weights[:, None]
            cluster_sizes = member_weights.sum(axis=0)[:, None]
            means = np.where(
                cluster_sizes > 0,
                member_weights.T @ cells / np.maximum(cluster_sizes, 1),
                centres,
            )
            if np.allclose(means, centres):
                return means
            centres = means

    return min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to a profile's nearest centre and that centre's ``number``."""
    candidates = [
        struct(
            sum(
                (col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centre)
            ).alias("distance"),
            lit(index).alias("number"),
        )
        for index, centre in enumerate(centres.tolist())
    ]
    return array_min(array(*candidates))


def _refine_centres(
    profiles: DataFrame, centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all profiles and return the centres at which the assignments converge."""
    previous_centres = None
    while True:
        assignments = profiles.select(
            *SHARE_COLUMNS, _nearest_centre(centres).alias("nearest")
        )
        is_reassigned = (
            lit(True)
            if previous_centres is None
            else _nearest_centre(previous_centres)["number"] != col("nearest.number")
        )
        clusters = (
            assignments.groupBy("nearest.number")
            .agg(
                array(*map(avg, SHARE_COLUMNS)).alias("mean"),
                count("*").alias("days"),
                count_if(is_reassigned).alias("moved"),
                F.max(
                    struct("nearest.distance", array(*SHARE_COLUMNS).alias("profile"))
                ).alias("furthest"),
                (F.min(array(*SHARE_COLUMNS)) != F.max(array(*SHARE_COLUMNS))).alias(
                    "is_mixed"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.number)
        reseed_candidates = [
            cluster.furthest for cluster in clusters if cluster.is_mixed
        ]
        if (
            len(clusters) < num_clusters
            and reseed_candidates
            and max(reseed_candidates).distance > 0
        ):
            # Reseed an empty cluster with the profile furthest from its assigned centre.
            previous_centres = None
            centres = np.array(
                [
                    *(cluster.mean for cluster in clusters),
                    max(reseed_candidates).profile,
                ]
            )
        elif sum(cluster.moved for cluster in clusters) <= CONVERGENCE_TOLERANCE * sum(
            cluster.days for cluster in clusters
        ):
            return previous_centres
        else:
            previous_centres = centres
            centres = np.array([cluster.mean for cluster in clusters])
