"""Groups of tickers with correlated daily returns."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from quotelake.models.vectors import TICKERS_PER_MATRIX, to_dense_matrix, return_vectors
from quotelake.operators.components import connected_components
from quotelake.session import shuffle_partitions
from quotelake.sources.scratch import materialize

# A variance this small relative to its sum of squares may be floating-point error.
NUMERICAL_TOLERANCE = 1e-6


def co_moving_groups(
    history: DataFrame,
    threshold: float = 0.8,
    min_days: int = 10,
    block_size: int = 16 * TICKERS_PER_MATRIX,
    slice_size: int = TICKERS_PER_MATRIX,
) -> DataFrame:
    """Return each ticker's group (identified by its first ticker), the group size and the ticker's link count.

    Two tickers are linked if their returns have a correlation of at least ``threshold`` over at least
    ``min_days`` common dates. Groups are the connected components of the resulting graph.

    Each pair is correlated over its own common dates, so pairs cannot be pruned with an index. To avoid
    a row per pair, tickers are hashed into blocks and each pair of blocks is processed in one task. Blocks
    are large because every vector is shuffled once per block. The task multiplies them slice by slice and
    emits one row per linked ticker and slice pair, with its link count and local component.
    """
    vectors = materialize(return_vectors(history))
    candidates = vectors.where(size("returns") >= min_days)
    num_blocks = max(1, math.ceil(candidates.count() / block_size))
    tiles = (
        candidates.withColumn("block", pmod(xxhash64("ticker"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(shuffle_partitions(history.sparkSession), "low", "high")
    )

    def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
        slice_links = [
            _link_slices(*pair, threshold, min_days)
            for pair in _slice_pairs(tile, slice_size)
        ]
        return pd.concat(slice_links) if slice_links else pd.DataFrame()

    local_components = materialize(
        tiles.groupBy("low", "high").applyInPandas(
            link_tile, "ticker string, local_root string, links bigint"
        )
    )
    roots = connected_components(local_components.select("ticker", "local_root")).toDF(
        "ticker", "root"
    )
    link_counts = local_components.groupBy("ticker").agg(F.sum("links").alias("links"))
    non_root_counts = roots.groupBy(col("root").alias("group_ticker")).agg(
        count("*").alias("followers")
    )
    return (
        vectors.select("ticker")
        .join(roots, "ticker", "left")
        .withColumn("group_ticker", coalesce("root", "ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .join(link_counts, "ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            (coalesce("followers", lit(0)) + 1).cast("int").alias("group_size"),
            coalesce("links", lit(0)).cast("int").alias("link_count"),
        )
    )


def _slice_pairs(
    tile: pd.DataFrame, slice_size: int
) -> Iterable[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return all slice pairs across a tile's two blocks, or each unordered pair for a single-block tile.

    Tickers are sorted by start date, so slices with short histories produce narrow matrices.
    """
    sorted_tile = tile.sort_values("days", key=lambda days: days.str[0])
    low_block, high_block = (
        sorted_tile[sorted_tile["block"] == sorted_tile[side]]
        for side in ("low", "high")
    )
    low_slices, high_slices = (
        [
            block.iloc[start : start + slice_size]
            for start in range(0, len(block), slice_size)
        ]
        for block in (low_block, high_block)
    )
    return (
        combinations_with_replacement(low_slices, 2)
        if tile["low"].equals(tile["high"])
        else product(low_slices, high_slices)
    )


def _link_slices(
    left: pd.DataFrame, right: pd.DataFrame, threshold: float, min_days: int
) -> pd.DataFrame:
    """Find the links between two slices, or within one, and return one row per linked ticker."""
    combined = left if left is right else pd.concat([left, right])
    calendars = [
        np.unique(np.concatenate(side["days"].tolist())) for side in (left, right)
    ]
    adjacency = np.zeros((len(combined), len(combined)), dtype=bool)
    if len(common_days := np.intersect1d(*calendars)) >= min_days:
        x, y = (
            to_dense_matrix(*side, np.nan)[:, np.isin(side[1], common_days)]
            for side in zip((left, right), calendars)
        )
        adjacency[: len(left), -len(right) :] = (
            _correlations(x, y, min_days) >= threshold
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = combined["ticker"].groupby(_label_components(adjacency)).transform("min")
    link_counts = adjacency.sum(axis=1)
    return pd.DataFrame(
        {"ticker": combined["ticker"], "local_root": roots, "links": link_counts}
    )[link_counts > 0]


def _correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> np.ndarray:
    """Compute the Pearson correlation of each left and right row over their common columns; NaN if undefined."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    day_counts = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = (x * x) @ right_mask.T
    sum_sq_y = left_mask @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / day_counts
        sq_dev_y = sum_sq_y - sum_y**2 / day_counts
        result = (x @ y.T - sum_x * sum_y / day_counts) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (day_counts >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    result[~is_defined] = np.nan
    for row, column in np.argwhere(
        is_defined
        & (
            (sq_dev_x < NUMERICAL_TOLERANCE * sum_sq_x)
            | (sq_dev_y < NUMERICAL_TOLERANCE * sum_sq_y)
        )
    ):
        common_mask = np.isfinite(left[row] + right[column])
        pair = np.stack([left[row, common_mask], right[column, common_mask]])
        result[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return result


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = np.array([node] if roots[node] < 0 else [], dtype=int)
        while frontier.size:
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
