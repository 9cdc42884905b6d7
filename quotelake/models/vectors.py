"""Daily returns collected into one row per ticker, for models that process a whole series within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    sort_array,
    struct,
    unix_date,
    when,
)

from quotelake.operators.closes import daily_closes, with_returns
from quotelake.session import shuffle_partitions

# Dense matrices are built for this many tickers at a time: about 12 MB for eight years of dates.
TICKERS_PER_MATRIX = 512


def return_vectors(history: DataFrame) -> DataFrame:
    """Collect date-ordered arrays of epoch ``days`` and log ``returns`` for each ticker with a close.

    A ticker has at most one return per date, so array size is bounded by the calendar. The partition
    count is fixed because downstream stages are compute-heavy relative to their input size.
    """
    closes = daily_closes(history).repartition(
        shuffle_partitions(history.sparkSession), "ticker"
    )
    point = struct(unix_date("trade_date").alias("day"), "log_return")
    points = sort_array(collect_list(when(col("log_return").isNotNull(), point)))
    series = with_returns(closes).groupBy("ticker").agg(points.alias("points"))
    return series.select(
        "ticker",
        col("points.day").alias("days"),
        col("points.log_return").alias("returns"),
    )


def has_nonzero_returns() -> Column:
    """Return a predicate that is true when ``returns`` contains a non-zero value."""
    return (array_max("returns") > 0) | (array_min("returns") < 0)


def iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split ``batches`` into chunks small enough to convert to a dense matrix."""
    for batch in batches:
        for start in range(0, len(batch), TICKERS_PER_MATRIX):
            yield batch.iloc[start : start + TICKERS_PER_MATRIX]


def to_dense_matrix(
    vectors: pd.DataFrame, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a matrix of returns with one row per ticker and one column per day of the sorted ``calendar``."""
    matrix = np.full((len(vectors), len(calendar)), fill_value)
    for row, days, returns in zip(matrix, vectors["days"], vectors["returns"]):
        row[np.searchsorted(calendar, days)] = returns
    return matrix
