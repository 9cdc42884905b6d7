"""Principal factors of daily returns across all tickers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from quotelake.models.vectors import (
    to_dense_matrix,
    iter_chunks,
    has_nonzero_returns,
    return_vectors,
)
from quotelake.sources.scratch import materialize

SCHEMA = "ticker string, factor_no int, variance_share double, loading double"

# Number of Lanczos vectors per pass over the data, and the residual tolerance for accepting an eigenvector.
BLOCK_WIDTH = 32
TOLERANCE = 1e-5
# An eigenvalue this small relative to the largest is treated as zero.
ZERO_THRESHOLD = 1e-10


def principal_factors(history: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each non-constant ticker's ``loading`` on the leading factors, and each factor's ``variance_share``.

    If the rows of X are the tickers' returns scaled to unit norm, the loadings are the eigenvectors of X X'.
    That ticker-by-ticker matrix is never built. The date-by-date matrix X' X has the same eigenvalues,
    and block Lanczos iteration finds them from a few matrix products, each of which takes one pass
    over the tickers. Only calendar-length vectors are collected to the driver.
    """
    spark = history.sparkSession
    vectors = materialize(return_vectors(history).where(has_nonzero_returns()))
    ticker_count = vectors.count()
    if not ticker_count:
        return spark.createDataFrame([], SCHEMA)
    num_factors = min(num_factors, ticker_count)
    calendar = np.sort(
        vectors.select(explode("days").alias("day"))
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )

    eigenvalues, eigenvectors = _leading_eigenpairs(
        partial(_gram_product, vectors, calendar), len(calendar), num_factors
    )
    weights = eigenvectors / np.sqrt(eigenvalues)
    null_space_by_ticker = _null_space_loadings(vectors, calendar, weights, num_factors)
    variance_shares = (
        np.pad(eigenvalues, (0, num_factors - len(eigenvalues))) / ticker_count
    )

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            null_space_loadings = np.array(
                [
                    null_space_by_ticker.get(
                        ticker, np.zeros(num_factors - len(eigenvalues))
                    )
                    for ticker in chunk["ticker"]
                ]
            )
            loadings = np.hstack(
                [_unit_rows(chunk, calendar) @ weights, null_space_loadings]
            )
            for factor, share in enumerate(variance_shares):
                columns = {
                    "factor_no": factor + 1,
                    "variance_share": share,
                    "loading": loadings[:, factor],
                }
                yield pd.DataFrame({"ticker": chunk["ticker"].to_numpy(), **columns})

    return vectors.mapInPandas(compute_loadings, SCHEMA)


def _unit_rows(vectors: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    matrix = to_dense_matrix(vectors, calendar, 0.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _gram_product(
    vectors: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute X' X ``block`` by summing the partial products from each partition."""
    column_names = [f"column_{index}" for index in range(block.shape[1])]

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(block)
        for chunk in iter_chunks(batches):
            matrix = _unit_rows(chunk, calendar)
            product += matrix.T @ (matrix @ block)
        yield pd.DataFrame(product, columns=column_names).assign(
            position=range(len(product))
        )

    partial_products = vectors.mapInPandas(
        multiply_partition,
        ", ".join([*(f"{name} double" for name in column_names), "position int"]),
    )
    sums = partial_products.groupBy("position").agg(
        *[F.sum(name).alias(name) for name in column_names]
    )
    return sums.toArrow().to_pandas().sort_values("position")[column_names].to_numpy()


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest non-zero eigenvalues of the linear operator ``multiply``, with their eigenvectors."""
    basis = products = np.empty((size, 0))
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal(
            (size, min(size, max(BLOCK_WIDTH, count)))
        )
    )[0]
    while True:
        product = multiply(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_indices = [
            n
            for n in np.argsort(-eigenvalues)[:count]
            if eigenvalues[n] > ZERO_THRESHOLD * eigenvalues.max()
        ]
        eigenvalues, rotation = eigenvalues[top_indices], rotation[:, top_indices]
        residuals = np.linalg.norm(
            products @ rotation - basis @ rotation * eigenvalues, axis=0
        )
        block = _orthonormalise_against(product, basis)
        if not block.size or np.all(
            residuals <= TOLERANCE * np.sqrt(eigenvalues[0] * eigenvalues)
        ):
            return eigenvalues, basis @ rotation


def _orthonormalise_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the components of ``candidates`` orthogonal to the orthonormal ``basis``."""
    directions, singular_values, _ = np.linalg.svd(
        candidates - basis @ (basis.T @ candidates), full_matrices=False
    )
    directions = directions[
        :, singular_values > ZERO_THRESHOLD * np.linalg.norm(candidates)
    ]
    return np.linalg.qr(directions - basis @ (basis.T @ directions))[0]


def _null_space_loadings(
    vectors: DataFrame, calendar: np.ndarray, weights: np.ndarray, num_factors: int
) -> dict[str, np.ndarray]:
    """Return loadings for the zero-variance factors when the return matrix has rank below ``num_factors``.

    Any unit vectors orthogonal to the other factors are valid, so they are computed from the first
    ``num_factors`` tickers only. All other tickers have zero loadings.
    """
    rank = weights.shape[1]
    if rank == num_factors:
        return {}
    subset = vectors.orderBy("ticker").limit(num_factors).toArrow().to_pandas()
    complement = np.linalg.svd(_unit_rows(subset, calendar) @ weights)[0][:, rank:]
    return dict(zip(subset["ticker"], complement))
