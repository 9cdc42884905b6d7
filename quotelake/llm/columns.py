"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from quotelake.session import set_defaults

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(column_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name).cast("binary"), lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and add the columns that ``derive_columns`` builds from the matched row (or null).

    ``join_keys`` maps each key column of ``lookup`` to an expression over ``df``. The join is null-safe.
    """
    match_name = unique_column_name(df, "match")
    match = col(match_name)
    condition = [value.eqNullSafe(match[key]) for key, value in join_keys.items()]
    return (
        df.join(lookup.select(struct("*").alias(match_name)), condition, "left")
        .withColumns(derive_columns(match))
        .drop(match_name)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MiB unless the user has set a size; processing needs several times that in memory."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)})
