"""As-of joins implemented with a union and an ordered window instead of a range join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from quotelake.functions.prices import SIDES
from quotelake.functions.times import HOUR, SECOND, date_of, units_between
from quotelake.operators.blocks import plan_blocks, with_block
from quotelake.operators.joins import prefilter
from quotelake.operators.quotes import aggregate_by_keys
from quotelake.sources.scratch import materialize

# Short enough to fit in one task even for a high-volume ticker, and long enough to limit the blocks per day.
LOOKUP_BLOCK = 10 * SECOND


def join_basis_quote_as_of(
    quotes: DataFrame, basis_ticker: str, tolerance: timedelta
) -> DataFrame:
    """Return the other tickers' quotes with ``basis``, the latest ``basis_ticker`` quote at or before each one.

    ``basis`` is null if that quote is older than ``tolerance``. Quotes are deduplicated by ticker and time,
    keeping the highest bid and then the highest ask. Each time block is processed independently,
    after the last preceding basis quote is carried forward into it.
    """
    aggregations = {"price": F.max}
    is_other = col("is_other")
    dedup_keys = ("block", "rate_time", "is_other", "ticker")
    block_length = min(plan_blocks(quotes, keys=[]).length, HOUR)
    columns = {"is_other": col("ticker") != basis_ticker, "price": struct(*SIDES)}
    blocks = (
        with_block(quotes, block_length)
        .withColumns(columns)
        .select(*dedup_keys, "price")
    )
    carried_forward = _carry_forward(blocks.filter(~is_other), block_length, tolerance)
    if block_length < HOUR:
        blocks = aggregate_by_keys(blocks, dedup_keys, aggregations)
    deduplicated = aggregate_by_keys(
        blocks.unionByName(carried_forward).repartition("block"),
        dedup_keys,
        aggregations,
    ).select(*dedup_keys, "price.*")

    running_window = (
        Window.partitionBy("block")
        .orderBy("rate_time", is_other)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_basis = last(
        when(~is_other, struct("rate_time", *SIDES)), ignorenulls=True
    ).over(running_window)
    is_within_tolerance = col("basis.rate_time") >= col("rate_time") - lit(tolerance)
    other_quotes = deduplicated.withColumn("basis", latest_basis).filter(is_other)
    return other_quotes.select(
        "ticker",
        "rate_time",
        *SIDES,
        when(is_within_tolerance, col("basis")).alias("basis"),
    )


def _carry_forward(
    blocks: DataFrame, block_length: timedelta, tolerance: timedelta
) -> DataFrame:
    """Copy each block's last row into the later blocks where it may still be the latest row within ``tolerance``."""
    row = struct(
        "rate_time",
        *[name for name in blocks.columns if name not in ("block", "rate_time")],
    )
    next_block = lead("block").over(
        Window.partitionBy(date_of("block")).orderBy("block")
    )
    max_block_offset = least(
        units_between(col("block"), next_block, block_length),
        lit(max(1, math.ceil(tolerance / block_length))),
    )
    last_rows = (
        blocks.groupBy("block")
        .agg(F.max(row).alias("last"))
        .withColumn("reach", max_block_offset)
    )
    copies = last_rows.withColumn("ahead", explode(sequence(lit(1), "reach")))
    return copies.select(
        (col("block") + lit(block_length) * col("ahead")).alias("block"), "last.*"
    )


def join_max_as_of(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add to each ``left`` row the maximum ``value_column`` in ``right`` for its ``join_key``, as of its time.

    The lookback is unbounded. ``right`` is pre-aggregated per key and short block to get the running maximum
    at the start of each requested block. Only the rows within those blocks are shuffled individually.
    """
    aggregations = {value_column: F.max}
    lookup_times = with_block(
        left.select(join_key, time_column).dropna().distinct(),
        LOOKUP_BLOCK,
        time_column,
    )
    lookup_blocks = materialize(lookup_times.select(join_key, "block").distinct())
    right = with_block(
        right.select(join_key, time_column, value_column), LOOKUP_BLOCK, time_column
    )

    block_maxima = aggregate_by_keys(
        prefilter(right, lookup_blocks.select(join_key).distinct()),
        ("block", join_key),
        aggregations,
    )
    shifted_maxima = block_maxima.withColumn("block", col("block") + lit(LOOKUP_BLOCK))
    block_start_values = _with_running_max(
        lookup_blocks, shifted_maxima, [join_key], "block", value_column
    ).withColumn(time_column, col("block"))
    in_block_values = aggregate_by_keys(
        prefilter(right, lookup_blocks), (time_column, join_key, "block"), aggregations
    )
    as_of_values = _with_running_max(
        lookup_times,
        in_block_values.unionByName(block_start_values),
        [join_key, "block"],
        time_column,
        value_column,
    )
    return left.join(as_of_values.drop("block"), [join_key, time_column], "left")


def _with_running_max(
    left: DataFrame,
    right: DataFrame,
    partition_keys: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add to each ``left`` row the running maximum of ``value_column`` from ``right`` within its partition."""
    combined = left.withColumn("is_row", lit(True)).unionByName(
        right.withColumn("is_row", lit(False)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(time_column, "is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(value_column, F.max(value_column).over(running_window))
        .filter("is_row")
        .drop("is_row")
    )
