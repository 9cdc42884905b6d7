"""Exact medians of groups that are too large for one task.

Spark's built-in ``median`` holds all of a group's values in one task. This module builds a histogram instead
and subdivides the bin containing the median until it is small enough to rank its individual values. Each
pass is a scan that shuffles only the rows in those bins; a group of ten billion rows needs about two passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    col,
    explode,
    floor,
    lit,
    log2,
    signum,
)

from quotelake.operators.joins import broadcast_if_small
from quotelake.session import MAX_BLOCK_ROWS
from quotelake.sources.scratch import materialize

# Initial bins per power of two. They are logarithmic, so the value range need not be known in advance.
BINS_PER_DOUBLING = 64
# Number of sub-bins an oversized bin is split into.
REFINEMENT_BINS = 4096


def summarise_distinct(
    df: DataFrame, keys: Mapping[str, Column], value: Column
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and exact ``median`` of ``value`` over distinct rows, grouped by ``keys``.

    Keys and values must not be null.
    """
    key_names = list(keys)
    derived_cols = {**keys, "value": value}
    value_col = col("value")
    low = col("low")
    high = col("high")
    group_cols = [*key_names, "count", "mean", "max"]

    def refine_bins(median_bins: DataFrame, bin_expr: Column) -> DataFrame:
        unresolved_bins = broadcast_if_small(median_bins.filter(low < high))
        candidates = (
            df.withColumns(derived_cols)
            .join(unresolved_bins, key_names)
            .filter(value_col.between(low, high))
            .distinct()
        )
        bins = _count_in_bins(
            candidates, [*group_cols, "middle", "rank", bin_expr.alias("bin")]
        )
        return _find_rank_bins(bins, group_cols).unionByName(
            median_bins.filter(low == high)
        )

    median_bins = materialize(
        _find_rank_bins(
            _initial_bins(df.distinct().withColumns(derived_cols), key_names),
            group_cols,
        )
    )
    while not median_bins.filter(
        (low < high) & (col("size") > MAX_BLOCK_ROWS.get(df.sparkSession))
    ).isEmpty():
        median_bins = materialize(
            refine_bins(
                median_bins, floor((value_col - low) / (high - low) * REFINEMENT_BINS)
            )
        )
    return (
        refine_bins(median_bins, value_col)
        .groupBy(*group_cols)
        .agg(avg(low).alias("median"))
    )


def _initial_bins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's log-scale bins with its statistics, repeated for each of its one or two ``middle`` ranks."""
    magnitude = floor(log2(F.abs("value")) * BINS_PER_DOUBLING)
    bins = _count_in_bins(
        df, [*keys, signum("value").alias("sign"), magnitude.alias("bin")]
    )
    group_window = Window.partitionBy(*keys)
    count = F.sum("size").over(group_window)
    total = F.sum("total").over(group_window)
    bins_with_stats = bins.withColumns(
        {"count": count, "mean": total / count, "max": F.max("high").over(group_window)}
    )
    median_ranks = array_distinct(
        array(
            *[call_function("div", col("count") + offset, lit(2)) for offset in (1, 2)]
        )
    )
    return bins_with_stats.withColumn("middle", explode(median_ranks)).withColumn(
        "rank", col("middle")
    )


def _count_in_bins(df: DataFrame, bin_keys: Sequence[Column | str]) -> DataFrame:
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return df.groupBy(*bin_keys).agg(
        F.count("*").alias("size"), F.sum("value").alias("total"), *bounds
    )


def _find_rank_bins(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the bin containing ``rank`` for each group and ``middle``, and make ``rank`` relative to that bin."""
    cumulative_window = (
        Window.partitionBy(*group_cols, "middle")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = bins.withColumn(
        "rank", col("rank") - F.sum("size").over(cumulative_window) + col("size")
    )
    return ranked.filter(col("rank").between(1, col("size"))).select(
        *group_cols, "middle", "rank", "size", "low", "high"
    )
