"""Distribution statistics for spreads, arrival delays and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from quotelake.functions.prices import SIDES, spread_in_basis_points
from quotelake.functions.times import HOUR, floor_time, units_between
from quotelake.operators.quantiles import summarise_distinct
from quotelake.operators.quotes import QUOTE_COLUMNS, TICKER_DAY_KEYS, with_trade_date

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14


def arrival_delay() -> Column:
    """Return the seconds from a quote's timestamp to its arrival. Clock skew can make this negative."""
    return units_between(col("rate_time"), col("arrived_at")) / 1e6


def _percentiles(
    value: Column, percents: Sequence[int], rank_error: float
) -> list[Column]:
    """Build a ``p<percent>`` column for each approximate percentile, all from a single mergeable sketch."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def hourly_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the exact mean, median and maximum spread of distinct quotes per ticker and UTC hour of day."""
    keys = {"ticker": col("ticker"), "hour_of_day": hour("rate_time")}
    summary = summarise_distinct(
        quotes.select(*QUOTE_COLUMNS), keys, spread_in_basis_points()
    )
    spread_cols = [
        col(name).alias(f"{name}_spread") for name in ("mean", "median", "max")
    ]
    return summary.select(*keys, col("count").alias("quote_count"), *spread_cols)


def daily_spread_percentiles(quotes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 spread per ticker and day, including duplicate quotes."""
    estimates = _percentiles(spread_in_basis_points(), (50, 90, 99), rank_error)
    return (
        with_trade_date(quotes)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(count("*").alias("row_count"), *estimates)
    )


def hourly_delay_percentiles(
    quotes: DataFrame, late_after: float = 600, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate delay percentiles in seconds per arrival hour, and count delays longer than ``late_after``."""
    delay = col("delay")
    delays = quotes.filter(col("rate_time").isNotNull()).select(
        "arrived_at", arrival_delay().alias("delay")
    )
    return delays.groupBy(floor_time("arrived_at", HOUR).alias("hour_start")).agg(
        count("*").alias("row_count"),
        count_if(delay > late_after).alias("late_rows"),
        F.max(delay).alias("max_delay"),
        *_percentiles(delay, (50, 95, 99), rank_error),
    )


def distinct_quote_estimates(quotes: DataFrame) -> DataFrame:
    """Count stored rows and estimate distinct quotes per ticker and day, per ticker, per day and overall.

    Each quote belongs to exactly one ticker and day, so coarser grains are summed without further sketches.
    """
    sketch = hll_sketch_agg(xxhash64("rate_time", *SIDES), SKETCH_BITS)
    daily = (
        with_trade_date(quotes)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    estimate = least(hll_sketch_estimate("sketch"), col("rows"))
    grain = lit(["ticker_day", "ticker", "day", "all"])[grouping_id().cast("int")]
    totals = daily.cube(*TICKER_DAY_KEYS).agg(
        grain.alias("grain"),
        F.sum("rows").alias("row_count"),
        F.sum(estimate).alias("quote_estimate"),
    )
    return totals.select("grain", *TICKER_DAY_KEYS, "row_count", "quote_estimate")
