"""Data quality checks for the quote feed: coverage, gaps, stale prices, spikes and missing records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    some,
    sort_array,
    struct,
    when,
)

from quotelake.functions.prices import SIDES, is_usable_quote
from quotelake.functions.times import MINUTE, SECOND, date_of, floor_time, units_between
from quotelake.operators.blocks import (
    plan_blocks,
    deduplicate_in_blocks,
    with_block,
    with_cross_block_window,
    block_window,
)
from quotelake.operators.quotes import TICKER_DAY_KEYS, TICKER_MINUTE_KEYS, with_minute


def daily_coverage(quotes: DataFrame) -> DataFrame:
    """Count stored and unusable rows, distinct quotes, conflicting timestamps and covered minutes per ticker and day.

    Aggregates at progressively coarser grains, so no task has to hold a full day's distinct values.
    """
    is_usable = is_usable_quote()
    usable_prices = [when(is_usable, col(side)).alias(side) for side in SIDES]
    timestamped = quotes.filter(col("rate_time").isNotNull()).select(
        "ticker", "rate_time", *usable_prices
    )
    per_quote = timestamped.groupBy("ticker", "rate_time", *SIDES).agg(
        count("*").alias("row_count")
    )
    per_timestamp = per_quote.groupBy("ticker", "rate_time").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(when(col("bid").isNull(), col("row_count")).otherwise(0)).alias(
            "unusable_rows"
        ),
        count("bid").alias("quote_count"),
        (count("bid") > 1).cast("bigint").alias("conflicting_times"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "unusable_rows", "quote_count", "conflicting_times")
    ]
    per_minute = with_minute(per_timestamp).groupBy(*TICKER_MINUTE_KEYS).agg(*sums)
    by_day = per_minute.withColumn("trade_date", date_of("quote_minute")).groupBy(
        *TICKER_DAY_KEYS
    )
    return by_day.agg(
        *sums, count_if(col("quote_count") > 0).cast("int").alias("minutes_covered")
    )


def find_quote_gaps(
    quotes: DataFrame, longer_than: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find gaps between a ticker's consecutive quotes, with the highest bid at each end of the gap.

    Blocks span ``longer_than`` and cannot contain such a gap, so each is first reduced to its first and last quote.
    """
    time, bid = col("rate_time"), col("bid")
    first = F.min(struct(time, (-bid).alias("negated_bid")))
    last = F.max(struct(time, bid))
    blocks = (
        with_block(quotes, longer_than)
        .groupBy("block", "ticker")
        .agg(first.alias("first"), last.alias("last"))
    )
    lagged = blocks.withColumn(
        "before", lag("last").over(Window.partitionBy("ticker").orderBy("block"))
    )
    start = col("before.rate_time")
    end = col("first.rate_time")
    return lagged.filter(end - start > lit(longer_than)).select(
        "ticker",
        start.alias("gap_start"),
        end.alias("gap_end"),
        units_between(start, end, SECOND).alias("gap_seconds"),
        col("before.bid").alias("bid_before"),
        (-col("first.negated_bid")).alias("bid_after"),
    )


def find_stale_price_runs(
    quotes: DataFrame, min_duration: timedelta = 10 * MINUTE, min_quotes: int = 3
) -> DataFrame:
    """Find runs of two or more consecutive quotes for a ticker with the same bid and ask.

    Quotes that share a timestamp are deduplicated by highest bid, then highest ask. Runs are detected
    per block, and those that continue across a block boundary are merged.
    """
    duration = col("run_end") - col("run_start")
    meets_thresholds = (col("quote_count") >= max(min_quotes, 2)) & (
        duration >= lit(min_duration)
    )
    plan = plan_blocks(quotes, ["ticker"])
    deduplicated = deduplicate_in_blocks(
        quotes.withColumn("price", struct(*SIDES)), {"price": F.max}, plan
    )
    runs = _price_runs_per_block(deduplicated)
    for stage in (*plan.stages, None):
        runs = _merge_runs(
            runs.filter(meets_thresholds | col("opens_block") | col("closes_block")),
            stage,
        )
    return runs.filter(meets_thresholds).select(
        "ticker", "run_start", "run_end", "quote_count", "price.*"
    )


def _merge_runs(runs: DataFrame, block_length: timedelta | None) -> DataFrame:
    """Merge runs from smaller blocks within blocks of ``block_length``, or across the whole series if it is None."""
    window = block_window("run_start")
    continues_run = col("opens_block") & col("price").eqNullSafe(
        lag("price").over(window)
    )
    edge_flags = {
        "is_first": lag("run_start").over(window).isNull(),
        "is_last": lead("run_start").over(window).isNull(),
    }
    blocks = runs.withColumn(
        "block", floor_time("run_start", block_length) if block_length else lit(0)
    )
    numbered = blocks.withColumns({"is_new": ~continues_run, **edge_flags}).withColumn(
        "run", count_if("is_new").over(window)
    )
    return numbered.groupBy("block", "ticker", "run", "price").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("quote_count").alias("quote_count"),
        some("is_first").alias("opens_block"),
        some("is_last").alias("closes_block"),
    )


def _price_runs_per_block(quotes: DataFrame) -> DataFrame:
    """Find runs of constant ``price`` in each block, excluding single-quote runs in the block's interior."""
    window = block_window("rate_time")
    price = col("price")
    # These flags are null on a block's first and last row, respectively.
    differs_from_prev = col("is_new")
    differs_from_next = col("changes")
    flagged = quotes.withColumns(
        {
            "position": row_number().over(window),
            "is_new": price != lag(price).over(window),
            "changes": price != lead(price).over(window),
        }
    )
    is_run_start = coalesce(differs_from_prev, lit(True))
    is_run_end = coalesce(differs_from_next, lit(True))
    boundaries = flagged.filter(
        (is_run_start | is_run_end)
        & ~(differs_from_prev & differs_from_next).eqNullSafe(True)
    )
    boundary = struct("rate_time", "position", "is_new")
    paired = boundaries.withColumn(
        "first", when(is_run_start, boundary).otherwise(lag(boundary).over(window))
    )
    return paired.filter(is_run_end).select(
        "ticker",
        "price",
        col("first.rate_time").alias("run_start"),
        col("rate_time").alias("run_end"),
        (col("position") - col("first.position") + 1).alias("quote_count"),
        col("first.is_new").isNull().alias("opens_block"),
        differs_from_next.isNull().alias("closes_block"),
    )


def rolling_median_bids(
    quotes: DataFrame, radius: int, condition: Column | None = None
) -> DataFrame:
    """Return the highest ``bid`` per ticker and timestamp, with a rolling ``median_bid`` over ``radius`` rows each way.

    The median is null where the window is incomplete. ``condition`` can filter on ``bids_around``, the window's bid array.
    """

    def collect_window_bids(window: WindowSpec) -> dict[str, Column]:
        return {
            "bids_around": array(
                *[
                    lead("bid", offset).over(window)
                    for offset in range(-radius, radius + 1)
                ]
            )
        }

    bids = col("bids_around")
    median = when(
        bids[0].isNotNull() & bids[2 * radius].isNotNull(), sort_array(bids)[radius]
    )
    plan = plan_blocks(quotes, ["ticker"])
    deduplicated = deduplicate_in_blocks(quotes, {"bid": F.max}, plan)
    windowed = with_cross_block_window(
        deduplicated, "rate_time", radius, collect_window_bids, condition, plan.stages
    )
    return windowed.withColumn("median_bid", median).drop("bids_around")


def find_price_spikes(
    quotes: DataFrame, radius: int = 5, lower: float = 0.998, upper: float = 1.002
) -> DataFrame:
    """Find bids outside ``lower`` to ``upper`` times their ticker's centred rolling median.

    A bid breaches a threshold against the median if and only if it does so against most bids in the window.
    Counting is much cheaper than sorting, so the median is computed only for the spikes.
    """
    bid = col("bid")

    def majority_matches(predicate: Callable[[Column], Column]) -> Column:
        return (
            sum(
                predicate(col("bids_around")[index]).cast("int")
                for index in range(2 * radius + 1)
            )
            > radius
        )

    is_spike = majority_matches(lambda other: bid > upper * other) | majority_matches(
        lambda other: bid < lower * other
    )
    spikes = rolling_median_bids(quotes, radius, is_spike)
    return spikes.withColumn(
        "direction", when(bid > col("median_bid"), "up").otherwise("down")
    )


def filter_to_missing_minutes(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no ``stored`` quote for the same ticker and ``quote_minute``."""
    return df.join(
        with_minute(stored).select(*TICKER_MINUTE_KEYS).distinct(),
        list(TICKER_MINUTE_KEYS),
        "anti",
    )


def find_missing_minutes(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Find ticker minutes that were delivered by the stream but are missing from ``stored`` and need reprocessing."""
    records = (
        with_minute(delivered)
        .select(*TICKER_MINUTE_KEYS, "sequence_number", "arrived_at")
        .distinct()
    )
    per_minute = records.groupBy(*TICKER_MINUTE_KEYS).agg(
        count("*").alias("record_count"), F.min("arrived_at").alias("first_arrival")
    )
    return filter_to_missing_minutes(per_minute, stored)
