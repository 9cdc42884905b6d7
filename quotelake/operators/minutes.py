"""Minute-level time series calculations per ticker.

Quotes are first aggregated to at most 1440 rows per ticker and day, regardless of quote volume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from quotelake.functions.prices import SIDES
from quotelake.functions.times import DAY, MINUTE, date_of, units_between
from quotelake.operators.blocks import (
    WindowColumns,
    with_block,
    with_cross_block_window,
)
from quotelake.operators.quotes import (
    TICKER_DAY_KEYS,
    TICKER_MINUTE_KEYS,
    minute_means,
    minute_prices,
)
from quotelake.session import shuffle_partitions

REVERSAL_SCHEMA = (
    "ticker string, confirm_minute timestamp_ntz, turn_kind string, "
    "extreme_minute timestamp_ntz, extreme_bid double, confirm_bid double"
)


def forward_fill_minutes(quotes: DataFrame, max_age: int = 10) -> DataFrame:
    """Forward-fill each minute's mean prices for up to ``max_age`` minutes of the gap before the ticker's next quote."""
    minute = col("quote_minute")
    blocks = with_block(minute_means(quotes).drop("row_count"), DAY, "quote_minute")
    quoted = with_cross_block_window(
        blocks,
        "quote_minute",
        1,
        lambda window: {"next_minute": lead(minute).over(window)},
    )
    gap_minutes = coalesce(
        units_between(minute, col("next_minute"), MINUTE) - 1, lit(0)
    )
    ages = sequence(lit(0), least(gap_minutes, lit(max_age)).cast("int"))
    filled = quoted.withColumn("age_minutes", explode(ages))
    filled_minute = (minute + lit(MINUTE) * col("age_minutes")).alias("quote_minute")
    return filled.select("ticker", filled_minute, *SIDES, "age_minutes")


def rolling_day_range(quotes: DataFrame) -> DataFrame:
    """Compute the high, low and price change over the trailing 1440 minutes for each quoted minute.

    A sliding frame would scan 1440 rows per minute. The window always consists of the end of the previous
    day and the start of the current one, so each row is replicated into the next day's partition and the
    two parts are covered by one backward and one forward running aggregate.
    """
    minutes = (
        minute_prices(quotes)
        .withColumn("days_old", explode(array(lit(0), lit(1))))
        .withColumn("clock", col("quote_minute") + lit(DAY) * col("days_old"))
        .withColumn("trade_date", date_of("clock"))
    )
    day_window = Window.partitionBy(*TICKER_DAY_KEYS)
    forward_window = day_window.orderBy("clock").rowsBetween(
        Window.unboundedPreceding, 0
    )
    backward_window = day_window.orderBy(desc("clock"), "days_old").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_each_day(
        aggregate: Callable[[Column], Column], value_col: str
    ) -> list[Column]:
        return [
            aggregate(when(col("days_old") == days_old, col(value_col))).over(window)
            for days_old, window in ((1, backward_window), (0, forward_window))
        ]

    yesterday_count, today_count = aggregate_each_day(count, "bid")
    earliest_bid = coalesce(
        aggregate_each_day(lambda bid: last(bid, ignorenulls=True), "bid")[0],
        aggregate_each_day(lambda bid: first(bid, ignorenulls=True), "bid")[1],
    )
    rolling_stats = minutes.select(
        *TICKER_MINUTE_KEYS,
        "bid",
        greatest(*aggregate_each_day(F.max, "max_bid")).alias("max_bid"),
        least(*aggregate_each_day(F.min, "min_bid")).alias("min_bid"),
        (yesterday_count + today_count).cast("int").alias("minutes_quoted"),
        (col("bid") / earliest_bid).alias("change_ratio"),
        "days_old",
    )
    return rolling_stats.where(col("days_old") == 0).drop("days_old")


def bid_at_minute_offset(offset: int, window: WindowSpec) -> Column:
    """Return the bid ``offset`` minutes from the current row, or null if any minute up to that offset is missing."""
    is_contiguous = lead("quote_minute", offset).over(window) == col(
        "quote_minute"
    ) + lit(offset * MINUTE)
    return when(is_contiguous, lead("bid", offset).over(window))


def with_minute_window(
    minutes: DataFrame, radius: int, build_columns: WindowColumns
) -> DataFrame:
    """Add ``trade_date`` and ``build_columns(window)``, which may look up to ``radius`` minutes back or ahead.

    The window is partitioned by ticker and day, so rows near midnight are replicated into the adjacent day.
    """
    minute = col("quote_minute")
    overlap = lit(radius * MINUTE)
    dates = array_distinct(
        array((minute - overlap).cast("date"), (minute + overlap).cast("date"))
    )
    window = Window.partitionBy(*TICKER_DAY_KEYS).orderBy(minute)
    windowed = minutes.withColumn("trade_date", explode(dates)).withColumns(
        dict(build_columns(window))
    )
    return windowed.where(col("trade_date") == date_of("quote_minute"))


def minute_returns(quotes: DataFrame) -> DataFrame:
    """Return the ``log_return`` and ``trade_date`` of each minute that directly follows a quoted minute."""

    def compute_log_return(window: WindowSpec) -> dict[str, Column]:
        return {"log_return": log(col("bid") / bid_at_minute_offset(-1, window))}

    returns = with_minute_window(minute_prices(quotes), 1, compute_log_return)
    return returns.select(*TICKER_DAY_KEYS, "quote_minute", "log_return").where(
        col("log_return").isNotNull()
    )


def daily_volatility(quotes: DataFrame) -> DataFrame:
    """Compute realised volatility and the largest absolute return from minute returns, per ticker and day."""
    log_return = col("log_return")
    by_day = minute_returns(quotes).groupBy(*TICKER_DAY_KEYS)
    return by_day.agg(
        count("*").cast("int").alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def find_reversals(
    quotes: DataFrame, fall_ratio: float = 0.995, rise_ratio: float = 1.005
) -> DataFrame:
    """Find the peaks and troughs in each ticker's minute prices, and the minute each was confirmed.

    A peak is confirmed when the price falls to ``fall_ratio`` times it, a trough when it rises to ``rise_ratio``
    times it. Each reversal depends on the previous one, but only within a segment (``split_independent_segments``).
    A task processes each segment in batches, carrying over only the current extreme and direction as state.
    """

    def detect_reversals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            pdf = pd.concat([state, batch], ignore_index=True)
            tickers, minutes, bids = (
                pdf[name].to_numpy() for name in (*TICKER_MINUTE_KEYS, "bid")
            )
            segment_ids = pdf["stretch"].to_numpy()
            directions = pdf["rising"].to_numpy()
            is_new_segment = (tickers[1:] != tickers[:-1]) | (
                segment_ids[1:] != segment_ids[:-1]
            )
            boundaries = np.flatnonzero(np.r_[True, is_new_segment, True])
            reversals = []
            for start, stop in pairwise(boundaries.tolist()):
                rising = bool(directions[start])
                extreme_idx, confirm_idx = _find_leg_end(
                    bids[:stop], start, fall_ratio if rising else rise_ratio, rising
                )
                while confirm_idx < stop:
                    reversals.append((extreme_idx, confirm_idx, rising))
                    rising = not rising
                    extreme_idx, confirm_idx = _find_leg_end(
                        bids[:stop],
                        confirm_idx,
                        fall_ratio if rising else rise_ratio,
                        rising,
                    )
            state = pdf.iloc[[extreme_idx]].assign(rising=rising)
            if reversals:
                extremes, confirmations, is_peak = np.array(reversals).T
                kinds = np.where(is_peak, "peak", "trough")
                columns = (
                    tickers[confirmations],
                    minutes[confirmations],
                    kinds,
                    minutes[extremes],
                    bids[extremes],
                    bids[confirmations],
                )
                yield pd.DataFrame(dict(enumerate(columns)))

    segments = split_independent_segments(minute_prices(quotes), fall_ratio, rise_ratio)
    partitioned = segments.repartition(
        shuffle_partitions(quotes.sparkSession), "ticker", "stretch"
    )
    return partitioned.sortWithinPartitions(
        "ticker", "stretch", "quote_minute"
    ).mapInPandas(detect_reversals, REVERSAL_SCHEMA)


def split_independent_segments(
    minutes: DataFrame, fall_ratio: float, rise_ratio: float
) -> DataFrame:
    """Split the minutes that can affect a reversal into independent segments, numbered in the ``stretch`` column.

    A new daily high far enough above the day's earlier prices confirms any pending trough and exceeds any
    pending peak. After such a breakout the trend is rising with that high as its extreme, regardless of prior
    state, and lows are symmetric. Each day is split at its first breakout minute, which both ends one segment
    and starts the next; ``rising`` gives the direction at a segment's first minute.

    A day whose range is too narrow to contain a reversal is not split, and only its new highs and lows are kept.
    """
    minute = col("quote_minute")
    bid = col("bid")
    split_minute = col("cut")
    earlier_minutes = (
        Window.partitionBy(*TICKER_DAY_KEYS)
        .orderBy(minute)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_days = (
        Window.partitionBy("ticker")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high, low = col("high"), col("low")
    is_first = high.isNull()
    # A pending peak or trough is at least as extreme as the day's first price, or one that could confirm the last reversal.
    highest_trough = F.max(when(is_first | (bid <= high * fall_ratio), bid)).over(
        earlier_minutes
    )
    lowest_peak = F.min(when(is_first | (bid >= low * rise_ratio), bid)).over(
        earlier_minutes
    )
    is_up_breakout = (
        (bid > high)
        & (bid * fall_ratio >= low)
        & (bid >= col("highest_trough") * rise_ratio)
    )
    is_down_breakout = (
        (bid < low)
        & (bid * rise_ratio <= high)
        & (bid <= col("lowest_peak") * fall_ratio)
    )
    is_range_bound = (
        bid.between(low, high) & (low > high * fall_ratio) & (high < low * rise_ratio)
    )
    candidates = (
        minutes.withColumn("trade_date", date_of("quote_minute"))
        .withColumns(
            {
                "high": F.max(bid).over(earlier_minutes),
                "low": F.min(bid).over(earlier_minutes),
            }
        )
        .withColumns({"highest_trough": highest_trough, "lowest_peak": lowest_peak})
        .where(is_first | ~is_range_bound)
    )
    splits = candidates.groupBy(*TICKER_DAY_KEYS).agg(
        F.min(when(is_up_breakout | is_down_breakout, minute)).alias("cut")
    )
    numbered = candidates.join(
        splits.withColumn("earlier_cuts", count(split_minute).over(earlier_days)),
        list(TICKER_DAY_KEYS),
    )
    id_bounds = [
        col("earlier_cuts") + when(is_past, 1).otherwise(0)
        for is_past in (minute > split_minute, minute >= split_minute)
    ]
    segment_id = explode(sequence(*id_bounds))
    rising = is_first | ~is_down_breakout
    return numbered.select(
        *TICKER_MINUTE_KEYS, bid, segment_id.alias("stretch"), rising.alias("rising")
    )


def _find_leg_end(
    bids: np.ndarray, start: int, reversal_ratio: float, rising: bool
) -> tuple[int, int]:
    """Return the extreme and confirmation indices of the leg from ``start``; the latter is ``len(bids)`` if unconfirmed.

    The search window grows geometrically, so the cost is proportional to the length of the leg.
    """
    sign, window_size = 1 if rising else -1, 256
    while True:
        signed_bids = sign * bids[start : start + window_size]
        is_confirmed = np.append(
            signed_bids[1:] <= np.maximum.accumulate(signed_bids[:-1]) * reversal_ratio,
            True,
        )
        end = 1 + int(is_confirmed.argmax())
        if end < window_size:
            return start + int(signed_bids[:end].argmax()), start + end
        window_size *= 4
