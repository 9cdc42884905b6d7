"""Backtest a channel breakout strategy on each ticker's per-minute quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    lag,
    last,
    lit,
    log,
    max_by,
    signum,
    struct,
    when,
)

from quotelake.functions.prices import SIDES
from quotelake.functions.times import DAY, date_of
from quotelake.operators.blocks import with_block, with_cross_block_window
from quotelake.operators.quotes import TICKER_MINUTE_KEYS, with_minute

# Long enough that the boundary rows a lookback needs are a small fraction of each block.
BLOCK_LENGTH = 32 * DAY
STRATEGY_KEYS = ("ticker", "lookback")


def backtest_breakouts(
    quotes: DataFrame, lookbacks: Sequence[int] = (15, 60, 240)
) -> DataFrame:
    """Return the trade count, end position and value of one invested unit per ticker, lookback and quoted date.

    The strategy goes long when a minute's bid exceeds all of the previous ``lookback`` bids, short when it is
    below all of them, and otherwise holds. ``net_value`` deducts half the spread per unit of position change.

    Each day is computed independently from its first signal onward. Returns before that signal depend only on
    the position carried over from the previous day, so the full-history window needs just one row per day.
    """
    daily_results = _daily_partial_results(_breakout_signals(quotes, lookbacks))
    date_window = Window.partitionBy(*STRATEGY_KEYS).orderBy("trade_date")
    positions = daily_results.withColumn(
        "end_position", coalesce(last("last_signal", True).over(date_window), lit(0))
    )
    positions = positions.withColumn(
        "inherited", lag("end_position", default=0).over(date_window)
    )
    first_change = coalesce(F.abs(col("first_signal") - col("inherited")), lit(0))
    gains = col("gains") + col("inherited") * col("early_moves")
    costs = col("costs") + first_change * col("first_half_spread")
    return positions.select(
        *STRATEGY_KEYS,
        "trade_date",
        (col("trades") + signum(first_change)).cast("int").alias("trades"),
        "end_position",
        exp(F.sum(gains).over(date_window)).alias("gross_value"),
        exp(F.sum(gains - costs).over(date_window)).alias("net_value"),
    )


def _breakout_signals(quotes: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Return the bid's log return (``move``), ``half_spread`` and nullable ``signal`` per minute and lookback."""
    bid = col("bid")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        def build_signal(lookback: int) -> Column:
            lookback_window = window.rowsBetween(-lookback, -1)
            breakout = when(bid > F.max(bid).over(lookback_window), 1).when(
                bid < F.min(bid).over(lookback_window), -1
            )
            has_full_lookback = lag(bid, lookback).over(window).isNotNull()
            return struct(
                lit(lookback).alias("lookback"),
                when(has_full_lookback, breakout).alias("signal"),
            )

        return {
            "move": log(bid / lag(bid).over(window)),
            "signals": array(*map(build_signal, set(lookbacks))),
        }

    latest_quote = F.max(struct("rate_time", *SIDES)).alias("quote")
    latest_per_minute = (
        with_minute(quotes).groupBy("quote_minute", "ticker").agg(latest_quote)
    )
    half_spread = F.abs(log(col("quote.ask") / col("quote.bid"))) / 2
    minutes = latest_per_minute.select(
        *TICKER_MINUTE_KEYS, "quote.bid", half_spread.alias("half_spread")
    )
    signals = with_cross_block_window(
        with_block(minutes, BLOCK_LENGTH, "quote_minute"),
        "quote_minute",
        max(lookbacks),
        build_columns,
    )
    return signals.select(*TICKER_MINUTE_KEYS, "half_spread", "move", inline("signals"))


def _daily_partial_results(signals: DataFrame) -> DataFrame:
    """Aggregate each day's gains and costs after its first signal, plus the inputs for the carried-over position."""
    intraday_window = Window.partitionBy(*STRATEGY_KEYS, "trade_date").orderBy(
        "quote_minute"
    )
    position = last("signal", ignorenulls=True).over(
        intraday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    minutes = signals.withColumn("trade_date", date_of("quote_minute")).withColumn(
        "before", position
    )
    signal = col("signal")
    prev_position = col("before")
    is_first_signal = prev_position.isNull() & signal.isNotNull()
    sum_exprs = {
        "gains": prev_position * col("move"),
        "costs": F.abs(signal - prev_position) * col("half_spread"),
        "early_moves": when(prev_position.isNull(), col("move")),
        "first_half_spread": when(is_first_signal, col("half_spread")),
    }
    return minutes.groupBy(*STRATEGY_KEYS, "trade_date").agg(
        *[
            coalesce(F.sum(expr), lit(0.0)).alias(name)
            for name, expr in sum_exprs.items()
        ],
        count_if(signal != prev_position).alias("trades"),
        F.max(when(is_first_signal, signal)).alias("first_signal"),
        max_by(signal, when(signal.isNotNull(), col("quote_minute"))).alias(
            "last_signal"
        ),
    )
