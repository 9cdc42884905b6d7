"""Daily price aggregations per ticker, beyond the four OHLC metrics for each side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from quotelake.functions.prices import SIDES, mid_price
from quotelake.functions.times import date_of, start_of_day, units_between
from quotelake.operators.blocks import partition_by_block, block_window
from quotelake.operators.quotes import TICKER_DAY_KEYS, with_trade_date


def daily_extremes_with_times(quotes: DataFrame) -> DataFrame:
    """Return the daily high and low per ticker and side, with the time each was first quoted."""

    def aggregate_extremes(side: str) -> Column:
        highest = F.min(struct((-col(side)).alias("negated"), "rate_time"))
        lowest = F.min(struct(col(side).alias("price"), "rate_time"))
        return struct(
            lit(side).alias("side"),
            (-highest["negated"]).alias("max_price"),
            highest["rate_time"].alias("max_time"),
            lowest["price"].alias("min_price"),
            lowest["rate_time"].alias("min_time"),
        )

    daily = (
        with_trade_date(quotes)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(array(*map(aggregate_extremes, SIDES)).alias("sides"))
    )
    return daily.select(*TICKER_DAY_KEYS, inline("sides"))


def quotes_as_of_day_bounds(quotes: DataFrame) -> DataFrame:
    """Return the latest quote as of the start and end of each day with quotes, with no staleness limit."""
    quote = struct("rate_time", *SIDES)
    daily = (
        with_trade_date(quotes)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(
            F.max(
                when(col("rate_time") == start_of_day(col("trade_date")), quote)
            ).alias("at_midnight"),
            F.max(quote).alias("close"),
        )
    )
    previous_close = lag("close").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    fields = {"time": "rate_time", "bid": "bid", "ask": "ask"}
    return daily.withColumn("open", coalesce("at_midnight", previous_close)).select(
        *TICKER_DAY_KEYS,
        *[
            col(bound)[field].alias(f"{bound}_{name}")
            for bound in ("open", "close")
            for name, field in fields.items()
        ],
    )


def time_weighted_mids(quotes: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average mid price, holding each price until the next quote or midnight.

    When prices share a timestamp, the highest sorts last and the others get zero weight. Weighted prices
    are pre-aggregated per block; only the last price in each block depends on the next block.
    """
    time, mid = col("rate_time"), col("mid")
    blocks = (
        partition_by_block(quotes.withColumn("mid", mid_price()), {"mid": F.max})
        .withColumn(
            "held",
            units_between(time, lead(time).over(block_window("rate_time", "mid"))),
        )
        .groupBy("block", "ticker")
        .agg(
            coalesce(F.sum(mid * col("held")), lit(0.0)).alias("area"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.max(when(col("held").isNull(), mid)).alias("last_mid"),
            F.min(mid).alias("low"),
            F.max(mid).alias("high"),
        )
        .withColumn("trade_date", date_of("block"))
    )
    midnight = start_of_day(date_add("trade_date", 1))
    next_quote_time = lead("first_time").over(
        Window.partitionBy(*TICKER_DAY_KEYS).orderBy("block")
    )
    last_weighted_mid = col("last_mid") * units_between(
        col("last_time"), coalesce(next_quote_time, midnight)
    )
    total_duration = units_between(F.min("first_time"), midnight)
    weighted_mean = least(
        greatest(F.sum("area") / total_duration, F.min("low")), F.max("high")
    )
    by_day = blocks.withColumn("area", col("area") + last_weighted_mid).groupBy(
        *TICKER_DAY_KEYS
    )
    return by_day.agg(
        total_duration.alias("held_micros"), weighted_mean.alias("weighted_mid")
    )
