"""Basic quote transformations: filtering, deduplication and aggregation.

A quote has ``ticker``, ``rate_time``, ``bid`` and ``ask``. The reductions are plain aggregates, so
duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lower, struct, upper

from quotelake.functions.prices import SIDES, is_valid_price, is_usable_quote, mid_price
from quotelake.functions.times import MINUTE, date_of, floor_time
from quotelake.operators.joins import broadcast_if_small

QUOTE_COLUMNS = ("ticker", "rate_time", "bid", "ask")
TICKER_DAY_KEYS = ("ticker", "trade_date")
TICKER_MINUTE_KEYS = ("ticker", "quote_minute")

# Maps each column name to its aggregate function.
ColumnAggregators = Mapping[str, Callable[[str], Column]]


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a timestamp and a positive, finite bid and ask."""
    return quotes.filter(is_usable_quote())


def with_trade_date(quotes: DataFrame) -> DataFrame:
    """Add ``trade_date``, the UTC date of the quote."""
    return quotes.withColumn("trade_date", date_of("rate_time"))


def with_minute(quotes: DataFrame) -> DataFrame:
    """Add ``quote_minute``, the quote's timestamp truncated to the minute."""
    return quotes.withColumn("quote_minute", floor_time("rate_time", MINUTE))


def lower_tickers(df: DataFrame) -> DataFrame:
    return df.withColumn("ticker", lower("ticker"))


def upper_tickers(df: DataFrame) -> DataFrame:
    return df.withColumn("ticker", upper("ticker"))


def filter_listed_tickers(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``instruments``, the list offered on the chart page."""
    return df.join(broadcast_if_small(instruments.select("ticker")), "ticker", "semi")


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping those that share a timestamp but differ in price."""
    return quotes.select(*QUOTE_COLUMNS).distinct()


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregators: ColumnAggregators
) -> DataFrame:
    """Group by ``keys`` and apply ``aggregators``. Column names are preserved, so results can be re-aggregated."""
    return df.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregators.items()]
    )


def minute_means(quotes: DataFrame) -> DataFrame:
    """Compute the mean ``bid`` and ``ask`` and the ``row_count`` per ticker and minute, including duplicates."""
    means = [avg(side).alias(side) for side in SIDES]
    return (
        with_minute(quotes)
        .groupBy(*TICKER_MINUTE_KEYS)
        .agg(*means, count("*").alias("row_count"))
    )


def minute_mids(quotes: DataFrame) -> DataFrame:
    """Compute the mean ``mid`` price per ticker and minute, including duplicates."""
    return (
        with_minute(quotes)
        .groupBy(*TICKER_MINUTE_KEYS)
        .agg(avg(mid_price()).alias("mid"))
    )


def minute_prices(quotes: DataFrame) -> DataFrame:
    """Compute the latest ``bid`` (the highest on ties), ``max_bid`` and ``min_bid`` per ticker and minute.

    Tie-breaking forces a sort-based aggregation, which is fastest with the most selective key first.
    """
    return (
        with_minute(quotes)
        .groupBy("quote_minute", "ticker")
        .agg(
            F.max(struct("rate_time", "bid"))["bid"].alias("bid"),
            F.max("bid").alias("max_bid"),
            F.min("bid").alias("min_bid"),
        )
    )


def prices_by_side(quotes: DataFrame) -> DataFrame:
    """Unpivot timestamped quotes to one row per ``side`` with a valid ``price``, even if the other side is invalid."""
    timestamped = quotes.filter(col("rate_time").isNotNull())
    return timestamped.unpivot(
        ["ticker", "rate_time"], list(SIDES), "side", "price"
    ).filter(is_valid_price(col("price")))
