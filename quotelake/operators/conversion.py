"""Cross rates between currencies, derived from their dollar prices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelake.functions.prices import SIDES
from quotelake.functions.times import MINUTE
from quotelake.operators.as_of import join_basis_quote_as_of
from quotelake.operators.quotes import minute_mids, filter_listed_tickers


def listed_cross_rates(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return counter units per base unit for each pair of listed currencies quoted in the same minute.

    Only listed currencies are paired, so the rows per minute are bounded by the instrument list, not by the feed.
    """
    mids = minute_mids(filter_listed_tickers(quotes, instruments))
    base, counter = (
        mids.toDF(f"{role}_ticker", "quote_minute", f"{role}_mid")
        for role in ("base", "counter")
    )
    pairs = base.join(counter, "quote_minute").filter(
        col("base_ticker") < col("counter_ticker")
    )
    rate = col("base_mid") / col("counter_mid")
    return pairs.select(
        "quote_minute", "base_ticker", "counter_ticker", rate.alias("cross_rate")
    )


def convert_to_currency(
    quotes: DataFrame, currency: str, tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """Convert the other tickers' quotes to ``currency``, using its mid price as of each quote's timestamp.

    ``basis_time`` is when that mid price was quoted. ``basis_time``, bid and ask are null where the currency has
    no quote within ``tolerance``.
    """
    basis_mid = (col("basis.bid") + col("basis.ask")) / 2
    prices = [(col(side) / basis_mid).alias(side) for side in SIDES]
    joined = join_basis_quote_as_of(quotes, currency, tolerance)
    return joined.select(
        "ticker", "rate_time", col("basis.rate_time").alias("basis_time"), *prices
    )
