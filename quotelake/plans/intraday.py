"""Intraday queries at quote and minute granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import backtest, bars, conversion, distributions, minutes
from quotelake.operators.quotes import prices_by_side
from quotelake.plans import inputs
from quotelake.sources.readers import read_table


def quotes_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot quotes to long format with one price per row, keyed by ticker and side."""
    return prices_by_side(read_table(spark, data_dir, "usd_quotes"))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into 5-, 15- and 60-minute OHLC bars."""
    return bars.intraday_bars(inputs.stored_quotes(spark, data_dir))


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker to one-minute intervals, forward-filling rates for up to ten minutes."""
    return minutes.forward_fill_minutes(inputs.stored_quotes(spark, data_dir))


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour high, low and change per ticker and quoted minute."""
    return minutes.rolling_day_range(inputs.stored_quotes(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily realized volatility from one-minute log returns."""
    return minutes.daily_volatility(inputs.stored_quotes(spark, data_dir))


def trend_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs where a ticker's minute price reversed by 0.5%."""
    return minutes.find_reversals(inputs.stored_quotes(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-minute cross rates for each pair of listed currencies from their USD prices."""
    return conversion.listed_cross_rates(
        inputs.stored_quotes(spark, data_dir), inputs.instruments(spark, data_dir)
    )


def quotes_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote to EUR using the EUR/USD rate as of the quote's timestamp."""
    converted = conversion.convert_to_currency(
        inputs.stored_quotes(spark, data_dir), "EUR"
    )
    return converted.withColumnsRenamed(
        {"basis_time": "euro_time", "bid": "bid_eur", "ask": "ask_eur"}
    )


def spread_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and maximum spread per ticker and hour of day."""
    return distributions.hourly_spreads(inputs.stored_quotes(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spread percentiles per ticker and day."""
    return distributions.daily_spread_percentiles(inputs.stored_quotes(spark, data_dir))


def trading_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy per ticker, reporting daily performance gross and net of spread costs."""
    return backtest.backtest_breakouts(inputs.stored_quotes(spark, data_dir))
