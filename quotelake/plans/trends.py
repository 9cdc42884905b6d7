"""Time series queries on the daily history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import closes, precedents
from quotelake.plans import inputs


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics into weekly, monthly and yearly bars for long-range charts."""
    return closes.calendar_bars(inputs.history(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and rebase closes to 100 so currencies can be compared on one chart."""
    return closes.with_returns(closes.daily_closes(inputs.history(spark, data_dir)))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands per ticker: the mean of the last 20 closes plus or minus two standard deviations."""
    return closes.bollinger_bands(inputs.history(spark, data_dir))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each ticker's closes as trend lines."""
    return closes.exponential_moving_averages(inputs.history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return closes.max_drawdowns(inputs.history(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers that moved most against USD on each date."""
    return closes.largest_movers(inputs.history(spark, data_dir))


def dollar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily USD index against an equal-weighted basket of the listed currencies."""
    return closes.basket_index(
        inputs.history(spark, data_dir), inputs.instruments(spark, data_dir)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between each ticker and each listed currency."""
    return closes.correlations_with_listed(
        inputs.history(spark, data_dir), inputs.instruments(spark, data_dir)
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's one-day 95% value at risk and expected shortfall, with the subsequent realized loss."""
    return precedents.value_at_risk(inputs.history(spark, data_dir))


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five windows, across all tickers, most similar to each listed currency's last ten returns.

    Each match includes the price movement that followed it.
    """
    return precedents.find_similar_patterns(
        inputs.history(spark, data_dir), inputs.instruments(spark, data_dir)
    )
