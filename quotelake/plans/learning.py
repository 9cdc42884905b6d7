"""Queries that fit a model to the data and apply it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import (
    anomalies,
    co_movement,
    day_profiles,
    direction,
    factors,
    garch,
    range_forecast,
    regimes,
)
from quotelake.plans import inputs


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of the daily return correlation graph."""
    return co_movement.co_moving_groups(inputs.history(spark, data_dir))


def principal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of daily returns across all tickers."""
    return factors.principal_factors(inputs.history(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each ticker's daily returns and forecast next-day volatility."""
    return garch.fit_garch(inputs.history(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker-day as calm or turbulent using a regime model fitted on all daily returns."""
    return regimes.predict_regimes(inputs.history(spark, data_dir))


def daily_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2015, 10, 22)
) -> DataFrame:
    """Forecast each ticker's daily range from ``cutoff`` onward, training on earlier dates."""
    return range_forecast.forecast_ranges(inputs.history(spark, data_dir), cutoff)


def next_minute_direction(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2015, 11, 2)
) -> DataFrame:
    """Predict the probability of a next-minute price rise from ``cutoff`` onward, training on earlier minutes."""
    return direction.score_directions(inputs.stored_quotes(spark, data_dir), cutoff)


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ticker-days into four clusters by their hourly price movement profile."""
    return day_profiles.cluster_profiles(
        day_profiles.day_profiles(inputs.stored_quotes(spark, data_dir))
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each distinct quote from its price change, spread and delay."""
    return anomalies.anomaly_scores(inputs.stored_quotes(spark, data_dir))
