"""Data quality queries for the quote feed and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import distributions, feed_quality, history_quality
from quotelake.plans import inputs
from quotelake.sources.readers import read_table


def minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, duplicates and conflicts in the stored quotes per ticker and day."""
    return feed_quality.daily_coverage(read_table(spark, data_dir, "usd_quotes"))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each ticker's quotes, with the bid before and after."""
    return feed_quality.find_quote_gaps(inputs.stored_quotes(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of quotes where a ticker's price was unchanged for at least ten minutes."""
    return feed_quality.find_stale_price_runs(inputs.stored_quotes(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bids more than 0.2% from the centered rolling median, which would distort daily highs and lows."""
    return feed_quality.find_price_spikes(inputs.stored_quotes(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stored quotes per ticker, per day and overall."""
    return distributions.distinct_quote_estimates(inputs.stored_quotes(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay percentiles, which indicate how long jobs should wait for late quotes."""
    return distributions.hourly_delay_percentiles(
        read_table(spark, data_dir, "usd_quotes")
    )


def audit_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the daily table for data quality issues caused by reruns and bad loads."""
    return history_quality.audit_history(inputs.history(spark, data_dir))


def repair_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table with invalid or duplicate rows replaced by one consistent row per ticker and date."""
    return history_quality.repair_history(inputs.history(spark, data_dir))


def missing_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing weekdays in each ticker's history, for backfill planning."""
    return history_quality.missing_weekdays(inputs.history(spark, data_dir))


def reconcile_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily metrics with those recomputed from quotes, including rows missing on either side."""
    return history_quality.reconcile_with_quotes(
        inputs.history(spark, data_dir), inputs.stored_quotes(spark, data_dir)
    )
