"""Queries that aggregate the stored quotes by ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from quotelake.functions.prices import metrics_as_doubles
from quotelake.functions.times import PACIFIC
from quotelake.jobs import daily
from quotelake.operators import bars, day_prices
from quotelake.operators.quotes import TICKER_DAY_KEYS
from quotelake.plans import inputs
from quotelake.sources.lake import Lake


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low and close (OHLC) bid and ask per ticker and UTC day."""
    return bars.daily_bars(inputs.stored_quotes(spark, data_dir))


def pacific_day_metrics(
    spark: SparkSession, data_dir: str, zone: str = PACIFIC
) -> DataFrame:
    """Compute the daily metrics per local calendar day, which may last 23 or 25 hours at DST transitions."""
    return bars.local_day_bars(inputs.stored_quotes(spark, data_dir), zone)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily high and low per ticker and side, with the times they were first quoted."""
    return day_prices.daily_extremes_with_times(inputs.stored_quotes(spark, data_dir))


def midnight_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and close prices from the latest quotes as of the start and end of each day."""
    return day_prices.quotes_as_of_day_bounds(inputs.stored_quotes(spark, data_dir))


def daily_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average mid price (TWAP), which is not biased by bursts or duplicates."""
    return day_prices.time_weighted_mids(inputs.stored_quotes(spark, data_dir))


def upsert_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics recomputed from the quotes into a copy of the daily table and return the full table."""
    lake = Lake.scratch(spark)
    table = lake.daily(spark, by_month=True)
    table.replace_partitions(inputs.history(spark, data_dir))
    outcomes = daily.upsert_from_quotes(
        inputs.stored_quotes(spark, data_dir), table, lake.quarantine
    )
    merged = table.read(spark).join(outcomes, list(TICKER_DAY_KEYS), "left")
    return merged.select(
        *TICKER_DAY_KEYS,
        *metrics_as_doubles(),
        coalesce("outcome", lit("kept")).alias("outcome"),
    )


def late_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute, write and return the daily rows that have quotes arriving after the day ended."""
    lake = Lake.scratch(spark)
    return daily.repair_late_days(
        inputs.stored_quotes(spark, data_dir), lake.daily(spark), lake.quarantine
    )
