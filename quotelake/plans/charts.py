"""Queries that serve the chart page."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import PACIFIC
from quotelake.operators import charts
from quotelake.plans import inputs


def route_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, resolve its parameters and route it to a chart."""
    return charts.route_requests(
        inputs.requests(spark, data_dir), inputs.instruments(spark, data_dir)
    )


def historical_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled daily series for the currencies, metrics and date range of each historical request."""
    return charts.historical_series(
        inputs.requests(spark, data_dir), inputs.history(spark, data_dir)
    )


def last_24h_chart(
    spark: SparkSession, data_dir: str, zone: str = PACIFIC
) -> DataFrame:
    """Return the per-minute bid and ask, with local time, for the currencies of each last-24-hours request."""
    return charts.last_24h_series(
        inputs.requests(spark, data_dir), inputs.csv_lines(spark, data_dir), zone
    )


def historical_range(
    spark: SparkSession,
    data_dir: str,
    ticker: str = "eur",
    metrics: Sequence[str] = ("open_bid", "max_ask", "close_bid"),
    start: str | None = "2015/06/01",
    end: str | None = "2015-10-30",
) -> DataFrame:
    """Return one currency's selected daily metrics between two date strings, as stored and ordered by date."""
    return charts.date_range(
        inputs.history(spark, data_dir), ticker, metrics, start, end
    )


def historical_overlay(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = ("eur", "jpy"),
    metrics: Sequence[str] = ("close_bid", "close_ask"),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Pivot daily metrics to one row per date and one column per currency and metric."""
    return charts.overlay_by_date(
        inputs.history(spark, data_dir), tickers, metrics, start, end
    )


def last_24h_overlay(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = ("EUR", "JPY"),
    moment: datetime = datetime(2015, 11, 2, 6, 30, 30),
    zone: str = PACIFIC,
) -> DataFrame:
    """Return per-minute prices for the 24 hours up to ``moment`` (UTC), without aligning times across currencies."""
    return charts.overlay_last_24h(
        inputs.stored_quotes(spark, data_dir), tickers, moment, zone
    )


def series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily table to one labelled series per ticker and metric, with numbered points."""
    return charts.labelled_series(inputs.history(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ticker's quotes to at most 800 points, preserving the shape of the chart."""
    return charts.downsample(inputs.stored_quotes(spark, data_dir))


def price_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote stored as of each request's time."""
    return charts.quotes_as_of_requests(
        inputs.requests(spark, data_dir), inputs.stored_quotes(spark, data_dir)
    )
