"""Serve last-24-hours requests from the lake, reading only the requested date partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from quotelake.functions.times import PACIFIC
from quotelake.operators import charts
from quotelake.sources.csv_store import CsvStore
from quotelake.sources.table import Table

# Above this many tickers, listing all ticker directories for a date is faster than looking up each one.
MAX_NAMED_TICKERS = 200


def last_days_from_files(
    requests: DataFrame, store: CsvStore, time_zone: str = PACIFIC
) -> DataFrame:
    """Return the labelled series for each request from the current contents of the CSV store."""
    ticker_days = charts.requested_ticker_days(requests)
    tickers = [
        ticker
        for (ticker,) in ticker_days.select("ticker")
        .distinct()
        .take(MAX_NAMED_TICKERS + 1)
    ]
    ticker_filter = tickers if len(tickers) <= MAX_NAMED_TICKERS else None
    return charts.last_24h_series(
        requests,
        store.read_lines(
            requests.sparkSession, _collect_trade_dates(ticker_days), ticker_filter
        ),
        time_zone,
    )


def last_days_as_known(
    requests: DataFrame, quotes: Table, time_zone: str = PACIFIC
) -> DataFrame:
    """Return point-in-time minute prices for each request, using only ``quotes`` delivered by the request time."""
    dates = [
        day.isoformat()
        for day in _collect_trade_dates(charts.requested_ticker_days(requests))
    ]
    return charts.last_24h_series_as_of(
        requests, quotes.read(requests.sparkSession, dates), time_zone
    )


def _collect_trade_dates(ticker_days: DataFrame) -> list[date]:
    return ticker_days.agg(collect_set("trade_date")).first()[0]
