"""Reference pandas implementations of the preprocessing steps for the estimators and models."""

from __future__ import annotations

import numpy as np
import pandas as pd


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def read_valid_quotes(data_dir: str) -> pd.DataFrame:
    quotes = read(data_dir, "usd_quotes").dropna()
    prices = quotes[["bid", "ask"]]
    valid_df = quotes[((prices > 0) & np.isfinite(prices)).all(axis=1)]
    return valid_df.assign(trade_date=valid_df.rate_time.dt.date)


def compute_minute_prices(data_dir: str) -> pd.DataFrame:
    """Return the latest ``bid`` per ticker and minute, with the adjacent minutes' bids as ``before`` and ``after``."""
    quotes = read_valid_quotes(data_dir).sort_values(["rate_time", "bid"])
    bids = quotes.groupby(
        ["ticker", quotes.rate_time.dt.floor("min").rename("quote_minute")]
    ).bid.last()
    bid_lookup = bids.to_dict()
    minute = pd.Timedelta(minutes=1)
    return bids.reset_index().assign(
        before=[
            bid_lookup.get((ticker, time - minute), np.nan)
            for ticker, time in bid_lookup
        ],
        after=[
            bid_lookup.get((ticker, time + minute), np.nan)
            for ticker, time in bid_lookup
        ],
    )


def daily_returns(data_dir: str) -> pd.Series:
    """Compute log returns by ticker and date."""
    history = read(data_dir, "daily_history").astype({"close_bid": float})
    closes = (
        history[history.close_bid > 0].groupby(["ticker", "trade_date"]).close_bid.max()
    )
    return np.log(closes / closes.groupby("ticker").shift()).dropna()


def compute_daily_ranges(data_dir: str) -> pd.Series:
    """Compute ln(max_bid / min_bid) by ticker and date."""
    history = read(data_dir, "daily_history").astype(
        {"max_bid": float, "min_bid": float}
    )
    valid_df = history[(history.max_bid > history.min_bid) & (history.min_bid > 0)]
    return (
        np.log(valid_df.max_bid / valid_df.min_bid)
        .groupby([valid_df.ticker, valid_df.trade_date])
        .max()
    )
