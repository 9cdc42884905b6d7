"""Historical value at risk and similarity search over each ticker's daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    col,
    collect_list,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
)

from quotelake.operators.closes import ticker_date_window, daily_closes, log_returns
from quotelake.operators.quotes import (
    TICKER_DAY_KEYS,
    filter_listed_tickers,
    upper_tickers,
)

# Tolerance that keeps floating-point rounding error from counting as a VaR breach.
BREACH_MARGIN = 1e-12
# Every executor holds the query patterns of all listed tickers. The chart page lists about a dozen.
MAX_PATTERNS = 10_000


def value_at_risk(
    history: DataFrame,
    lookback: int = 250,
    min_periods: int = 20,
    tail_divisor: int = 20,
) -> DataFrame:
    """Compute each day's ``loss`` with the VaR and expected shortfall of the preceding ``lookback`` losses.

    The tail is the worst ``1 / tail_divisor`` of those losses. VaR is its minimum and expected shortfall
    is its mean. Days with fewer than ``min_periods`` prior losses are dropped.
    """
    close = col("close_bid")
    loss = col("loss")
    tail = col("tail")
    losses = daily_closes(history).withColumn(
        "loss", 1 - close / lag(close).over(ticker_date_window())
    )
    windowed = losses.withColumn(
        "earlier",
        collect_list(loss).over(ticker_date_window().rowsBetween(-lookback, -1)),
    )
    tail_losses = F.slice(
        sort_array("earlier", asc=False),
        1,
        ceil(size("earlier") / tail_divisor).cast("int"),
    )
    daily_tails = windowed.select(
        *TICKER_DAY_KEYS,
        loss,
        size("earlier").alias("window_days"),
        tail_losses.alias("tail"),
    )
    risk_metrics = {
        "value_at_risk": array_min(tail),
        "expected_shortfall": aggregate(tail, lit(0.0), lambda acc, x: acc + x)
        / size(tail),
        "breached": loss - array_min(tail) > BREACH_MARGIN,
    }
    return (
        daily_tails.filter(col("window_days") >= min_periods)
        .withColumns(risk_metrics)
        .drop("tail")
    )


def find_similar_patterns(
    history: DataFrame, instruments: DataFrame, window_size: int = 10, top_k: int = 5
) -> DataFrame:
    """Find the ``top_k`` nearest neighbours of each listed ticker's latest return window, with their next returns.

    Candidates are all tickers' windows that ended before the query pattern began, ranked by Euclidean
    distance. The patterns are sent to every executor, and each task shuffles only its local top matches.
    """
    if instruments.count() > MAX_PATTERNS:
        raise ValueError(f"Search for at most {MAX_PATTERNS} tickers at a time.")
    listed_windows = _return_windows(
        filter_listed_tickers(upper_tickers(history), instruments), window_size
    )
    latest_windows = listed_windows.filter(col("next_return").isNull()).select(
        "ticker", "first_date", "moves"
    )
    patterns = (
        latest_windows.toDF("listed_ticker", "begins", "wanted")
        .agg(collect_list(struct("*")))
        .scalar()
    )
    squared_diffs = [
        F.pow(col("moves")[day] - col("wanted")[day], 2) for day in range(window_size)
    ]
    all_windows = _return_windows(upper_tickers(history), window_size).withColumn(
        "patterns", patterns
    )
    window_pairs = all_windows.select("*", inline("patterns"))
    candidates = window_pairs.filter(col("trade_date") < col("begins")).select(
        "listed_ticker",
        col("ticker").alias("match_ticker"),
        col("trade_date").alias("match_end"),
        sqrt(sum(squared_diffs)).alias("distance"),
        "next_return",
    )
    rank = row_number().over(
        Window.partitionBy("listed_ticker").orderBy(
            "distance", "match_end", "match_ticker"
        )
    )
    ranked = candidates.select(
        "listed_ticker", rank.alias("place"), *candidates.columns[1:]
    )
    return ranked.filter(col("place") <= top_k)


def _return_windows(history: DataFrame, window_size: int) -> DataFrame:
    """Build sliding windows of log returns (``moves``), keyed by end date, with ``first_date`` and ``next_return``."""
    returns = array(
        *[
            lag("log_return", offset).over(ticker_date_window())
            for offset in reversed(range(window_size))
        ]
    )
    first_date = lag("trade_date", window_size - 1).over(ticker_date_window())
    next_return = lead("log_return").over(ticker_date_window())
    windows = log_returns(history).withColumns(
        {"moves": returns, "first_date": first_date, "next_return": next_return}
    )
    return windows.filter(col("first_date").isNotNull())
