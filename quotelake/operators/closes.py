"""Time series analytics on each ticker's daily closes.

The daily table is first deduplicated to one row per ticker and date. A window partitioned by ticker therefore
holds at most a few hundred rows per year of history, however many duplicates were stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    first,
    inline,
    lag,
    least,
    lit,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from quotelake.functions.prices import METRICS, metrics_as_doubles
from quotelake.operators.bars import roll_up
from quotelake.operators.quotes import (
    TICKER_DAY_KEYS,
    filter_listed_tickers,
    upper_tickers,
)

INDEX_BASE = 100


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_closes(history: DataFrame) -> DataFrame:
    """Return the highest positive ``close_bid`` per ticker and date, dropping dates without one."""
    close = col("close_bid")
    return (
        history.where(close > 0)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(F.max(close).cast("double").alias("close_bid"))
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add the date of the previous close, the log return since then, and the close rebased to 100."""
    close = col("close_bid")
    window = ticker_date_window()
    return closes.withColumns(
        {
            "previous_date": lag("trade_date").over(window),
            "log_return": log(close / lag(close).over(window)),
            "rebased": INDEX_BASE * close / first(close).over(window),
        }
    )


def log_returns(history: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between each ticker's consecutive closes, keyed by the later date."""
    returns = with_returns(daily_closes(history)).select(*TICKER_DAY_KEYS, "log_return")
    return returns.where(col("log_return").isNotNull())


def bollinger_bands(
    history: DataFrame, window_size: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``window_size`` closes, with bands ``num_std`` standard deviations either side."""
    close = col("close_bid")
    rolling_window = ticker_date_window().rowsBetween(1 - window_size, 0)
    mean = avg(close).over(rolling_window)
    band_offset = num_std * stddev_pop(close).over(rolling_window)
    return daily_closes(history).withColumns(
        {
            "close_count": count(close).over(rolling_window).cast("int"),
            "moving_mean": mean,
            "upper_band": mean + band_offset,
            "lower_band": mean - band_offset,
        }
    )


def exponential_moving_averages(
    history: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs of each ticker's closes, with smoothing factor 2 / (span + 1)."""

    def compute_emas(closes: pd.DataFrame) -> pd.DataFrame:
        closes = closes.sort_values("trade_date")
        fast, slow = (
            closes["close_bid"].ewm(span=span, adjust=False).mean()
            for span in (fast_span, slow_span)
        )
        return closes.assign(fast_mean=fast, slow_mean=slow)

    schema = "ticker string, trade_date date, close_bid double, fast_mean double, slow_mean double"
    return daily_closes(history).groupBy("ticker").applyInPandas(compute_emas, schema)


def max_drawdowns(history: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown as a trough-to-peak ratio, with its peak, trough and recovery dates."""
    close = col("close_bid")
    date = col("trade_date")
    running_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_peak = F.max(close).over(
        ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    drawdowns = (
        daily_closes(history)
        .withColumns(
            {
                "peak": F.max(close).over(running_window),
                "below_record": close <= prev_peak,
            }
        )
        .withColumn(
            "peak_date",
            F.max(when(col("below_record"), None).otherwise(date)).over(running_window),
        )
        .withColumn("ratio", close / col("peak"))
        .withColumn(
            "worst", F.min(struct("ratio", date, "peak", "peak_date")).over(full_window)
        )
    )
    is_recovered = (date > col("worst.trade_date")) & (close >= col("worst.peak"))
    return drawdowns.groupBy("ticker").agg(
        F.min("worst.ratio").alias("trough_ratio"),
        F.min("worst.peak_date").alias("peak_date"),
        F.min("worst.trade_date").alias("trough_date"),
        F.min(when(is_recovered, date)).alias("recovery_date"),
    )


def largest_movers(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` tickers by absolute return on each date. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.abs("log_return").desc(), "ticker"
    )
    ranked = log_returns(history).withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") <= top_n).select(
        "trade_date", "place", "ticker", "log_return"
    )


def basket_index(history: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute an equal-weighted index of the dollar against the listed currencies, with base 100."""
    returns = log_returns(filter_listed_tickers(upper_tickers(history), instruments))
    basket_returns = returns.groupBy("trade_date").agg(
        count("*").cast("int").alias("member_count"),
        avg("log_return").alias("basket_return"),
    )
    # There is only one row per date here, so an unpartitioned window is safe at any data size.
    cumulative_return = F.sum("basket_return").over(
        Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return basket_returns.select(
        "trade_date",
        "member_count",
        (INDEX_BASE * exp(-cumulative_return)).alias("index_level"),
    )


def correlations_with_listed(
    history: DataFrame, instruments: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compute the Pearson correlation and beta of each ticker's returns against each listed currency's.

    Each return is joined only to the listed currencies' returns on the same date, so the cost scales linearly.
    """
    history = upper_tickers(history)
    listed_returns = log_returns(filter_listed_tickers(history, instruments)).toDF(
        "listed_ticker", "trade_date", "listed_return"
    )
    ticker_return = col("log_return")
    listed_return = col("listed_return")
    pairs = (
        log_returns(history)
        .join(listed_returns, "trade_date")
        .where(col("ticker") != col("listed_ticker"))
    )
    pair_stats = pairs.groupBy("ticker", "listed_ticker").agg(
        count("*").cast("int").alias("common_days"),
        (
            (F.min(ticker_return) < F.max(ticker_return))
            & (F.min(listed_return) < F.max(listed_return))
        ).alias("both_vary"),
        covar_pop(ticker_return, listed_return).alias("covariance"),
        var_pop(ticker_return).alias("own_variance"),
        var_pop(listed_return).alias("listed_variance"),
    )
    return pair_stats.where((col("common_days") >= min_days) & col("both_vary")).select(
        "ticker",
        "listed_ticker",
        "common_days",
        try_divide(
            "covariance", sqrt(col("own_variance") * col("listed_variance"))
        ).alias("correlation"),
        try_divide("covariance", "listed_variance").alias("beta"),
    )


def calendar_bars(
    history: DataFrame, period_kinds: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Roll up daily metrics to calendar periods, using the distinct rows where all eight prices are positive."""
    valid_rows = history.where(
        least(*[coalesce(metric, lit(0)) for metric in METRICS]) > 0
    )
    aggregators = {"open": avg, "close": avg, "max": F.max, "min": F.min}
    daily_metrics = (
        valid_rows.select(*TICKER_DAY_KEYS, *METRICS)
        .distinct()
        .select(*TICKER_DAY_KEYS, *metrics_as_doubles())
        .groupBy(*TICKER_DAY_KEYS)
        .agg(
            *[
                aggregators[metric.split("_")[0]](metric).alias(metric)
                for metric in METRICS
            ],
            lit(1).alias("day_count"),
        )
    )
    periods = [
        struct(
            lit(kind).alias("period_kind"),
            trunc("trade_date", kind).alias("period_start"),
        )
        for kind in period_kinds
    ]
    period_days = daily_metrics.select("*", inline(array(*periods)))
    period_bars = roll_up(
        period_days,
        ["ticker", "period_kind", "period_start"],
        "trade_date",
        "day_count",
    )
    return period_bars.withColumn("day_count", col("day_count").cast("int"))
