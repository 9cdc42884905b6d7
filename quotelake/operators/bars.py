"""OHLC (open, high, low, close) bars for bid and ask prices.

All bars follow the same rules: quotes are deduplicated on time, bid and ask; open and close are
each side's mean at the earliest and latest timestamp; high and low are the numeric max and min.

There are two implementations. :func:`aggregate_bars` shuffles the distinct quotes, which is required for quote
counts and fine-grained bars. :func:`daily_bars` shuffles very little: one scan summarizes each day (first and
last timestamp, min and max prices), and a second fetches the quotes at those two timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    rank,
    spark_partition_id,
    struct,
    when,
)

from quotelake.functions.prices import METRICS, SIDES
from quotelake.functions.times import (
    DAY,
    MINUTE,
    PACIFIC,
    date_of,
    floor_time,
    start_of_day,
    to_zone,
    units_between,
)
from quotelake.operators.joins import fits_broadcast
from quotelake.operators.quotes import (
    QUOTE_COLUMNS,
    TICKER_DAY_KEYS,
    distinct_quotes,
    with_trade_date,
)
from quotelake.sources.scratch import materialize

EXTREME_COLUMNS = ("max_bid", "max_ask", "min_bid", "min_ask")


def _min_max_aggregates() -> list[Column]:
    highs = [F.max(side).alias(f"max_{side}") for side in SIDES]
    return highs + [F.min(side).alias(f"min_{side}") for side in SIDES]


def _clamped_mean(price: Column, low: Column, high: Column) -> Column:
    """Return the mean of ``price``, clamped to ``[low, high]`` to guard against rounding error."""
    return least(greatest(avg(price), low), high)


def bars_per_timestamp(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one bar per key and timestamp (the finest grain), with its ``quote_count``."""
    deduplicated = quotes.select(*keys, "rate_time", *SIDES).distinct()
    means = [
        _clamped_mean(col(side), F.min(side), F.max(side)).alias(f"open_{side}")
        for side in SIDES
    ]
    bars = deduplicated.groupBy(*keys, "rate_time").agg(
        *means, *_min_max_aggregates(), count("*").alias("quote_count")
    )
    return bars.withColumns({f"close_{side}": col(f"open_{side}") for side in SIDES})


def roll_up(
    bars: DataFrame, keys: Sequence[str], order_col: str, count_col: str = "quote_count"
) -> DataFrame:
    """Aggregate each key's bars into one, ordered by ``order_col``, which must be unique per key."""
    return bars.groupBy(*keys).agg(
        *[min_by(f"open_{side}", order_col).alias(f"open_{side}") for side in SIDES],
        *[F.max(f"max_{side}").alias(f"max_{side}") for side in SIDES],
        *[F.min(f"min_{side}").alias(f"min_{side}") for side in SIDES],
        *[max_by(f"close_{side}", order_col).alias(f"close_{side}") for side in SIDES],
        F.sum(count_col).alias(count_col),
    )


def aggregate_bars(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the eight OHLC metrics and the distinct quote count, grouped by ``keys``."""
    return roll_up(bars_per_timestamp(quotes, keys), keys, "rate_time")


def intraday_bars(quotes: DataFrame, lengths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Build bars for each of ``lengths``, in minutes. Longer bars are rolled up from the shortest."""
    shortest = min(lengths)
    if any(length % shortest or DAY % (length * MINUTE) for length in lengths):
        raise ValueError(
            f"Bar lengths must divide a day and be multiples of the shortest: {lengths}"
        )
    timestamp_bars = bars_per_timestamp(quotes, ["ticker"]).withColumn(
        "start", floor_time("rate_time", shortest * MINUTE)
    )
    minute_of_day = units_between(start_of_day(date_of("start")), col("start"), MINUTE)
    base_bars = (
        roll_up(timestamp_bars, ["ticker", "start"], "rate_time")
        .withColumn("bar_minutes", explode(lit(sorted(set(lengths)))))
        .withColumn(
            "bar_start",
            col("start") - lit(MINUTE) * (minute_of_day % col("bar_minutes")),
        )
    )
    return roll_up(base_bars, ["ticker", "bar_minutes", "bar_start"], "start")


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's first and last timestamp and its min and max prices."""
    return [
        F.min("rate_time").alias("first_time"),
        F.max("rate_time").alias("last_time"),
        *_min_max_aggregates(),
    ]


def daily_summaries(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`summary_aggregates` and any ``extra_aggs`` per ticker and ``trade_date``.

    Callers should materialize the result, as it is read repeatedly.
    """
    return quotes.groupBy(*TICKER_DAY_KEYS).agg(*summary_aggregates(), *extra_aggs)


def explode_boundary_times(summaries: DataFrame) -> DataFrame:
    """Explode each summary into one row per distinct first or last timestamp, as ``rate_time``."""
    return summaries.withColumn(
        "rate_time", explode(array_distinct(array("first_time", "last_time")))
    )


def get_boundary_quotes(quotes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the quotes at each summary's first and last timestamp, joined with the summary columns.

    ``quotes`` must have the summaries' ``trade_date`` unless it is the UTC date. If the summaries are too large
    to broadcast, each partition is first reduced to its earliest and latest quotes to keep the shuffle small.
    """
    boundary_times = explode_boundary_times(summaries)
    if fits_broadcast(boundary_times):
        return quotes.select(*QUOTE_COLUMNS).join(
            broadcast(boundary_times), ["ticker", "rate_time"]
        )
    dated_quotes = quotes if "trade_date" in quotes.columns else with_trade_date(quotes)
    return _boundary_quotes_per_partition(dated_quotes).join(
        boundary_times, ["ticker", "rate_time"]
    )


def _boundary_quotes_per_partition(quotes: DataFrame) -> DataFrame:
    """Return the distinct first and last quotes per ticker and day within each input partition.

    Spark pushes the rank limit below the shuffle. The partition ID is part of the window key, so that a
    heavily duplicated first quote doesn't skew a single window partition.
    """
    partition_window = Window.partitionBy(*TICKER_DAY_KEYS, "task")
    tagged_quotes = quotes.select(
        "trade_date", *QUOTE_COLUMNS, spark_partition_id().alias("task")
    )
    first_quotes, last_quotes = (
        tagged_quotes.withColumn(
            "place", rank().over(partition_window.orderBy(order("rate_time")))
        ).filter(col("place") == 1)
        for order in (asc, desc)
    )
    return distinct_quotes(first_quotes.union(last_quotes))


def with_open_close(quotes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace the first and last timestamps in ``summaries`` with open and close prices from ``quotes``."""

    def mean_at(time_col: str, side: str) -> Column:
        price = when(col("rate_time") == col(time_col), col(side))
        return _clamped_mean(price, col(f"min_{side}"), col(f"max_{side}"))

    daily_groups = (
        get_boundary_quotes(quotes, summaries).distinct().groupBy(*summaries.columns)
    )
    bars = daily_groups.agg(
        *[mean_at("first_time", side).alias(f"open_{side}") for side in SIDES],
        *[mean_at("last_time", side).alias(f"close_{side}") for side in SIDES],
    )
    extra_cols = [
        name
        for name in summaries.columns
        if name not in (*TICKER_DAY_KEYS, *EXTREME_COLUMNS, "first_time", "last_time")
    ]
    return bars.select(*TICKER_DAY_KEYS, *METRICS, *extra_cols)


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Return the eight OHLC metrics per ticker and UTC day."""
    return with_open_close(
        quotes, materialize(daily_summaries(with_trade_date(quotes)))
    )


def local_day_bars(quotes: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Return the OHLC metrics and ``quote_count`` per ticker and calendar day in ``zone``.

    Quotes are ordered by UTC time, so the hour repeated at a DST transition is handled correctly.
    """
    local_date = {"trade_date": to_zone("rate_time", zone).cast("date")}
    summaries = materialize(
        daily_summaries(
            distinct_quotes(quotes).withColumns(local_date),
            count("*").alias("quote_count"),
        )
    )
    return with_open_close(quotes.withColumns(local_date), summaries).withColumnRenamed(
        "trade_date", "local_date"
    )


def deciding_quotes(boundary_quotes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the few candidate rows from which :func:`aggregate_bars` reproduces the full daily metrics.

    These are the distinct ``boundary_quotes`` (at each day's first and last timestamp) plus two rows with a null
    timestamp holding the day's highs and lows. They can be merged with new quotes and reduced again, so they
    are the only state needed per day to handle late-arriving and duplicate quotes exactly.
    """
    highs_and_lows = [
        struct(*[col(f"{prefix}_{side}").alias(side) for side in SIDES])
        for prefix in ("max", "min")
    ]
    extremes = summaries.select(*TICKER_DAY_KEYS, inline(array(*highs_and_lows)))
    return (
        boundary_quotes.select("trade_date", *QUOTE_COLUMNS)
        .distinct()
        .unionByName(extremes, allowMissingColumns=True)
    )


def merge_bar_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce a union of :func:`deciding_quotes` results to a single set of candidate rows."""
    summaries = daily_summaries(candidates)
    boundary_quotes = candidates.join(
        explode_boundary_times(summaries), [*TICKER_DAY_KEYS, "rate_time"], "semi"
    )
    return deciding_quotes(boundary_quotes, summaries)


def bars_from_candidates(candidates: DataFrame) -> DataFrame:
    """Compute the eight OHLC metrics per ticker and day from the output of :func:`deciding_quotes`."""
    return aggregate_bars(candidates, TICKER_DAY_KEYS).drop("quote_count")
