"""Data quality checks for the daily table: row audit and repair, missing days and reconciliation with quotes."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    some,
    struct,
    when,
)

from quotelake.functions.prices import METRICS, SIDES, metrics_as_doubles
from quotelake.functions.times import weekdays_before
from quotelake.operators.bars import with_open_close, daily_summaries
from quotelake.operators.quotes import TICKER_DAY_KEYS, lower_tickers, with_trade_date
from quotelake.sources.scratch import materialize


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _row_quality_checks() -> dict[str, Column]:
    """Return the conditions that detect row-level problems from a bad load, keyed by problem name."""
    return {
        "missing_price": _any(col(metric).isNull() for metric in METRICS),
        "not_positive": _any(col(metric) <= 0 for metric in METRICS),
        "min_equals_max": (col("min_bid") == col("max_bid"))
        & (col("min_ask") == col("max_ask")),
        "outside_range": _any(
            ~col(f"{kind}_{side}").between(col(f"min_{side}"), col(f"max_{side}"))
            for kind in ("open", "close")
            for side in SIDES
        ),
    }


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per ticker, date and ``problem``, with the number of stored rows affected.

    Reruns cause ``repeated`` or ``conflicting`` days. Bad loads cause rows with a ``missing_price``,
    a ``not_positive`` price, ``min_equals_max`` on both sides, or an open or close ``outside_range``.
    """
    versions = history.groupBy(*TICKER_DAY_KEYS, *METRICS).agg(
        F.count("*").alias("copies")
    )
    row_count = F.sum("copies")
    version_count = F.count("*")
    problem_counts = {
        "repeated": when((row_count > 1) & (version_count == 1), row_count),
        "conflicting": when(version_count > 1, row_count),
        **{
            problem: F.sum(when(condition, col("copies")))
            for problem, condition in _row_quality_checks().items()
        },
    }
    daily = versions.groupBy(*TICKER_DAY_KEYS).agg(
        *[count.alias(problem) for problem, count in problem_counts.items()]
    )
    return daily.unpivot(
        list(TICKER_DAY_KEYS), list(problem_counts), "problem", "rows_hit"
    ).filter(col("rows_hit").isNotNull())


def repair_history(history: DataFrame) -> DataFrame:
    """Merge the history into one consistent row per ticker and date, with the source row count in ``stored_rows``.

    Non-positive prices are treated as missing. When reruns conflict, open and close are averaged over the
    distinct rows and the widest range is used. Each range is then extended to cover the other prices on its
    side, which gives the best available estimate of a minimum that was overwritten by the maximum. A missing
    open or close is imputed with the midpoint of its side's range.

    The ``outcome`` is ``sound`` for a single valid row. It is ``beyond_repair`` if the result would still fail
    the audit, because a side has no prices or min equals max on both sides; otherwise it is ``repaired``.
    """
    versions = history.groupBy(*TICKER_DAY_KEYS, *METRICS).agg(
        F.count("*").alias("copies")
    )
    positive_prices = {
        metric: when(col(metric) > 0, col(metric).cast("double")) for metric in METRICS
    }

    def repair_metric(metric: str) -> Column:
        kind, side = metric.split("_")
        side_metrics = [name for name in METRICS if name.endswith(side)]
        bounds = {
            "max": F.max(greatest(*side_metrics)),
            "min": F.min(least(*side_metrics)),
        }
        mean = coalesce(avg(metric), (bounds["min"] + bounds["max"]) / 2)
        return bounds.get(
            kind, least(greatest(mean, bounds["min"]), bounds["max"])
        ).alias(metric)

    is_invalid = _any(_row_quality_checks().values())
    source_stats = F.sum("copies").alias("stored_rows"), some("was_faulty").alias(
        "was_faulty"
    )
    checked = versions.withColumn("was_faulty", is_invalid).withColumns(positive_prices)
    daily = checked.groupBy(*TICKER_DAY_KEYS).agg(
        *map(repair_metric, METRICS), *source_stats
    )
    is_changed = col("was_faulty") | (col("stored_rows") > 1)
    outcome = (
        when(is_invalid, "beyond_repair")
        .when(is_changed, "repaired")
        .otherwise("sound")
    )
    return daily.withColumn("outcome", outcome).drop("was_faulty")


def missing_weekdays(history: DataFrame) -> DataFrame:
    """Find gaps between a ticker's stored dates that include at least one weekday (Monday to Friday)."""
    date = col("trade_date")
    previous_date = lag(date).over(Window.partitionBy("ticker").orderBy(date))
    gaps = (
        history.select(*TICKER_DAY_KEYS)
        .distinct()
        .withColumn("gap_start", date_add(previous_date, 1))
    )
    weekday_count = weekdays_before(date) - weekdays_before(col("gap_start"))
    return gaps.filter(col("gap_start").isNotNull() & (weekday_count > 0)).select(
        "ticker",
        "gap_start",
        date_sub(date, 1).alias("gap_end"),
        weekday_count.alias("missing_weekdays"),
    )


def reconcile_with_quotes(
    history: DataFrame, quotes: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Label each ticker day as ``agrees``, ``differs``, ``not_stored`` or ``no_quotes``, for dates with quotes.

    A metric differs if any stored value is null or deviates from the recomputed price by more than the
    relative ``tolerance``. Comparing the minimum and maximum stored values covers all of a day's rows.
    """

    def summarise_metric(metric: str) -> Column:
        return struct(
            F.count(metric).alias("n"),
            F.min(metric).alias("low"),
            F.max(metric).alias("high"),
        )

    dated_quotes = with_trade_date(lower_tickers(quotes))
    summaries = materialize(daily_summaries(dated_quotes))
    recomputed = with_open_close(dated_quotes, summaries)
    stored = (
        lower_tickers(history)
        .join(summaries.select("trade_date").distinct(), "trade_date", "semi")
        .select(*TICKER_DAY_KEYS, *metrics_as_doubles())
        .groupBy(*TICKER_DAY_KEYS)
        .agg(
            F.count("*").alias("stored_rows"),
            *[summarise_metric(name).alias(f"stored_{name}") for name in METRICS],
        )
    )

    def flag_mismatch(metric: str) -> Column:
        stats = col(f"stored_{metric}")
        price = col(metric)
        max_deviation = greatest(
            F.abs(stats["low"] - price), F.abs(stats["high"] - price)
        )
        return (
            (stats["n"] < col("stored_rows")) | (max_deviation > tolerance * price)
        ).cast("int")

    has_rows = col("stored_rows").isNotNull()
    has_quotes = col("max_bid").isNotNull()
    compared = recomputed.join(stored, list(TICKER_DAY_KEYS), "full").withColumn(
        "differing",
        when(has_rows & has_quotes, reduce(operator.add, map(flag_mismatch, METRICS))),
    )
    status = (
        when(~has_rows, "not_stored")
        .when(~has_quotes, "no_quotes")
        .when(col("differing") == 0, "agrees")
        .otherwise("differs")
    )
    return compared.select(
        *TICKER_DAY_KEYS,
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        "differing",
        status.alias("status"),
    )
