"""Forecasts of each ticker's next daily high-low range."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    var_pop,
)

from quotelake.operators.closes import ticker_date_window
from quotelake.operators.quotes import TICKER_DAY_KEYS
from quotelake.sources.scratch import materialize

# The baseline is the mean of the previous BASE_SPAN ranges; the model adjusts it using trailing means over SPANS.
BASE_SPAN = 10
SPANS = (1, 5, 20, 60)
# Regularisation strength as an equivalent number of examples, so small training sets shrink towards the baseline.
PRIOR_EXAMPLES = 50
# Log residuals are clipped to this magnitude to limit the influence of any single day.
MAX_RESIDUAL = 1.5


def daily_ranges(history: DataFrame) -> DataFrame:
    """Compute ``actual_range``, the maximum ln(max_bid / min_bid) for each ticker and date."""
    high, low = col("max_bid"), col("min_bid")
    # Subtract as decimals so that even the narrowest range stays above zero.
    width = log1p((high - low).cast("double") / low.cast("double"))
    return (
        history.filter((high > low) & (low > 0))
        .groupBy(*TICKER_DAY_KEYS)
        .agg(F.max(width).alias("actual_range"))
    )


def build_range_examples(history: DataFrame) -> DataFrame:
    """Return each range after a ticker's first, with a ``base`` forecast and ``features`` from prior ranges only."""
    actual = col("actual_range")

    def trailing_mean(value: Column, span: int) -> Column:
        return avg(value).over(ticker_date_window().rowsBetween(-span, -1))

    baseline = trailing_mean(actual, BASE_SPAN)
    features = [trailing_mean(col("log_range"), span) - log(baseline) for span in SPANS]
    ranges = daily_ranges(history).withColumn("log_range", log(actual))
    examples = ranges.withColumns({"base": baseline, "features": array(*features)})
    return examples.filter(col("base").isNotNull())


def forecast_ranges(history: DataFrame, cutoff: date) -> DataFrame:
    """Train on the dates before ``cutoff`` and return a ``predicted_range`` for the remaining dates.

    One ridge regression is pooled across all tickers. As in Corsi's HAR model (2009), it combines short- and
    long-term averages. It is fitted in log space, so it applies to any currency and forecasts a median.
    """
    examples = materialize(build_range_examples(history)).withColumn(
        "features", array_to_vector("features")
    )
    log_residual = log(col("actual_range") / col("base"))
    label = greatest(least(log_residual, lit(MAX_RESIDUAL)), lit(-MAX_RESIDUAL))
    is_training = col("trade_date") < lit(cutoff)
    training = examples.filter(is_training).select("features", label.alias("label"))
    holdout = examples.filter(~is_training)
    count, variance = training.agg(F.count("*"), var_pop("label")).first()
    if not variance:
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        penalty = PRIOR_EXAMPLES / count * variance**0.5
        predictions = (
            LinearRegression(solver="normal", regParam=penalty)
            .fit(training)
            .transform(holdout)
        )
    return predictions.select(
        *TICKER_DAY_KEYS,
        "actual_range",
        (col("base") * exp("prediction")).alias("predicted_range"),
    )
