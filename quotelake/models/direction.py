"""A classifier for the probability that a ticker's price rises in the next minute."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, log, try_divide

from quotelake.functions.times import MINUTE, utc_literal
from quotelake.operators.minutes import bid_at_minute_offset, with_minute_window
from quotelake.operators.quotes import TICKER_MINUTE_KEYS, minute_prices
from quotelake.sources.scratch import materialize

NUM_LAGS = 3
# Regularisation strength as an equivalent number of examples, so it only matters for small training sets.
PRIOR_EXAMPLES = 20


def build_direction_examples(quotes: DataFrame) -> DataFrame:
    """Build an example for each quoted minute whose adjacent minutes are quoted and whose next bid differs.

    ``went_up`` is the label. ``features`` holds the last return's direction and each lagged return divided
    by the sum of their absolute values, so it is independent of price level and stays bounded during spikes.
    """

    def lag_and_lead_bids(window: WindowSpec) -> dict[str, Column]:
        lagged_bids = {
            f"bid_{lag}": bid_at_minute_offset(-lag, window)
            for lag in range(1, NUM_LAGS + 1)
        }
        return {**lagged_bids, "next_bid": bid_at_minute_offset(1, window)}

    prices = minute_prices(quotes).select(*TICKER_MINUTE_KEYS, "bid")
    minutes = with_minute_window(prices, NUM_LAGS, lag_and_lead_bids)
    bids = [col("bid"), *[col(f"bid_{lag}") for lag in range(1, NUM_LAGS + 1)]]
    log_returns = [
        coalesce(log(later) - log(earlier), lit(0.0))
        for later, earlier in zip(bids, bids[1:])
    ]
    total_abs_return = sum(map(F.abs, log_returns))
    scaled_returns = [
        coalesce(try_divide(log_return, total_abs_return), lit(0.0))
        for log_return in log_returns
    ]
    features = array(
        (bids[0] > bids[1]).cast("double"),
        (bids[0] < bids[1]).cast("double"),
        *scaled_returns,
    )
    examples = minutes.filter(bids[1].isNotNull() & (col("next_bid") != col("bid")))
    went_up = col("next_bid") > col("bid")
    return examples.select(
        *TICKER_MINUTE_KEYS, went_up.alias("went_up"), features.alias("features")
    )


def score_directions(quotes: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on examples whose label is known before ``cutoff``; predict ``p_up`` for the rest."""
    examples = materialize(build_direction_examples(quotes)).withColumn(
        "features", array_to_vector("features")
    )
    is_training = col("quote_minute") + lit(MINUTE) < utc_literal(cutoff)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    count, positive_count = training.agg(F.count("*"), count_if("went_up")).first()
    if positive_count in (0, count):
        return holdout.select(
            *TICKER_MINUTE_KEYS,
            "went_up",
            lit(positive_count / count if count else 0.5).alias("p_up"),
        )
    estimator = LogisticRegression(regParam=PRIOR_EXAMPLES / 4 / count, tol=1e-5)
    model = estimator.fit(
        training.select("features", col("went_up").cast("double").alias("label"))
    )
    return model.transform(holdout).select(
        *TICKER_MINUTE_KEYS, "went_up", vector_to_array("probability")[1].alias("p_up")
    )
