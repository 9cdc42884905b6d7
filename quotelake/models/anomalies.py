"""Anomaly scores that measure how far each quote deviates from its ticker's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
)

from quotelake.functions.prices import BASIS_POINTS, spread_in_basis_points
from quotelake.operators.distributions import arrival_delay
from quotelake.operators.feed_quality import rolling_median_bids
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.quotes import QUOTE_COLUMNS
from quotelake.sources.scratch import materialize

# Feature name -> (column, minimum scale). The minimum acts as the anomaly threshold for a ticker with no variance.
FEATURES = {
    "move": ("move_bp", 1.0),
    "spread": ("spread_bp", 0.5),
    "delay": ("delay_seconds", 0.5),
}
# Lower bound, median and upper bound of a ticker's normal range.
BASELINE_QUANTILES = (0.01, 0.5, 0.99)
SKETCH_ACCURACY = 2000
NEIGHBOURS = 2


def compute_quote_features(quotes: DataFrame) -> DataFrame:
    """Compute each distinct quote's deviation from the rolling median bid, its spread and its first arrival delay.

    Comparing with the median rather than the previous price avoids flagging the valid quote after a spike.
    """
    deduplicated = quotes.groupBy(*QUOTE_COLUMNS).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return deduplicated.join(
        rolling_median_bids(quotes, NEIGHBOURS).drop("bid"), ["ticker", "rate_time"]
    ).select(
        *QUOTE_COLUMNS,
        (BASIS_POINTS * F.abs(log("bid") - log("median_bid"))).alias("move_bp"),
        spread_in_basis_points().alias("spread_bp"),
        arrival_delay().alias("delay_seconds"),
    )


def _scale_feature(feature: str) -> Column:
    """Scale a feature for scoring. Delays range from seconds to days, so they get a log-like asinh transform."""
    column = col(FEATURES[feature][0])
    return asinh(column) if feature == "delay" else column


def score_quotes(features: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` based on per-ticker quantiles, and the top contributing feature as ``cause``.

    A feature's deviation is 0 at the ticker's median and 1 at the bound of its normal range; the score
    is the Euclidean norm of the three deviations. Quantiles are robust to the anomalies present in
    the input. ``features`` is scanned twice.
    """
    quantiles = [
        percentile_approx(
            _scale_feature(feature), BASELINE_QUANTILES, SKETCH_ACCURACY
        ).alias(feature)
        for feature in FEATURES
    ]
    baselines = broadcast_if_small(
        materialize(features.groupBy("ticker").agg(*quantiles))
    )

    def compute_deviation(feature: str) -> Column:
        low, median, high = (col(feature)[index] for index in range(3))
        offset = _scale_feature(feature) - median
        min_scale = lit(FEATURES[feature][1])
        upper_deviation = offset / greatest(high - median, min_scale)
        # A small move is never anomalous, but a narrow spread or an early arrival can be.
        lower_deviation = (
            lit(0.0)
            if feature == "move"
            else -offset / greatest(median - low, min_scale)
        )
        return greatest(upper_deviation, lower_deviation, lit(0.0))

    deviations = {feature: compute_deviation(feature) for feature in FEATURES}
    named_deviations = [
        struct(deviation.alias("size"), lit(feature).alias("trait"))
        for feature, deviation in deviations.items()
    ]
    cause = greatest(*named_deviations)["trait"]
    score = sqrt(sum(deviation * deviation for deviation in deviations.values()))
    return features.join(baselines, "ticker").select(
        *features.columns, score.alias("score"), cause.alias("cause")
    )


def anomaly_scores(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote with its features, ``score``, ``cause`` and ``is_unusual`` flag.

    Scores are comparable across tickers, so quotes can be ranked for review. Scores above 1 are flagged.
    """
    return score_quotes(materialize(compute_quote_features(quotes))).withColumn(
        "is_unusual", col("score") > 1
    )
