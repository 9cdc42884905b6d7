"""Column expressions for bid and ask prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# The daily metrics, in the order of the daily table's columns.
METRICS = (
    "open_bid",
    "open_ask",
    "max_bid",
    "max_ask",
    "min_bid",
    "min_ask",
    "close_bid",
    "close_ask",
)
SIDES = ("bid", "ask")

BASIS_POINTS = 10_000


def is_valid_price(value: Column) -> Column:
    """Check whether ``value`` is positive and finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (value > 0) & (value < math.inf)


def is_usable_quote() -> Column:
    """Check whether a row has a timestamp and a valid bid and ask; filters treat a null result as false."""
    return (
        col("rate_time").isNotNull()
        & is_valid_price(col("bid"))
        & is_valid_price(col("ask"))
    )


def mid_price() -> Column:
    """Return the midpoint of the bid and ask."""
    return (col("bid") + col("ask")) / 2


def spread_in_basis_points() -> Column:
    """Return the absolute spread in basis points of the mid price; inverted pairs have bid and ask reversed."""
    return BASIS_POINTS * F.abs(col("ask") - col("bid")) / mid_price()


def metrics_as_doubles() -> list[Column]:
    """Return the eight daily metric columns, cast from decimal to double."""
    return [col(metric).cast("double").alias(metric) for metric in METRICS]
