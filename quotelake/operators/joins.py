"""Helpers for size-aware broadcast joins and fan-out joins."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotelake.session import MAX_BROADCAST_ROWS, shuffle_partitions

log = logging.getLogger(__name__)

# A series is replicated once per this many requests, so the replicas are about 1% of the output.
REQUESTS_PER_SALT_BUCKET = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. Runs a count, so materialize or cache expensive inputs."""
    count = df.count()
    limit = MAX_BROADCAST_ROWS.get(df.sparkSession)
    if count > limit:
        log.info(
            "Not broadcasting %d rows, as %s is %d.",
            count,
            MAX_BROADCAST_ROWS.setting,
            limit,
        )
    return count <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough; otherwise fall back to a shuffle join.

    In a shuffle join Spark splits skewed partitions, unless the next step groups by the join keys.
    """
    return broadcast(df) if fits_broadcast(df) else df


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast; otherwise return ``df`` unchanged.

    This is only an optimisation, so downstream steps must give the same result on the unfiltered ``df``.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "semi")
        if fits_broadcast(keys_df)
        else df
    )


def join_ordered_series(
    requests: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Join ``requests`` to ``points`` on ``keys``, emitting each request's points in ``order_col`` order.

    The output is far larger than either input, so it is neither shuffled nor sorted: each series is
    sorted once into an array, and each request explodes only the slice within its ``bounds``. Bounds are
    inclusive, and null means unbounded. The caller must ensure that each series is short.

    Spark detects skew by input size and would leave all requests for a hot key such as the euro in one task.
    Requests are therefore salted by ``request_id``, and each array is replicated to every salt bucket (``lane``).
    """
    keys = list(keys)
    point = struct(
        order_col, *[name for name in points.columns if name not in (*keys, order_col)]
    )
    salt_counts = requests.groupBy(*keys).agg(
        ceil(F.count("*") / REQUESTS_PER_SALT_BUCKET).alias("lanes")
    )
    series = (
        points.join(salt_counts, keys)
        .groupBy(*keys, "lanes")
        .agg(sort_array(collect_list(point)).alias("points"))
    )
    replicated = series.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    salted = requests.join(salt_counts, keys).withColumn(
        "lane", pmod(xxhash64("request_id"), col("lanes"))
    )
    num_partitions = shuffle_partitions(requests.sparkSession)
    salted, replicated = (
        df.drop("lanes").repartition(num_partitions, *keys, "lane")
        for df in (salted, replicated)
    )
    # Force a sort-merge join: Spark badly underestimates array sizes and might otherwise broadcast them all.
    joined = salted.join(replicated.hint("merge"), [*keys, "lane"])
    if bounds is None:
        return joined.select(*requests.columns, inline("points"))
    lower, upper = bounds
    start = _count_leading(lambda point: point[order_col] < lower)
    stop = when(upper.isNull(), size("points")).otherwise(
        _count_leading(lambda point: point[order_col] <= upper)
    )
    points_in_range = F.slice(
        "points", col("skipped") + 1, greatest(col("reached") - col("skipped"), lit(0))
    )
    return joined.withColumns({"skipped": start, "reached": stop}).select(
        *requests.columns, inline(points_in_range)
    )


def _count_leading(predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements of the sorted ``points`` array that satisfy ``predicate``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get("points", count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(lit([2**power for power in reversed(range(30))]), lit(0), advance)
