"""Skew-resistant window operations that never put a ticker's whole series into one task.

One ticker may account for a third of all quotes, so windows over raw quotes are never partitioned by ticker
alone. Each series is split into time blocks, as long as the data volume allows. Blocks are processed
independently, and only their boundary rows are combined across a ticker's blocks. One-second blocks are first
combined within their hour, so a ticker-wide window holds the boundary rows of at most 24 blocks per day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, when

from quotelake.functions.times import HOUR, SECOND, floor_time
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.quotes import ColumnAggregators, aggregate_by_keys
from quotelake.session import MAX_BLOCK_ROWS
from quotelake.sources.scratch import materialize

log = logging.getLogger(__name__)

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Each length divides a day evenly, so no block spans midnight.
BLOCK_HOURS = (24, 12, 6, 3, 1)
# Even below the session's row limit, a block with more than this share of the quotes would cause a straggler
# task, unless it is tiny.
MAX_SHARE, HARMLESS_ROWS = 0.04, 20_000
POINT_KEYS = ("block", "ticker", "rate_time")


class BlockPlan(NamedTuple):
    """The block duration and the maximum number of quotes per block."""

    length: timedelta
    max_rows: int

    @property
    def stages(self) -> tuple[timedelta, ...]:
        """The intermediate intervals within which blocks are combined before the ticker-wide pass."""
        return (HOUR,) if self.length < HOUR else ()


def with_block(
    df: DataFrame, length: timedelta, time_col: str = "rate_time"
) -> DataFrame:
    """Add a ``block`` column: ``time_col`` floored to an interval of ``length``."""
    return df.withColumn("block", floor_time(time_col, length))


def block_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by block and ticker, and ordered by ``order_cols``."""
    return Window.partitionBy("block", "ticker").orderBy(*order_cols)


def _hourly_counts(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_block(quotes, HOUR).groupBy("block", *keys).count()


def plan_blocks(quotes: DataFrame, keys: Sequence[str]) -> BlockPlan:
    """Choose the longest block that keeps every value of ``keys`` within the row limit, using one cheap scan.

    If even an hour is too long, fall back to one second, which holds at most a million distinct timestamps per ticker.
    """
    max_hourly_rows, total_rows = (
        n or 0
        for n in _hourly_counts(quotes, keys)
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    max_rows = min(
        MAX_BLOCK_ROWS.get(quotes.sparkSession),
        max(int(total_rows * MAX_SHARE), HARMLESS_ROWS),
    )
    return BlockPlan(
        next(
            (
                hours * HOUR
                for hours in BLOCK_HOURS
                if hours * max_hourly_rows <= max_rows
            ),
            SECOND,
        ),
        max_rows,
    )


def partition_by_block(
    quotes: DataFrame, aggregators: ColumnAggregators, plan: BlockPlan | None = None
) -> DataFrame:
    """Add ``block`` and repartition the quotes so that :func:`block_window` needs no further shuffle.

    ``aggregators`` maps each column to keep to ``F.max`` or ``F.min``. A ticker's skewed hours, whether caused
    by a burst or by duplicates, are split into one-second blocks, and their rows with equal timestamps are
    pre-aggregated map-side.
    """
    quotes = quotes.select("ticker", "rate_time", *aggregators)
    length, max_rows = plan or plan_blocks(quotes, ["ticker"])
    if length >= HOUR:
        blocks = with_block(quotes, length)
    else:
        log.info(
            "Cutting the hours in which a ticker has over %d quotes into seconds.",
            max_rows,
        )
        skewed_hours = broadcast_if_small(
            materialize(
                _hourly_counts(quotes, ["ticker"]).filter(col("count") > max_rows)
            )
        )
        unskewed, skewed = (
            with_block(quotes, HOUR).join(skewed_hours, ["block", "ticker"], how)
            for how in ("anti", "semi")
        )
        blocks = unskewed.unionByName(
            aggregate_by_keys(with_block(skewed, SECOND), POINT_KEYS, aggregators)
        )
    return blocks.repartition("block", "ticker")


def deduplicate_in_blocks(
    quotes: DataFrame, aggregators: ColumnAggregators, plan: BlockPlan | None = None
) -> DataFrame:
    """Apply :func:`partition_by_block` and deduplicate to one row per ticker and timestamp."""
    return aggregate_by_keys(
        partition_by_block(quotes, aggregators, plan), POINT_KEYS, aggregators
    )


def with_cross_block_window(
    blocks: DataFrame,
    time_col: str,
    max_offset: int,
    build_columns: WindowColumns,
    row_filter: Column | None = None,
    stages: Sequence[timedelta] = (),
) -> DataFrame:
    """Add ``build_columns(window)`` as if the window covered each ticker's whole series, ordered by ``time_col``.

    The columns may look up to ``max_offset`` rows back and ahead, and timestamps must be unique per ticker.
    Interior rows are computed within their ``block``. Boundary rows are recomputed together with those of the
    ticker's other blocks, regardless of time gaps: first within each interval in ``stages``, whose own boundary
    rows move on to the next pass. Rows that fail ``row_filter``, if given, are dropped as soon as they are final.
    """
    row_filter = lit(True) if row_filter is None else row_filter
    depth = col("depth")
    is_boundary = depth < 2 * max_offset

    def distance_to_boundary(window: WindowSpec) -> Column:
        row_count = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return least(
            row_number().over(window) - 1, row_count - row_number().over(window)
        )

    df = blocks.withColumns(
        {
            "depth": distance_to_boundary(block_window(time_col)),
            **build_columns(block_window(time_col)),
        }
    )
    for stage in (*stages, None):
        # Boundary rows share one window partition per stage; interior rows stay partitioned by block.
        staged = df.filter(is_boundary | row_filter).withColumn(
            "stage", floor_time("block", stage) if stage else lit(0)
        )
        stage_window = Window.partitionBy(
            "ticker", "stage", when(~is_boundary, col("block"))
        ).orderBy(time_col)
        updates = {
            name: when(depth < max_offset, expr).otherwise(col(name))
            for name, expr in build_columns(stage_window).items()
        }
        df = staged.withColumns(
            {
                **updates,
                "depth": when(
                    is_boundary, distance_to_boundary(stage_window)
                ).otherwise(depth),
            }
        )
    return df.filter(row_filter).drop("block", "stage", "depth")
