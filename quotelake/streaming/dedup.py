"""Streaming quote deduplication. Quotes with the same ticker and timestamp but different prices are all kept."""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import MINUTE, SECOND, floor_time, utc_literal
from quotelake.operators.blocks import with_block
from quotelake.operators.joins import prefilter
from quotelake.operators.quotes import QUOTE_COLUMNS, distinct_quotes, usable_quotes
from quotelake.sources.log import AppendLog
from quotelake.sources.scratch import cached
from quotelake.streaming.runner import start_foreach_batch

# Maximum number of time ranges pushed down to a scan. Above this limit, the closest ranges are merged.
MAX_RANGES = 32


def start_dedup(
    quotes: DataFrame, log: AppendLog, *, run_on: bool = False
) -> StreamingQuery:
    """Start a query that appends new quotes to ``log``, deduplicating against its full history.

    A watermark would evict old quotes from state, and without one the state store would duplicate the
    entire log. Each batch is therefore deduplicated against the log itself.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_quotes(log, batch_df, batch_id)

    return start_foreach_batch(
        usable_quotes(quotes).select(*QUOTE_COLUMNS),
        write_batch,
        log.path,
        run_on=run_on,
    )


def append_new_quotes(log: AppendLog, batch_df: DataFrame, batch_id: int) -> None:
    """Append quotes not already in ``log``. Its files are sorted by time, so only the batch's minutes are scanned."""
    spark = batch_df.sparkSession
    if batch_id == 0:
        log.add(distinct_quotes(batch_df), batch_id)
        return
    log.recover(spark)
    with cached(distinct_quotes(batch_df)) as quotes:
        minutes = sorted(
            start
            for (start,) in quotes.select(floor_time("rate_time", MINUTE))
            .distinct()
            .collect()
        )
        existing_df = log.read(
            spark, {start.date().isoformat() for start in minutes}
        ).filter(_time_range_filter(minutes))
        # Even in a large batch most quotes fall within a few seconds, so only those seconds need to be shuffled.
        ticker_seconds_df = (
            with_block(quotes, SECOND).select("ticker", "block").distinct()
        )
        log.add(
            quotes.join(
                prefilter(with_block(existing_df, SECOND), ticker_seconds_df),
                list(QUOTE_COLUMNS),
                "anti",
            ),
            batch_id,
        )


def _time_range_filter(minutes: list[datetime]) -> Column:
    """Build a ``rate_time`` predicate that covers the sorted ``minutes`` with at most ``MAX_RANGES`` ranges."""
    gaps = [
        (before, after)
        for before, after in pairwise(minutes)
        if after - before > MINUTE
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = minutes[:1] + [after for _, after in widest_gaps]
    ends = [before for before, _ in widest_gaps] + minutes[-1:]
    rate_time = col("rate_time")
    predicates = [
        (rate_time >= utc_literal(start)) & (rate_time < utc_literal(end) + MINUTE)
        for start, end in zip(starts, ends)
    ]
    return reduce(operator.or_, predicates, lit(False))
