"""Registry of live tables by name. Each is stored in the lake directory of the same name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources import schemas
from quotelake.sources.instruments import listed_instruments
from quotelake.sources.lake import Lake
from quotelake.sources.table import Table
from quotelake.streaming import daily, dedup, views
from quotelake.streaming.poll_delivery import polled_quotes


@dataclass(frozen=True)
class StreamedTable:
    """A table that is read without transformation, paired with the function that starts its streaming query."""

    table: Table
    start_stream: Callable[..., StreamingQuery]
    source_schema: str = schemas.USD_QUOTES

    def start(self, stream_df: DataFrame, *, run_on: bool = False) -> StreamingQuery:
        return self.start_stream(stream_df, self.table, run_on=run_on)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


LiveTable = StreamedTable | views.LiveView | views.LatestQuoteView


def _range_breakouts(lake: Lake, name: str) -> views.LiveView:
    return views.range_breakouts(
        lake.path(name), lambda spark: lake.daily(spark).read(spark)
    )


LIVE_TABLES: dict[str, Callable[[Lake, str], LiveTable]] = {
    "daily_metrics": lambda lake, name: StreamedTable(
        lake.live_daily(name), daily.start_daily_metrics
    ),
    "distinct_quotes": lambda lake, name: StreamedTable(
        lake.quote_log(name), dedup.start_dedup
    ),
    "minute_means": lambda lake, name: views.minute_means(lake.path(name)),
    "euro_rates": lambda lake, name: views.euro_rates(lake.path(name)),
    "sliding_summaries": lambda lake, name: views.sliding_summaries(lake.path(name)),
    "latest_quotes": lambda lake, name: views.latest_quotes(
        lake.path(name), listed_instruments
    ),
    "range_breakouts": _range_breakouts,
    "quote_sessions": lambda lake, name: views.quote_sessions(lake.path(name)),
    "poll_health": lambda lake, name: views.poll_health(lake.path(name)),
}
# These live tables consume raw stream records, so each has its own command.
RECORD_TABLES: dict[str, Callable[[Lake, str], Table | views.LiveView]] = {
    "delivered_daily": Lake.live_daily,
    "polled_quotes": lambda lake, name: polled_quotes(lake.path(name)),
}


def get_live_table(lake: Lake, name: str) -> LiveTable:
    return LIVE_TABLES[name](lake, name)


def read_live_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return (LIVE_TABLES | RECORD_TABLES)[name](lake, name).read(spark)
