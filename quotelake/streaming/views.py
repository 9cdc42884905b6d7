"""Incrementally maintained streaming views that accept arbitrarily late data.

A watermark would drop late rows, and without one Spark's aggregation state would grow unbounded. Each view
therefore stores partial aggregates in its own table. A batch is aggregated and appended, so its cost is
independent of the table size. Partial aggregates are merged on read and when the log compacts an era.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    pmod,
    struct,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.prices import SIDES, mid_price
from quotelake.functions.times import HOUR, MINUTE, date_of, floor_time
from quotelake.operators.blocks import with_block
from quotelake.operators.joins import broadcast_if_small
from quotelake.operators.payloads import answer_kinds
from quotelake.operators.quotes import (
    TICKER_DAY_KEYS,
    TICKER_MINUTE_KEYS,
    ColumnAggregators,
    aggregate_by_keys,
    upper_tickers,
    usable_quotes,
    with_minute,
    with_trade_date,
)
from quotelake.sources.log import AppendLog
from quotelake.sources.schemas import POLL_RESPONSES, QUOTE, USD_QUOTES
from quotelake.sources.scratch import cached, materialize
from quotelake.sources.table import Table, upsert_by_keys
from quotelake.streaming.runner import start_foreach_batch

Transform = Callable[[DataFrame], DataFrame]
# Lookup tables are reloaded for each batch, so a running query picks up writes from other jobs.
Reader = Callable[[SparkSession], DataFrame]

# The latest-quotes table has one row per ticker and no date to partition by, so it uses hash buckets.
TICKER_BUCKETS = 8


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class LiveView:
    """A streaming view backed by an append log of partial aggregates.

    ``prepare`` transforms the input stream. ``measure`` adds the grouping columns (``keys``) and the columns to
    aggregate (``merges``) to each batch. ``present`` converts the merged aggregates into the final output.
    """

    table: AppendLog
    keys: tuple[str, ...]
    merges: ColumnAggregators
    measure: Transform = _identity
    present: Transform = _identity
    prepare: Transform = usable_quotes
    source_schema: str = USD_QUOTES

    def start(self, stream_df: DataFrame, *, run_on: bool = False) -> StreamingQuery:
        return start_foreach_batch(
            self.prepare(stream_df), self.update, self.table.path, run_on=run_on
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self._add_up(self.measure(batch_df)), batch_id, self._add_up)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.present(self._add_up(self.table.read(spark)))

    def _add_up(self, rows: DataFrame) -> DataFrame:
        return aggregate_by_keys(rows, self.keys, self.merges)


@dataclass(frozen=True)
class LatestQuoteView:
    """A view of the latest quote per ticker. With one row per ticker, it fits in Spark's state store."""

    table: Table
    read_instruments: Reader
    source_schema: str = USD_QUOTES

    def start(self, quotes: DataFrame, *, run_on: bool = False) -> StreamingQuery:
        latest_df = (
            usable_quotes(quotes)
            .groupBy("ticker")
            .agg(F.max(struct("rate_time", *SIDES)).alias("quote"))
        )
        updates_df = latest_df.select("ticker", "quote.*")
        return start_foreach_batch(
            updates_df,
            self.update,
            self.table.path,
            run_on=run_on,
            output_mode="update",
        )

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        display_names_df = aggregate_by_keys(
            self.read_instruments(updates_df.sparkSession),
            ["ticker"],
            {"display_name": F.min},
        )
        with cached(updates_df.join(display_names_df, "ticker", "left")) as enriched_df:
            self.table.merge(enriched_df, upsert_by_keys("ticker"), f"batch-{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(
            "ticker", "display_name", "rate_time", *SIDES
        )


def create_date_partitioned_log(
    path: str, schema: str, time_column: str, sort_by: str = "ticker"
) -> AppendLog:
    return AppendLog(
        path,
        f"{schema}, date date, era bigint",
        ("date", "era"),
        (sort_by,),
        {"date": date_of(time_column)},
    )


def _lit_one() -> Column:
    return lit(1).cast("bigint")


def minute_means(path: str) -> LiveView:
    """Build a view of the mean bid and ask per ticker and minute, including duplicate quotes."""
    aggregators = dict.fromkeys(("bid_sum", "ask_sum", "row_count"), F.sum)

    def add_measures(quotes: DataFrame) -> DataFrame:
        return with_minute(quotes).withColumns(
            {"bid_sum": col("bid"), "ask_sum": col("ask"), "row_count": _lit_one()}
        )

    def compute_means(totals_df: DataFrame) -> DataFrame:
        means = [(col(f"{side}_sum") / col("row_count")).alias(side) for side in SIDES]
        return totals_df.select(*TICKER_MINUTE_KEYS, *means, "row_count")

    schema = "ticker string, quote_minute timestamp_ntz, bid_sum double, ask_sum double, row_count bigint"
    return LiveView(
        create_date_partitioned_log(path, schema, "quote_minute"),
        TICKER_MINUTE_KEYS,
        aggregators,
        add_measures,
        compute_means,
    )


def euro_rates(path: str) -> LiveView:
    """Build a view of USD and EUR mid prices per ticker and minute. A late EUR quote revises the whole minute."""
    aggregators = dict.fromkeys(("mid_sum", "row_count"), F.sum)
    is_euro = col("ticker") == "EUR"

    def add_measures(quotes: DataFrame) -> DataFrame:
        return with_minute(quotes).withColumns(
            {"mid_sum": mid_price(), "row_count": _lit_one()}
        )

    def compute_euro_rates(totals_df: DataFrame) -> DataFrame:
        mids_df = totals_df.withColumn("usd_mid", col("mid_sum") / col("row_count"))
        euro_df = mids_df.filter(is_euro).select(
            "quote_minute", col("usd_mid").alias("euro_mid")
        )
        euro_rate = (col("usd_mid") / col("euro_mid")).alias("euro_rate")
        return (
            mids_df.filter(~is_euro)
            .join(euro_df, "quote_minute")
            .select(*TICKER_MINUTE_KEYS, "usd_mid", euro_rate)
        )

    schema = (
        "ticker string, quote_minute timestamp_ntz, mid_sum double, row_count bigint"
    )
    return LiveView(
        create_date_partitioned_log(path, schema, "quote_minute"),
        TICKER_MINUTE_KEYS,
        aggregators,
        add_measures,
        compute_euro_rates,
    )


def sliding_summaries(path: str, hours: int = 24) -> LiveView:
    """Build a view of per-ticker aggregates over sliding windows of ``hours`` hours, starting on each hour.

    Quotes are pre-aggregated by hour, so only the hourly rows are replicated across overlapping windows.
    """
    aggregators = {
        "row_count": F.sum,
        "max_bid": F.max,
        "min_bid": F.min,
        "mid_sum": F.sum,
    }

    def add_measures(quotes: DataFrame) -> DataFrame:
        measures = {
            "row_count": _lit_one(),
            "max_bid": col("bid"),
            "min_bid": col("bid"),
            "mid_sum": mid_price(),
        }
        hourly_df = aggregate_by_keys(
            with_block(quotes, HOUR).withColumns(measures),
            ("ticker", "block"),
            aggregators,
        )
        return hourly_df.withColumn(
            "window_start", window("block", f"{hours} hours", "1 hour").start
        )

    def compute_mean_mid(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("mean_mid", col("mid_sum") / col("row_count")).drop(
            "mid_sum"
        )

    schema = "ticker string, window_start timestamp_ntz, row_count bigint, max_bid double, min_bid double, mid_sum double"
    return LiveView(
        create_date_partitioned_log(path, schema, "window_start"),
        ("ticker", "window_start"),
        aggregators,
        add_measures,
        compute_mean_mid,
    )


def latest_quotes(path: str, read_instruments: Reader) -> LatestQuoteView:
    """Build a view of each ticker's latest quote, enriched with its display name."""
    derived_columns = {"bucket": pmod(xxhash64("ticker"), lit(TICKER_BUCKETS))}
    table = Table(
        path,
        f"{QUOTE}, display_name string, bucket int",
        ("bucket",),
        ("ticker",),
        derived_columns,
    )
    return LatestQuoteView(table, read_instruments)


def range_breakouts(
    path: str, read_history: Reader, lower: float = 0.9995, upper: float = 1.0005
) -> LiveView:
    """Build a view of bid breakouts from the previous day's stored range: one alert per ticker, day and direction."""
    bid = col("bid")
    is_upward = col("direction") == "up"

    def aggregate_extreme(column_name: str) -> Column:
        return when(is_upward, F.max(column_name)).otherwise(F.min(column_name))

    aggregators = {
        "limit_price": aggregate_extreme,
        "first_time": F.min,
        "furthest_bid": aggregate_extreme,
    }

    def read_previous_day_ranges(dated_df: DataFrame) -> DataFrame:
        # Collect the batch's few dates into a list so the scan can prune partitions and skip row groups.
        previous_dates = [
            day
            for (day,) in dated_df.select(date_sub("trade_date", 1))
            .distinct()
            .collect()
        ]
        history_df = upper_tickers(read_history(dated_df.sparkSession)).filter(
            col("trade_date").isin(previous_dates)
        )
        return history_df.groupBy(
            "ticker", date_add("trade_date", 1).alias("trade_date")
        ).agg(
            F.max(when(col("max_bid") > 0, col("max_bid")))
            .cast("double")
            .alias("high"),
            F.min(when(col("min_bid") > 0, col("min_bid"))).cast("double").alias("low"),
        )

    def detect_breakouts(quotes: DataFrame) -> DataFrame:
        dated_df = with_trade_date(upper_tickers(quotes))
        directions = array(
            when(bid > upper * col("high"), "up"),
            when(bid < lower * col("low"), "down"),
        )
        ranges_df = broadcast_if_small(materialize(read_previous_day_ranges(dated_df)))
        flagged_df = dated_df.join(ranges_df, list(TICKER_DAY_KEYS)).withColumn(
            "direction", explode(directions)
        )
        limit_price = when(is_upward, col("high")).otherwise(col("low"))
        measures = {
            "limit_price": limit_price,
            "first_time": col("rate_time"),
            "furthest_bid": bid,
        }
        return flagged_df.dropna(subset="direction").withColumns(measures)

    schema = (
        "ticker string, trade_date date, direction string, "
        "limit_price double, first_time timestamp_ntz, furthest_bid double"
    )
    return LiveView(
        create_date_partitioned_log(path, schema, "trade_date"),
        (*TICKER_DAY_KEYS, "direction"),
        aggregators,
        detect_breakouts,
    )


def quote_sessions(path: str, silence: timedelta = 30 * MINUTE) -> LiveView:
    """Build a view of per-ticker quote sessions, split by inactivity gaps longer than ``silence``.

    Quotes within a time block of that length always share a session, so aggregates are stored per block. A block
    continues the session if its first quote is within ``silence`` of the previous block's last quote.
    """
    aggregators = {
        "session_start": F.min,
        "session_end": F.max,
        "row_count": F.sum,
        "min_bid": F.min,
        "max_bid": F.max,
    }

    def add_measures(quotes: DataFrame) -> DataFrame:
        rate_time, bid = col("rate_time"), col("bid")
        measures = {
            "session_start": rate_time,
            "session_end": rate_time,
            "row_count": _lit_one(),
            "min_bid": bid,
            "max_bid": bid,
        }
        return with_block(quotes, silence).withColumns(measures)

    def sessionize(blocks_df: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("block")
        is_new_session = col("session_start") - lag("session_end").over(
            ticker_window
        ) > lit(silence)
        sessionized_df = blocks_df.withColumn("opens", is_new_session).withColumn(
            "session", count_if("opens").over(ticker_window)
        )
        return aggregate_by_keys(
            sessionized_df, ("ticker", "session"), aggregators
        ).drop("session")

    schema = (
        "ticker string, block timestamp_ntz, session_start timestamp_ntz, session_end timestamp_ntz, "
        "row_count bigint, min_bid double, max_bid double"
    )
    return LiveView(
        create_date_partitioned_log(path, schema, "block"),
        ("ticker", "block"),
        aggregators,
        add_measures,
        sessionize,
    )


def poll_health(path: str) -> LiveView:
    """Build a view counting the price service's ``priced``, ``refused`` and ``broken`` responses per pair and hour."""
    response_kinds = ("priced", "refused", "broken")
    aggregators = dict.fromkeys(("polls", *response_kinds), F.sum)

    def add_measures(responses: DataFrame) -> DataFrame:
        counts = {
            "polls": _lit_one(),
            **{kind: (col("kind") == kind).cast("bigint") for kind in response_kinds},
        }
        return responses.withColumn(
            "hour_start", floor_time("polled_at", HOUR)
        ).withColumns(counts)

    schema = "pair string, hour_start timestamp_ntz, polls bigint, priced bigint, refused bigint, broken bigint"
    table = create_date_partitioned_log(path, schema, "hour_start", "pair")
    return LiveView(
        table,
        ("pair", "hour_start"),
        aggregators,
        add_measures,
        prepare=answer_kinds,
        source_schema=POLL_RESPONSES,
    )
