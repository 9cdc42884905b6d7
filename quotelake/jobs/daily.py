"""Jobs that load the daily table: nightly loads, backfills and late-data repairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    least,
    lit,
    lower,
    posexplode,
    struct,
    to_json,
    when,
)

from quotelake.functions.prices import METRICS, SIDES
from quotelake.functions.times import DAY, date_of
from quotelake.operators import bars
from quotelake.operators.csv_lines import lines_between, parse_lines
from quotelake.operators.history_quality import repair_history
from quotelake.operators.quotes import TICKER_DAY_KEYS, lower_tickers, with_trade_date
from quotelake.sources.csv_store import is_file_for_day
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.schemas import STORED_PRICE_TYPE
from quotelake.sources.scratch import cached, materialize
from quotelake.sources.table import Table, upsert_by_keys, fits_decimal


def load_yesterday(
    lines: DataFrame, run_date: date, daily: Table, quarantine: Quarantine
) -> DataFrame:
    """Aggregate the files for the day before ``run_date`` and overwrite that date's rows in ``daily``.

    Returns the metrics with tickers in their original case. If there are no valid lines, e.g. because
    the files are missing, the date's existing rows are left unchanged.
    """
    yesterday = run_date - DAY
    load = f"nightly-{yesterday}"
    parsed = _parse_quote_lines(lines.filter(is_file_for_day(yesterday)))
    # Tickers are case-insensitive in the daily table, so aggregate by both the original and the lowercase ticker.
    ticker_variants = posexplode(array("ticker", lower("ticker"))).alias(
        "lowered", "ticker"
    )
    with cached(
        parsed.groupBy(parsed.columns).agg(count("*").alias("copies"))
    ) as deduplicated:
        quarantine.put_lines(deduplicated.filter(col("ticker").isNull()), load)
        quotes = deduplicated.dropna(subset="ticker").select(
            ticker_variants, "rate_time", *SIDES
        )
        metrics = materialize(
            bars.aggregate_bars(quotes, ["lowered", "ticker"])
        ).withColumn("trade_date", lit(yesterday))
    _overwrite_date(metrics.filter(col("lowered") == 1), daily, quarantine, load)
    return metrics.filter(col("lowered") == 0).select(*TICKER_DAY_KEYS, *METRICS)


def backfill(
    lines: DataFrame,
    daily: Table,
    quarantine: Quarantine,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the dates from ``start`` to ``end`` (all by default), based on each line's event time.

    Only lines in that range are parsed, once, and quotes are not shuffled. Existing ticker-days with no input
    lines are preserved. Returns the metrics and ``line_count`` with tickers in their original case.
    """
    parsed = materialize(_parse_quote_lines(lines_between(lines, start, end)))
    quarantine.put_lines(
        parsed.filter(col("ticker").isNull()).withColumn("copies", lit(1)), "backfill"
    )
    quotes = with_trade_date(parsed.dropna(subset="ticker"))
    summaries = materialize(
        bars.daily_summaries(quotes, count("*").alias("line_count"))
    )
    rows, report = _build_daily_rows_and_report(
        bars.get_boundary_quotes(quotes, summaries), summaries
    )
    with cached(rows):
        upsert_days(quarantine_unstorable_days(rows, quarantine, "backfill"), daily)
    return report.select(*TICKER_DAY_KEYS, *METRICS, "line_count")


def _parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into quotes. Invalid lines get a null ticker and retain their ``object_key`` and ``csv_line``."""
    origin = when(col("ticker").isNull(), col("object_key")).alias("object_key")
    quote_columns = ["ticker", col("quote_minute").alias("rate_time"), *SIDES]
    return parse_lines(lines).select(
        *quote_columns, origin, col("corrupt_line").alias("csv_line")
    )


def _is_storable() -> Column:
    return least(*[fits_decimal(col(metric), STORED_PRICE_TYPE) for metric in METRICS])


def quarantine_unstorable_days(
    rows: DataFrame, quarantine: Quarantine, load: str
) -> DataFrame:
    """Return the daily ``rows`` with prices cast to the table's decimal type. Evaluates ``rows`` more than once.

    A ticker-day with any out-of-range price is quarantined instead, so its existing rows are preserved.
    """
    if not (rejects := rows.filter(~_is_storable())).isEmpty():
        origin = concat_ws("/", *TICKER_DAY_KEYS)
        content = to_json(struct(*METRICS))
        quarantine.put(
            rejects,
            load,
            origin=origin,
            content=content,
            reason=lit("price_out_of_range"),
        )
    return rows.filter(_is_storable()).select(
        *TICKER_DAY_KEYS, *[col(metric).cast(STORED_PRICE_TYPE) for metric in METRICS]
    )


def _build_daily_rows_and_report(
    boundary_quotes: DataFrame, summaries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the summarized days' metrics by lowercase ticker for the table and by original ticker for the report.

    Tickers are case-insensitive in the daily table, so the two results can differ.
    """
    candidates = materialize(bars.deciding_quotes(boundary_quotes, summaries))
    report = bars.bars_from_candidates(candidates).join(
        summaries.drop(*bars.EXTREME_COLUMNS), list(TICKER_DAY_KEYS)
    )
    return bars.bars_from_candidates(lower_tickers(candidates)), report


def _overwrite_date(
    daily_bars: DataFrame, daily: Table, quarantine: Quarantine, load: str
) -> None:
    """Overwrite a date's rows with ``daily_bars``, preserving the existing rows of quarantined ticker-days."""
    if (
        daily.partition_by == ("trade_date",)
        and daily_bars.filter(~_is_storable()).isEmpty()
    ):
        daily.replace_partitions(daily_bars)
        return

    def merge_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
        preserved = stored.join(
            daily_bars.filter(~_is_storable()), list(TICKER_DAY_KEYS), "semi"
        )
        return upsert_by_keys("trade_date")(stored, updates).unionByName(preserved)

    daily.merge(quarantine_unstorable_days(daily_bars, quarantine, load), merge_rows)


def upsert_days(rows: DataFrame, daily: Table) -> None:
    """Upsert ``rows`` by lowercase ticker and trade date, leaving other tickers unchanged."""
    daily.merge(lower_tickers(rows), upsert_by_keys(*TICKER_DAY_KEYS))


def upsert_from_quotes(
    quotes: DataFrame, daily: Table, quarantine: Quarantine
) -> DataFrame:
    """Recompute every ticker-day in ``quotes`` and upsert it into ``daily``.

    Returns those ticker-days with an ``outcome`` of ``replaced`` or ``inserted``.
    """
    spark = quotes.sparkSession
    updates = quarantine_unstorable_days(
        materialize(bars.daily_bars(lower_tickers(quotes))), quarantine, "upsert-daily"
    )
    daily.recover(spark)
    stored_keys = (
        daily.read(spark, daily.partitions_of(updates))
        .select(*TICKER_DAY_KEYS)
        .distinct()
    )
    joined = updates.join(
        stored_keys.withColumn("outcome", lit("replaced")),
        list(TICKER_DAY_KEYS),
        "left",
    )
    outcomes = materialize(
        joined.select(
            *TICKER_DAY_KEYS, coalesce("outcome", lit("inserted")).alias("outcome")
        )
    )
    upsert_days(updates, daily)
    return outcomes


def repair_late_days(
    quotes: DataFrame, daily: Table, quarantine: Quarantine
) -> DataFrame:
    """Recompute ticker-days with quotes that arrived after the trade date and were missed by the nightly job.

    Returns those ticker-days with their metrics, late row count and latest arrival time.
    """
    late_arrival = when(date_of("arrived_at") > col("trade_date"), col("arrived_at"))
    late_aggs = count(late_arrival).alias("late_rows"), F.max(late_arrival).alias(
        "last_arrival"
    )
    needs_repair = (
        F.sum("late_rows").over(Window.partitionBy(lower("ticker"), "trade_date")) > 0
    )
    summaries = materialize(
        bars.daily_summaries(with_trade_date(quotes), *late_aggs)
        .withColumn("is_due", needs_repair)
        .filter("is_due")
    )
    rows, report = _build_daily_rows_and_report(
        bars.get_boundary_quotes(quotes, summaries), summaries
    )
    with cached(rows):
        upsert_days(quarantine_unstorable_days(rows, quarantine, "repair-late"), daily)
    return report.filter(col("late_rows") > 0).select(
        *TICKER_DAY_KEYS, "late_rows", "last_arrival", *METRICS
    )


def repair_stored_days(spark: SparkSession, daily: Table) -> DataFrame:
    """Replace each duplicated or invalid ticker-day with one consistent row and return the repaired rows."""
    daily.recover(spark)
    repaired = materialize(
        repair_history(daily.read(spark)).filter(col("outcome") != "sound")
    )
    daily.merge(repaired, upsert_by_keys(*TICKER_DAY_KEYS))
    return repaired
