"""Move daily files that charts and nightly jobs no longer need from the CSV store to cold storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    least,
    lit,
    lower,
    substring_index,
    when,
)

from quotelake.functions.prices import METRICS
from quotelake.functions.times import DAY
from quotelake.operators.joins import broadcast_if_small
from quotelake.sources.csv_store import CsvStore, file_date
from quotelake.sources.scratch import materialize
from quotelake.sources.table import Table


def archive_expired_files(
    store: CsvStore, cold_table: Table, history: DataFrame, run_date: date
) -> DataFrame:
    """Archive daily files older than yesterday whose (ticker, date) has complete prices in ``history``.

    Each file piece is copied to ``cold_table`` and removed from ``store`` only after the copy's line count and
    checksum match, so the job is safe to retry after a failure at any step. Returns one row per object key in either
    store, with its ``outcome`` (``unknown``, ``recent``, ``not_loaded`` or ``retired``) and its line count in each.
    """
    spark = history.sparkSession
    cold_table.recover(spark)
    lines = store.read_lines(spark)
    expired = materialize(
        _with_outcome(_summarize_pieces(lines), history, run_date).filter(
            col("outcome") == "retired"
        )
    )
    partition_dates = cold_table.partitions_of(expired)

    missing = materialize(
        expired.join(
            cold_table.read(spark, partition_dates).select("piece").distinct(),
            "piece",
            "anti",
        )
    )
    cold_table.append(
        lines.join(broadcast_if_small(missing.select("piece")), "piece", "semi")
    )
    cold_summary = _summarize_pieces(cold_table.read(spark, partition_dates))
    store.retire(expired.join(cold_summary, cold_summary.columns, "semi"))

    live_keys, cold_keys = (
        df.select("object_key")
        for df in (store.read_lines(spark), cold_table.read(spark))
    )
    all_keys = live_keys.withColumn("is_live", lit(True)).union(
        cold_keys.withColumn("is_live", lit(False))
    )
    line_counts = count_if("is_live").alias("live_lines"), count_if(
        ~col("is_live")
    ).alias("cold_lines")
    report = _with_outcome(
        all_keys.groupBy("object_key").agg(*line_counts), history, run_date
    )
    return report.select(
        "object_key", "file_date", "outcome", "live_lines", "cold_lines"
    )


def _summarize_pieces(lines: DataFrame) -> DataFrame:
    checksum = F.sum(crc32(col("csv_line").cast("binary"))).alias("checksum")
    return lines.groupBy("object_key", "piece").agg(count("*").alias("lines"), checksum)


def _with_outcome(df: DataFrame, history: DataFrame, run_date: date) -> DataFrame:
    is_complete = least(*[coalesce(col(metric) > 0, lit(False)) for metric in METRICS])
    loaded_days = (
        history.filter(is_complete)
        .select(lower("ticker"), "trade_date", lit(True))
        .distinct()
    )
    ticker_days = df.withColumns(
        {
            "ticker": lower(substring_index("object_key", "/", 1)),
            "file_date": file_date(),
        }
    )
    outcome = (
        when(col("file_date").isNull(), "unknown")
        .when(col("file_date") >= lit(run_date - DAY), "recent")
        .when(col("is_loaded"), "retired")
        .otherwise("not_loaded")
    )
    joined = ticker_days.join(
        loaded_days.toDF("ticker", "file_date", "is_loaded"),
        ["ticker", "file_date"],
        "left",
    )
    return joined.withColumn("outcome", outcome)
