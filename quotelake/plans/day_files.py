"""Queries on the CSV store's daily files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.times import PACIFIC
from quotelake.jobs import compaction, daily, retirement
from quotelake.operators.charts import minute_series
from quotelake.operators.csv_lines import parse_lines
from quotelake.plans import inputs
from quotelake.sources.lake import Lake


def read_quotes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV store into typed columns, skipping empty lines and keeping malformed ones in ``corrupt_line``."""
    return parse_lines(
        inputs.csv_lines(spark, data_dir).filter(col("csv_line") != "")
    ).drop("csv_line")


def minute_mean(spark: SparkSession, data_dir: str, zone: str = PACIFIC) -> DataFrame:
    """Compute the mean bid and ask per ticker and minute from the CSV store, in time order, with local time."""
    return minute_series(inputs.csv_quotes(spark, data_dir), zone).withColumnRenamed(
        "row_count", "line_count"
    )


def daily_metrics_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = date(2015, 11, 4)
) -> DataFrame:
    """Run the nightly job, which loads the daily table from the files for the day before ``run_date``."""
    lake = Lake.scratch(spark)
    lines = inputs.csv_lines(spark, data_dir)
    return daily.load_yesterday(lines, run_date, lake.daily(spark), lake.quarantine)


def daily_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the daily table from the CSV store, optionally limited to dates from ``first`` to ``last``."""
    lake = Lake.scratch(spark)
    lines = inputs.csv_lines(spark, data_dir)
    return daily.backfill(lines, lake.daily(spark), lake.quarantine, first, last)


def compact_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each daily file without duplicate or malformed lines, and report the counts dropped per file."""
    lake = Lake.scratch(spark)
    lines = inputs.csv_lines(spark, data_dir)
    return compaction.compact_files(lines, lake.store, lake.quarantine)


def retire_day_files(
    spark: SparkSession, data_dir: str, run_date: date = date(2015, 11, 4)
) -> DataFrame:
    """Move expired, already loaded files from a copy of the CSV store to cold storage; report each file's outcome."""
    lake = Lake.scratch(spark)
    lake.store.write_files(inputs.storable_lines(spark, data_dir), order=())
    return retirement.archive_expired_files(
        lake.store, lake.cold_store, inputs.history(spark, data_dir), run_date
    )
