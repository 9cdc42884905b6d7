"""Input readers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators.csv_lines import quotes_of_lines
from quotelake.operators.payloads import validate_records, to_usd_quotes
from quotelake.operators.quotes import usable_quotes
from quotelake.sources.readers import read_table


def stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the quote table."""
    return usable_quotes(read_table(spark, data_dir, "usd_quotes"))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def storable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines writable as single text lines (non-empty, no line breaks), including malformed ones."""
    return csv_lines(spark, data_dir).filter(col("csv_line").rlike(r"\A[^\r\n]+\z"))


def csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the CSV store as quotes."""
    return quotes_of_lines(csv_lines(spark, data_dir))


def delivered_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stream records as USD quotes."""
    return to_usd_quotes(
        validate_records(read_table(spark, data_dir, "stream_records"))
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_requests")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")
