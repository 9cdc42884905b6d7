"""Attribute duplicate quotes to their source: the price service, the producer or the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quotelake.functions.prices import SIDES
from quotelake.functions.times import date_of
from quotelake.operators.distributions import arrival_delay
from quotelake.operators.payloads import validate_records, filter_valid_records


def daily_freshness(responses: DataFrame) -> DataFrame:
    """Count valid responses and new quotes, and measure quote age in seconds, per returned pair and poll date.

    While a market is closed the service keeps returning its last quote, so those polls are redundant.
    A quote counts as new only on the date it was first polled.
    """
    records = responses.select(
        col("polled_at").alias("arrived_at"), col("response_text").alias("payload")
    )
    valid_polls = filter_valid_records(validate_records(records)).withColumn(
        "age", arrival_delay()
    )
    quotes = valid_polls.groupBy(
        "pair", date_of("arrived_at").alias("poll_date"), "rate_time", *SIDES
    ).agg(
        count("*").alias("answers"),
        F.sum("age").alias("total_age"),
        F.max("age").alias("max_age"),
    )
    first_poll_date = F.min("poll_date").over(
        Window.partitionBy("pair", "rate_time", *SIDES)
    )
    by_day = quotes.withColumn("is_new", col("poll_date") == first_poll_date).groupBy(
        "pair", "poll_date"
    )
    return by_day.agg(
        F.sum("answers").alias("valid_answers"),
        count_if("is_new").alias("quote_count"),
        (F.sum("total_age") / F.sum("answers")).alias("mean_age"),
        F.max("max_age").alias("max_age"),
    )


def daily_duplicate_counts(quotes: DataFrame) -> DataFrame:
    """Count valid stream ``deliveries`` per ticker and quote date, split into distinct quotes and duplicates.

    ``put_again`` counts producer duplicates, which have a different sequence number.
    ``delivered_again`` counts stream redeliveries, which have the same sequence number.
    """
    quote_keys = ("ticker", "rate_time", *SIDES)
    per_record = quotes.groupBy(*quote_keys, "sequence_number").agg(
        count("*").alias("deliveries")
    )
    per_quote = per_record.groupBy(*quote_keys).agg(
        count("*").alias("records"), F.sum("deliveries").alias("deliveries")
    )
    return per_quote.groupBy("ticker", date_of("rate_time").alias("trade_date")).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("quote_count"),
        F.sum(col("records") - 1).alias("put_again"),
        F.sum(col("deliveries") - col("records")).alias("delivered_again"),
    )
