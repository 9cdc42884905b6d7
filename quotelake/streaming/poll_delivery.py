"""Match poll responses to quote stream records, regardless of which arrives first.

A stream-stream join would need either a watermark or unbounded state for both streams. Instead, both are
appended to a single log keyed by quote and joined at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quotelake.operators.payloads import validate_records, filter_valid_records
from quotelake.streaming.views import LiveView, create_date_partitioned_log

PAIR_QUOTE_COLUMNS = ("pair", "rate_time", "bid", "ask")


def union_payload_streams(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Union both payload streams. Each row has either a ``response_id``, or a ``sequence_number`` and arrival time."""
    polled_df = responses.select("response_id", col("response_text").alias("payload"))
    return polled_df.unionByName(
        records.select("sequence_number", "arrived_at", "payload"),
        allowMissingColumns=True,
    )


def polled_quotes(path: str) -> LiveView:
    """Build a view of valid poll responses with the count and earliest arrival of their matching records.

    The view consumes the output of :func:`union_payload_streams`.
    """

    def parse_valid_payloads(payloads: DataFrame) -> DataFrame:
        return filter_valid_records(validate_records(payloads)).drop("payload")

    def join_deliveries(log_df: DataFrame) -> DataFrame:
        is_response = col("response_id").isNotNull()
        agg_exprs = count("*").alias("records"), F.min("arrived_at").alias(
            "first_arrival"
        )
        deliveries_df = (
            log_df.filter(~is_response).groupBy(*PAIR_QUOTE_COLUMNS).agg(*agg_exprs)
        )
        joined_df = (
            log_df.filter(is_response)
            .join(deliveries_df, list(PAIR_QUOTE_COLUMNS), "left")
            .withColumnRenamed("pair", "instrument")
        )
        record_count = coalesce("records", lit(0)).alias("record_count")
        return joined_df.select(
            "response_id", "instrument", "rate_time", record_count, "first_arrival"
        )

    schema = (
        "pair string, rate_time timestamp_ntz, bid double, ask double, "
        "response_id bigint, sequence_number string, arrived_at timestamp_ntz"
    )
    table = create_date_partitioned_log(path, schema, "rate_time", "pair")
    keys = (*PAIR_QUOTE_COLUMNS, "response_id", "sequence_number")
    return LiveView(
        table,
        keys,
        {"arrived_at": F.min},
        present=join_deliveries,
        prepare=parse_valid_payloads,
    )
