"""Producer that publishes poll responses to the quote stream, a landing directory monitored by consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lpad, when

from quotelake.operators.payloads import with_single_line_payload
from quotelake.sources.landing import LandingZone
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.scratch import cached

# The stream's constant partition key and the zero-padded width of its sequence numbers.
PARTITION_KEY = "filler"
SEQUENCE_DIGITS = 24


def publish_responses(
    responses: DataFrame,
    landing: LandingZone,
    quarantine: Quarantine,
    load: str = "publish",
) -> None:
    """Write each unpublished, valid JSON response to ``landing`` as one stream record.

    Error objects are published too, since consumers are responsible for validating prices. Non-JSON
    responses are quarantined under the name given by ``load``.
    """
    is_json = col("payload").isNotNull()
    unpublished = with_single_line_payload(landing.unpublished(responses))
    with cached(
        unpublished.withColumn("response_text", when(~is_json, col("response_text")))
    ) as validated:
        rejects = validated.filter(~is_json).withColumn("reason", lit("not_json"))
        quarantine.put(
            rejects,
            load,
            origin="response_id",
            arrived_at="polled_at",
            content="response_text",
        )
        records = validated.filter(is_json).select(
            lpad(col("response_id").cast("string"), SEQUENCE_DIGITS, "0").alias(
                "sequence_number"
            ),
            lit(PARTITION_KEY).alias("partition_key"),
            col("polled_at").alias("arrived_at"),
            "payload",
            "response_id",
            "price_count",
        )
        landing.put(records)
