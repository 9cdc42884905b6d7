"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.session import SMALL_PARTITION_SETTINGS, set_defaults
from quotelake.sources import scratch

log = logging.getLogger(__name__)

# The feed is polled once a minute, so long-running queries trigger at the same interval.
TRIGGER_INTERVAL = "1 minute"


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_path: str,
    *,
    run_on: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``write_batch``.

    The query runs indefinitely if ``run_on`` is set; otherwise it stops after processing the available input.

    After a restart, Spark replays the unfinished batch with the same ID, so ``write_batch`` must be
    idempotent. The checkpoint is stored under ``output_path`` because batch IDs are tied to the data
    written with them, and neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch runs in the query's cloned session, so the caller's session is unaffected.
        set_defaults(batch_df.sparkSession, SMALL_PARTITION_SETTINGS)
        start_time = time.monotonic()
        with scratch.scope():
            write_batch(batch_df, batch_id)
        log.info(
            "Wrote batch %d to %s in %.1f s.",
            batch_id,
            output_path,
            time.monotonic() - start_time,
        )

    trigger = {"processingTime": TRIGGER_INTERVAL} if run_on else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise the first error, if any. A failure doesn't stop the others."""
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            errors.append(error)
    if errors:
        raise errors[0]
