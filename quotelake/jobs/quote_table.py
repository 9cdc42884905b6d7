"""Jobs that maintain the typed quote table, which holds one quote per ticker and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, to_json, when

from quotelake.functions.prices import SIDES, is_usable_quote
from quotelake.operators.joins import fits_broadcast
from quotelake.operators.payloads import (
    validate_records,
    to_usd_quotes,
    drop_valid_payloads,
)
from quotelake.operators.quotes import QUOTE_COLUMNS, usable_quotes
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.scratch import cached
from quotelake.sources.table import Table

QUOTE_KEY_COLUMNS = ["rate_time", "ticker"]


def import_quotes(
    quotes: DataFrame, table: Table, quarantine: Quarantine, load: str = "import-quotes"
) -> None:
    """Validate ``quotes``, merge the valid rows into ``table`` and quarantine the rest as JSON."""
    quarantine.put(
        quotes.filter(~coalesce(is_usable_quote(), lit(False))),
        load,
        origin="ticker",
        arrived_at="arrived_at",
        content=to_json(
            struct(col("rate_time").cast("string").alias("rate_time"), *SIDES)
        ),
        reason=when(col("rate_time").isNull(), "bad_time").otherwise("bad_price"),
    )
    table.merge(usable_quotes(quotes), _merge_imported_quotes)


def merge_records(
    records: DataFrame,
    table: Table,
    quarantine: Quarantine,
    load: str = "merge-records",
) -> None:
    """Upsert the valid stream records into ``table``, rewriting only the affected date partitions."""
    with cached(drop_valid_payloads(validate_records(records))) as validated:
        quarantine.put_records(validated, load)
        table.merge(to_usd_quotes(validated), _upsert)


def merge_latest_quotes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the latest arrival per ticker and timestamp; ties prefer the stored quote, then the highest price."""
    columns = (*QUOTE_COLUMNS, "arrived_at")
    combined = stored.select(*columns, lit(True).alias("is_stored")).union(
        new.select(*columns, lit(False))
    )
    latest = combined.groupBy(*QUOTE_KEY_COLUMNS).agg(
        F.max(struct("arrived_at", "is_stored", *SIDES)).alias("winner"),
        F.max("is_stored").alias("was_stored"),
    )
    outcome = (
        when(col("is_stored"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest.select(*QUOTE_KEY_COLUMNS, "was_stored", "winner.*").select(
        *columns, outcome.alias("outcome")
    )


def _merge_imported_quotes(stored: DataFrame, imported: DataFrame) -> DataFrame:
    return merge_latest_quotes(
        stored.unionByName(imported, allowMissingColumns=True),
        new=stored.filter(lit(False)),
    )


def _upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Like :func:`merge_latest_quotes`, but avoid shuffling unmatched stored quotes if ``new`` can be broadcast."""
    if not fits_broadcast(new):
        return merge_latest_quotes(stored, new)
    matched, unmatched = (
        stored.join(broadcast(new.select(*QUOTE_KEY_COLUMNS)), QUOTE_KEY_COLUMNS, how)
        for how in ("semi", "anti")
    )
    return merge_latest_quotes(matched, new).unionByName(
        unmatched.withColumn("outcome", lit("kept"))
    )
