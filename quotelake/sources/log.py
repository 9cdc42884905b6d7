"""An append-only table for streaming writes, whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotelake.sources.table import Table


@dataclass(frozen=True)
class AppendLog(Table):
    """A table partitioned by date and ``era``, a group of consecutive batches (an hour at one batch per minute).

    Each batch appends files. The last batch of an era compacts that era's files, so every row is rewritten
    once, regardless of the size of its date partition or how late it arrived.
    """

    batches_per_era: int = 60

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch idempotently. On compaction, ``aggregate_fn`` may reduce each date to fewer equivalent rows."""
        spark, (era, batch_index) = rows.sparkSession, divmod(
            batch_id, self.batches_per_era
        )
        self.append(rows.withColumn("era", lit(era)), f"batch-{batch_id}")
        if batch_index == self.batches_per_era - 1:
            era_rows = self.read_folders(spark, f"{self.partition_by[0]}=*/era={era}")
            self.rewrite(
                (aggregate_fn(era_rows) if aggregate_fn else era_rows).withColumn(
                    "era", lit(era)
                )
            )
