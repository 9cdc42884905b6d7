"""The quarantine table, where every job writes its rejected input."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quotelake.sources import files
from quotelake.sources.readers import empty_dataframe
from quotelake.sources.scratch import cached
from quotelake.sources.table import Table

REJECT_SCHEMA = "origin string, arrived_at timestamp_ntz, content string, reason string, copies bigint"
SCHEMA = f"{REJECT_SCHEMA}, load string"


@dataclass(frozen=True)
class Quarantine:
    """An append-only table of rejected input and rejection reasons, partitioned by load.

    ``origin`` identifies the source of the content, such as a sequence number or a file. Duplicate rejects
    are counted in ``copies``. Rerunning a load appends only the rejects it hasn't already quarantined.
    """

    path: str

    def put(
        self,
        rejects: DataFrame,
        load: str,
        *,
        origin: Column | str,
        content: Column | str,
        reason: Column | str = "reason",
        arrived_at: Column | str | None = None,
        copies: str | None = None,
    ) -> None:
        """Write ``rejects`` to the partition for ``load``; keyword arguments map columns to the quarantine schema."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load):
            raise ValueError(
                f"A load's name may hold letters, digits, dots, dashes and underscores: {load!r}"
            )
        spark = rejects.sparkSession
        load_table = Table(f"{self.path}/load={load}", REJECT_SCHEMA, ())
        arrival_time = lit(None) if arrived_at is None else arrived_at
        reject_struct = struct(
            origin, arrival_time, content, reason, copies or lit(1)
        ).cast(f"struct<{REJECT_SCHEMA}>")
        rows = rejects.select(reject_struct.alias("reject")).select("reject.*")
        if files.exists(spark, load_table.path):
            load_table.recover(spark)
            count_deltas = _aggregate_rejects(
                rows.union(load_table.read(spark).withColumn("copies", -col("copies")))
            )
            with cached(count_deltas.filter(col("copies") > 0)) as new_rejects:
                if not new_rejects.isEmpty():
                    load_table.append(new_rejects)
        else:
            # Each dynamic partition overwrite has its own staging folder, so jobs can write concurrently.
            writer = (
                _aggregate_rejects(rows)
                .withColumn("load", lit(load))
                .write.partitionBy("load")
            )
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self.path)

    def put_records(self, validated_records: DataFrame, load: str) -> None:
        """Quarantine the stream records in ``validated_records`` that have a rejection reason."""
        rejects = validated_records.filter(col("reason").isNotNull())
        self.put(
            rejects,
            load,
            origin="sequence_number",
            arrived_at="arrived_at",
            content="payload",
        )

    def put_lines(self, bad_lines: DataFrame, load: str) -> None:
        """Quarantine CSV lines that couldn't be parsed as quotes, each with its ``copies`` count."""
        self.put(
            bad_lines,
            load,
            origin="object_key",
            content="csv_line",
            reason=lit("bad_line"),
            copies="copies",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, SCHEMA)
        return spark.read.schema(SCHEMA).parquet(self.path)


def _aggregate_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("origin", "arrived_at", "content", "reason").agg(
        F.sum("copies").alias("copies")
    )
