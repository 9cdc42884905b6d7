"""File-based landing zone for the quote stream: the producer writes files and consumers watch for them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelake.sources import files, schemas
from quotelake.sources.readers import empty_dataframe, stream_folder

SCHEMA = f"{schemas.STREAM_RECORDS}, response_id bigint, price_count int"


@dataclass(frozen=True)
class LandingZone:
    """Stream records stored as Parquet files, each with the ID of its source response."""

    path: str

    def put(self, records: DataFrame) -> None:
        """Write ``records`` to a new subfolder; reusing one could commit leftover files from a failed write."""
        records.write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, SCHEMA)
        return spark.read.schema(SCHEMA).parquet(self.path, recursiveFileLookup=True)

    def unpublished(self, responses: DataFrame) -> DataFrame:
        """Return the ``responses`` with no record in the landing zone. Files outside their ID range are skipped."""
        spark = responses.sparkSession
        if not files.exists(spark, self.path):
            return responses
        min_id, max_id = responses.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        published = self.read(spark).filter(col("response_id").between(min_id, max_id))
        return responses.join(published, "response_id", "anti")

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream records as they arrive. Consumers may start before the producer's first write."""
        files.make_folder(spark, self.path)
        return stream_folder(
            spark,
            self.path,
            schemas.STREAM_RECORDS,
            files_per_batch,
            recursiveFileLookup=True,
        )
