"""The raw archive: unmodified stream records as JSON Lines, partitioned by arrival date."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    make_date,
    regexp_extract,
    split,
    substring_index,
)

from quotelake.functions.times import (
    date_partition_columns,
    epoch_seconds,
    from_epoch_seconds,
)
from quotelake.session import shuffle_partitions
from quotelake.sources import files, schemas
from quotelake.sources.readers import empty_dataframe
from quotelake.sources.table import write_partitions

# The JSON fields of an archive line.
LINE_SCHEMA = "Data string, PartitionKey string, SequenceNumber string, ApproximateArrivalTimestamp decimal(18,6)"
PARTITION_COLUMNS = ("year", "month", "day", "part")
DATED_KEY_PATTERN = r"\A(?:year=)?(\d{4})/(?:month=)?(\d\d)/(?:day=)?(\d\d)/"


def explode_object_lines(objects: DataFrame) -> DataFrame:
    """Explode whole archive objects into one row per line, with ``object_key`` and ``line`` columns.

    Object sizes are heavily skewed and parsing costs far more than shuffling, so the lines are repartitioned.
    """
    lines = objects.select(
        "object_key", explode(split("object_text", "\n")).alias("line")
    )
    return lines.repartition(shuffle_partitions(objects.sparkSession))


def folder_date() -> Column:
    """Parse the partition date from ``object_key`` in either layout; return null if it has no valid date."""
    date_parts = [
        regexp_extract("object_key", DATED_KEY_PATTERN, group) for group in (1, 2, 3)
    ]
    return concat_ws("-", *date_parts).try_cast("date")


@dataclass(frozen=True)
class RawArchive:
    """Archive lines in ``year=Y/month=M/day=D/part=P`` partitions; plain ``yyyy/MM/dd/object`` files are read too."""

    path: str

    def write(self, records: DataFrame, part: str) -> None:
        """Archive stream records under ``part``; a rerun overwrites only that part's partitions."""
        lines = records.select(
            col("payload").alias("Data"),
            col("partition_key").alias("PartitionKey"),
            col("sequence_number").alias("SequenceNumber"),
            epoch_seconds(col("arrived_at")).alias("ApproximateArrivalTimestamp"),
            *date_partition_columns("arrived_at"),
            lit(part).alias("part"),
        )
        # Records are in arrival order, so each task writes to few date partitions and no shuffle is needed.
        write_partitions(lines, self.path, PARTITION_COLUMNS, "json")

    def write_lines(self, lines: DataFrame, part: str) -> None:
        """Write each ``line`` unchanged, partitioned by ``ingest_date`` and rebalanced to avoid small files."""
        output_lines = lines.select(
            "line", *date_partition_columns("ingest_date"), lit(part).alias("part")
        )
        write_partitions(
            output_lines.hint("rebalance", *PARTITION_COLUMNS),
            self.path,
            PARTITION_COLUMNS,
            "text",
        )

    def read_records(self, spark: SparkSession, part: str | None = None) -> DataFrame:
        """Read the records stored by :meth:`write` with their ``ingest_date``, optionally for a single ``part``."""
        paths = files.expand_glob(
            spark,
            f"{self.path}/year=*" + (f"/month=*/day=*/part={part}" if part else ""),
        )
        if not paths:
            return empty_dataframe(spark, f"{schemas.STREAM_RECORDS}, ingest_date date")
        schema = f"{LINE_SCHEMA}, year int, month int, day int, part string"
        lines = spark.read.schema(schema).option("basePath", self.path).json(paths)
        return lines.select(
            col("SequenceNumber").alias("sequence_number"),
            col("PartitionKey").alias("partition_key"),
            from_epoch_seconds(col("ApproximateArrivalTimestamp")).alias("arrived_at"),
            col("Data").alias("payload"),
            make_date("year", "month", "day").alias("ingest_date"),
        )

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read every unparsed ``line`` with its ``object_key``, regardless of writer or content."""
        line_dfs = [empty_dataframe(spark, "object_key string, line string")]
        for pattern, depth in (
            (f"{self.path}/year=*", len(PARTITION_COLUMNS) + 1),
            (f"{self.path}/[0-9]*", len(PARTITION_COLUMNS)),
        ):
            if paths := files.expand_glob(spark, pattern):
                lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
                key = substring_index("_metadata.file_path", "/", -depth)
                line_dfs.append(
                    lines.select(key.alias("object_key"), col("value").alias("line"))
                )
        return reduce(DataFrame.unionByName, line_dfs)
