"""Parquet readers. Each input table is a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import MAX_BATCH_BYTES
from quotelake.sources import files, schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_folder(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, limiting each micro-batch by bytes or file count."""
    # By default the file source skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.get(spark))
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate unions and joins with it."""
    return spark.createDataFrame([], schema).limit(0)
