"""A partitioned Parquet table that supports idempotent writes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, signum, when
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from quotelake.session import shuffle_partitions
from quotelake.sources import files
from quotelake.sources.readers import empty_dataframe, read_parquet

log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# The name of the staging subdirectory determines how a change is published.
ADDED = "added"
REPLACING = "rows"
JOINING = "joining"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite the partitions under ``path`` that are present in ``df``, leaving the others unchanged.

    Dynamic partition overwrite moves directories into place one at a time, so an initial load (no existing
    partitions and no leftovers from a failed write) uses append mode instead.
    """
    entries = files.children(df.sparkSession, path)
    is_initial_load = not any("=" in name or name == "_temporary" for name in entries)
    writer = (
        df.write.format(file_format)
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("append" if is_initial_load else "overwrite").save(path)


@dataclass(frozen=True)
class Table:
    """A plain Parquet table with Hive-style partitions, readable by any tool. Supports one writer at a time.

    ``schema`` includes the partition columns. ``derived`` maps computed partition columns to their
    expressions, so writers need not supply them. Files are sorted by ``sort_by``, which lets readers
    skip row groups. With ``rebalance``, rows are shuffled before writing so that small partitions produce
    one file and large ones several. With ``single_files``, every partition produces one file.

    Changes to existing rows are fully staged before the table is modified. If a write is interrupted
    after staging, the next writer completes it. Retrying the most recent ``change_id``, as happens when
    a micro-batch is replayed after a restart, does not apply the change again.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    rebalance: bool = True
    single_files: bool = False
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given values of the first partition column.

        Only the requested partition directories are listed. A table that does not exist yet reads as empty.
        """
        if partitions is None:
            return self._load(
                spark, [self.path] if files.exists(spark, self.path) else []
            )
        return self._load(spark, self._folders(spark, partitions))

    def read_folders(self, spark: SparkSession, *patterns: str) -> DataFrame:
        """Read the directories matching any of the glob ``patterns``, relative to the table root."""
        paths = [
            path
            for pattern in patterns
            for path in files.expand_glob(spark, f"{self.path}/{pattern}")
        ]
        return self._load(spark, paths)

    def list_files(self, spark: SparkSession, *patterns: str) -> DataFrame:
        """Return ``path`` and partition columns for each file :meth:`read_folders` would read, without opening it."""
        partition_fields = [
            column
            for column in StructType.fromDDL(self.schema)
            if column.name in self.partition_by
        ]
        schema = StructType(
            [*StructType.fromDDL(BINARY_FILE_SCHEMA), *partition_fields]
        )
        listing = replace(self, schema=schema.toDDL(), file_format="binaryFile")
        return listing.read_folders(spark, *patterns).select("path", *self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct values of the first partition column in ``df``, as strings."""
        values_df = (
            df.withColumns(dict(self.derived)).select(self.partition_by[0]).distinct()
        )
        return [
            value
            for (value,) in values_df.select(
                col(self.partition_by[0]).cast("string")
            ).collect()
        ]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that are present in ``df``."""
        self.recover(df.sparkSession)
        write_partitions(self._laid_out(df), self.path, self.partition_by)

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append ``df`` as new files, written once and moved into place without reading existing rows."""
        self.recover(df.sparkSession)
        if not self._is_marked(df.sparkSession, "applied", change_id):
            self._stage_and_publish(df, ADDED, change_id)

    def rewrite(self, df: DataFrame, change_id: str | None = None) -> None:
        """Like :meth:`replace_partitions`, for a ``df`` read from those same partitions after :meth:`recover`."""
        self._stage_and_publish(
            df, JOINING if self.single_files else REPLACING, change_id
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        change_id: str | None = None,
    ) -> list[str]:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        Returns the affected partitions. ``updates_df`` is evaluated twice, so it should be cheap to
        compute, cached or materialized.
        """
        spark = updates_df.sparkSession
        self.recover(spark)
        partitions = self.partitions_of(updates_df)
        if not partitions or self._is_marked(spark, "applied", change_id):
            return partitions
        # Skip staging when there are no existing rows to lose; a marker sends retries down the same path.
        if self._is_marked(spark, "opening", change_id) or not self._folders(
            spark, partitions
        ):
            self._mark(spark, "opening", change_id)
            self.replace_partitions(
                merge_fn(
                    empty_dataframe(spark, self.schema).drop(*self.derived), updates_df
                )
            )
            self._mark(spark, "applied", change_id)
        else:
            self.rewrite(
                merge_fn(self.read(spark, partitions).drop(*self.derived), updates_df),
                change_id,
            )
        return partitions

    def recover(self, spark: SparkSession) -> None:
        """Publish any change interrupted after staging. Its staging directory belongs to another run and is kept."""
        for name in files.children(spark, f"{self.path}/_merges/staged"):
            staging_dir = f"{self.path}/_merges/staged/{name}"
            if files.exists(spark, f"{staging_dir}/complete"):
                self._publish(spark, staging_dir, name.rpartition(".")[0])
                log.warning(
                    "Completed a change that had broken off; %s is no longer needed.",
                    staging_dir,
                )

    def _load(
        self, spark: SparkSession, paths: list[str], base_path: str | None = None
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(spark, self.schema)
        options = {"basePath": base_path or self.path, "lineSep": "\n"}
        return spark.read.load(paths, self.file_format, self.schema, **options).select(
            self.columns
        )

    def _is_marked(
        self, spark: SparkSession, marker_type: str, change_id: str | None
    ) -> bool:
        return bool(change_id) and files.exists(
            spark, f"{self.path}/_merges/{marker_type}/{change_id}"
        )

    def _mark(
        self, spark: SparkSession, marker_type: str, change_id: str | None
    ) -> None:
        """Set the ``marker_type`` marker to ``change_id``, renaming the previous one so markers don't accumulate."""
        marker_dir = f"{self.path}/_merges/{marker_type}"
        if not change_id or change_id in (markers := files.children(spark, marker_dir)):
            return
        if markers:
            files.move(spark, f"{marker_dir}/{markers[0]}", f"{marker_dir}/{change_id}")
        else:
            files.touch(spark, f"{marker_dir}/{change_id}")

    def _folders(self, spark: SparkSession, partitions: Collection[str]) -> list[str]:
        dir_names = {f"{self.partition_by[0]}={value}" for value in partitions}
        return [
            f"{self.path}/{name}"
            for name in files.children(spark, self.path)
            if name in dir_names
        ]

    def _stage_and_publish(
        self, df: DataFrame, publish_mode: str, change_id: str | None
    ) -> None:
        spark = df.sparkSession
        staging_dir = f"{self.path}/_merges/staged/{change_id or ''}.{uuid.uuid4().hex}"
        try:
            if publish_mode == JOINING:
                # Publishing repartitions these rows, so the staged copy needs no shuffle or partitioning.
                writer = self._typed(df).write.format("parquet")
            else:
                writer = (
                    self._laid_out(df)
                    .write.format(self.file_format)
                    .partitionBy(*self.partition_by)
                )
            writer.save(f"{staging_dir}/{publish_mode}")
            files.touch(spark, f"{staging_dir}/complete")
            self._publish(spark, staging_dir, change_id)
        finally:
            # Keep the staged data until publishing finishes: it may be the only copy of a partition.
            if not files.exists(spark, f"{staging_dir}/complete"):
                fs, hadoop_path = files.resolve_path(spark, staging_dir)
                fs.delete(hadoop_path, True)

    def _publish(
        self, spark: SparkSession, staging_dir: str, change_id: str | None
    ) -> None:
        if files.exists(spark, f"{staging_dir}/{ADDED}"):
            files.move_contents(spark, f"{staging_dir}/{ADDED}", self.path)
        else:
            if files.exists(spark, f"{staging_dir}/{JOINING}"):
                staged_df = read_parquet(spark, f"{staging_dir}/{JOINING}", self.schema)
            else:
                staged_df = self._load(
                    spark, [f"{staging_dir}/{REPLACING}"], f"{staging_dir}/{REPLACING}"
                )
            output_df = self._laid_out(staged_df) if self.single_files else staged_df
            write_partitions(output_df, self.path, self.partition_by, self.file_format)
        self._mark(spark, "applied", change_id)
        files.move(spark, f"{staging_dir}/complete", f"{staging_dir}/published")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.derived)).select(
            [
                _cast_to_storage_type(column)
                for column in StructType.fromDDL(self.schema)
            ]
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and apply the configured distribution and sort order."""
        typed_df = self._typed(df)
        if self.single_files:
            # Range partitioning keeps adjacent partitions in one task, so their parent directories are
            # created once and committed as a whole.
            return typed_df.repartitionByRange(
                shuffle_partitions(df.sparkSession), *self.partition_by
            )
        balanced_df = (
            typed_df.hint("rebalance", *self.partition_by)
            if self.rebalance
            else typed_df
        )
        sort_columns = [*self.partition_by, *self.sort_by]
        return (
            balanced_df.sortWithinPartitions(sort_columns)
            if sort_columns
            else balanced_df
        )


def fits_decimal(value: Column, decimal_type: DataType | str) -> Column:
    """Return whether ``value`` is null or casts to ``decimal_type`` without overflowing or underflowing to zero."""
    return signum(value.try_cast(decimal_type)).eqNullSafe(signum(value))


def _cast_to_storage_type(column: StructField) -> Column:
    """Cast a column to its storage type. Decimal overflow or underflow to zero fails the write."""
    value = col(column.name)
    if isinstance(column.dataType, DecimalType):
        error_message = concat(
            lit(f"{column.name} doesn't fit {column.dataType.simpleString()}: "), value
        )
        value = when(fits_decimal(value, column.dataType), value).otherwise(
            raise_error(error_message)
        )
    return value.cast(column.dataType).alias(column.name)


def upsert_by_keys(*keys: str) -> MergeFunction:
    """Return an upsert function in which incoming rows replace all existing rows with the same ``keys``."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df.select(*keys), list(keys), "anti")
        return unchanged_df.unionByName(
            updates_df.select(
                [_cast_to_storage_type(column) for column in existing_df.schema]
            )
        )

    return upsert
