"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint folder. It is deleted when its scope or the application exits."""
    path = f"{get_checkpoint_folder(spark).rstrip('/')}/quotelake-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    cleanup_stack = _cleanup_stack.get()
    if cleanup_stack is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Streams need this cleanup after every batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics: a join broadcasts a materialized side
    only if it is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'pinned')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist them on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
