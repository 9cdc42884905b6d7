"""Path, listing and marker file utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's Path class and configuration. Cached, as the lookup is slower than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``path``."""
    path_class, hadoop_conf = _hadoop(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    left, right = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (resolve_path(spark, path), resolve_path(spark, other))
    )
    return left.equals(right)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return any paths matching a glob pattern, escaped so that Spark readers treat them literally."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [
        escape_glob(status.getPath().toString())
        for status in fs.globStatus(hadoop_path) or []
    ]


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    fs, hadoop_path = resolve_path(spark, source)
    if not fs.rename(hadoop_path, resolve_path(spark, target)[1]):
        raise OSError(f"Can't move {source} to {target}.")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to the same relative paths under ``target``, by folder where possible.

    Existing files are never overwritten, and a retry resumes an interrupted move. Spark lists ``source`` once
    and ``target`` is never listed, so the cost scales with the files moved rather than the existing data.
    """
    fs = resolve_path(spark, target)[0]
    path_class = _hadoop(spark.sparkContext)[0]
    existed_in_target: dict[str, bool] = {}
    for segments in _list_data_files(spark, source):
        for relative_path in accumulate(segments, "{}/{}".format):
            if relative_path not in existed_in_target:
                existed_in_target[relative_path] = fs.exists(
                    path_class(f"{target}/{relative_path}")
                )
                if not existed_in_target[relative_path]:
                    move(
                        spark, f"{source}/{relative_path}", f"{target}/{relative_path}"
                    )
            if not existed_in_target[relative_path]:
                break


def _list_data_files(spark: SparkSession, folder: str) -> list[list[str]]:
    """Return the relative path segments of every data file under ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    file_uris = spark.read.text(
        escape_glob(folder), recursiveFileLookup=True
    ).inputFiles()
    return [
        unquote(urlsplit(uri).path).split("/")[depth + 1 :] for uri in sorted(file_uris)
    ]
