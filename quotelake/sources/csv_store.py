"""The CSV store: headerless ``ticker,yyyy-MM-dd HH:mm,bid,ask`` lines, one file per ticker per day."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product
from urllib.parse import quote, quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    input_file_name,
    length,
    lit,
    md5,
    replace,
    sha2,
    split,
    substring_index,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from quotelake.functions.form_fields import parse_date_text
from quotelake.functions.times import date_partition_columns, date_of, format_minute
from quotelake.operators.joins import broadcast_if_small
from quotelake.session import shuffle_partitions
from quotelake.sources import files
from quotelake.sources.table import Table, write_partitions

# The store's established name for a daily file.
DAY_FILE = "TODAYS-DATA.csv"
PARTITION_COLUMNS = ("ticker", "year", "month", "day", "part")
DAY_KEY_PATTERN = r"\A[^/]+/\d{4}/\d\d/\d\d/[^/]+\z"
# Maximum folder name length that is safe on every file system, even if Spark escapes every character.
MAX_NAME_LENGTH = 80
# URL-encoded names never contain a tilde, so these prefixes can't collide with them.
DIGEST, ARRIVED = "~sha256-", "~arrived-"


def is_file_for_day(day: date) -> Column:
    """Return whether ``object_key`` refers to a file in any ticker's folder for ``day``."""
    folder = "/{}/{}/{}/".format(*day.isoformat().split("-"))
    # The substring check rejects most keys before the regex runs, and supports Parquet dictionary filtering.
    return col("object_key").contains(folder) & col("object_key").rlike(
        rf"\A[^/]+{folder}[^/]+\z"
    )


def file_date() -> Column:
    """Parse the date from a daily file's ``object_key``; return null for invalid dates and other keys."""
    key = col("object_key")
    return when(
        key.rlike(DAY_KEY_PATTERN),
        parse_date_text(substring_index(substring_index(key, "/", 4), "/", -3)),
    )


@dataclass(frozen=True)
class CsvStore:
    """Daily CSV files keyed by ``TICKER/yyyy/MM/dd/file``.

    Spark writes a daily file as the partition ``ticker=T/year=Y/month=M/day=D/part=file``. Appends add part
    files without rewriting existing lines; :meth:`join_pieces` compacts them. Each key segment is escaped
    separately, so any key round-trips unchanged. Plain ``TICKER/yyyy/MM/dd/file`` files under the same root
    are read as well. Concurrent writers are not supported.
    """

    path: str

    def append(
        self,
        quotes: DataFrame,
        batch_id: str | None = None,
        track_arrival: bool = False,
    ) -> None:
        """Append USD quotes, partitioned by quote date. Retrying the latest ``batch_id`` is idempotent.

        CSV lines have no arrival time. With ``track_arrival``, the arrival date is stored in the partition name.
        """
        part = (
            concat(lit(ARRIVED), date_of("arrived_at"))
            if track_arrival
            else lit(DAY_FILE)
        )
        lines = quotes.select(
            url_encode("ticker").alias("ticker"),
            *date_partition_columns("rate_time"),
            part.alias("part"),
            concat_ws(
                ",", "ticker", format_minute(col("rate_time")), "bid", "ask"
            ).alias("value"),
        )
        # Rebalance so a low-volume ticker goes to one task and one file per day; Spark splits skewed tickers.
        self._table().append(
            lines.hint("rebalance", "ticker"), batch_id and f"batch-{batch_id}"
        )

    def join_pieces(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> None:
        """Compact each multi-file partition into a single file in place, preserving all lines.

        Only those partitions are read. Output is staged first, so an interrupted run loses no data.
        """
        table = self._table(single_files=True)
        table.recover(spark)
        patterns = _partition_globs(days, None)
        partition_hash = md5(concat_ws("/", *PARTITION_COLUMNS))
        file_counts = (
            table.list_files(spark, *patterns)
            .groupBy(partition_hash.alias("folder"))
            .count()
        )
        if fragmented_hashes := ", ".join(
            f"'{row.folder}'" for row in file_counts.filter("count > 1").collect()
        ):
            # The filter prunes the other partitions. A SQL string takes one Py4J call; ``isin`` takes several per value.
            lines = (
                table.read_folders(spark, *patterns)
                .withColumn("folder", partition_hash)
                .filter(f"folder IN ({fragmented_hashes})")
            )
            table.rewrite(self._unless_retired(_with_source_file(lines)))

    def write_files(
        self, lines: DataFrame, order: Sequence[str] = ("quote_minute", "csv_line")
    ) -> None:
        """Overwrite the file for each ``object_key`` with its ``csv_line`` values, sorted by ``order``.

        Range partitioning on the key and sort columns splits a large file into numbered parts written in parallel.
        """
        spark = lines.sparkSession
        key = col("object_key")
        self._table().recover(spark)
        # A key that doesn't match the daily file pattern is stored unsplit in the first partition column.
        segments = when(key.rlike(DAY_KEY_PATTERN), split(key, "/")).otherwise(
            array(key)
        )
        long_segments = lines.filter(_is_too_long(key)).select(
            explode(segments).alias("text")
        )
        long_segments = long_segments.filter(_is_too_long(col("text"))).distinct()
        if not long_segments.isEmpty():
            self._long_names.append(
                long_segments.withColumn("name", _folder_name(col("text")))
            )
        sorted_lines = (
            lines.repartitionByRange(shuffle_partitions(spark), key, *order)
            .withColumn("parts", segments)
            .withColumns(
                {
                    name: _folder_name(get("parts", index))
                    for index, name in enumerate(PARTITION_COLUMNS)
                }
            )
            .sortWithinPartitions(*PARTITION_COLUMNS, *order)
        )
        write_partitions(
            sorted_lines.select(*PARTITION_COLUMNS, "csv_line"),
            self.path,
            PARTITION_COLUMNS,
            "text",
        )

    def retire(self, part_files: DataFrame) -> None:
        """Soft-delete the files listed in the ``piece`` column. Physical deletion is left to storage cleanup."""
        self._retired.append(part_files)

    def read_lines(
        self,
        spark: SparkSession,
        days: Sequence[date] | None = None,
        tickers: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read ``object_key``, ``csv_line``, ``piece`` (the source file) and, if recorded, ``ingest_date``.

        If ``days`` or ``tickers`` is given, only matching folders are scanned. Missing files are treated as empty.
        """
        partitioned_lines = self._read_written(spark, _partition_globs(days, tickers))
        plain_globs = product(
            (
                ["[^_.]*"]
                if tickers is None
                else {files.escape_glob(ticker) for ticker in tickers}
            ),
            (
                ["/[0-9]*"]
                if days is None
                else {"/{}/{}/{}".format(*day.isoformat().split("-")) for day in days}
            ),
        )
        patterns = [
            f"{self.path}/{ticker}{day}"
            for ticker, day in plain_globs
            if re.fullmatch(r"[^/:.][^/:]*", ticker)
        ]
        plain_paths = [
            path for pattern in patterns for path in files.expand_glob(spark, pattern)
        ]
        return self._unless_retired(
            partitioned_lines.unionByName(self._read_plain(spark, plain_paths))
            if plain_paths
            else partitioned_lines
        )

    def _table(self, single_files: bool = False) -> Table:
        schema = ", ".join(f"{name} string" for name in ("value", *PARTITION_COLUMNS))
        return Table(
            self.path,
            schema,
            PARTITION_COLUMNS,
            rebalance=False,
            single_files=single_files,
            file_format="text",
        )

    @property
    def _long_names(self) -> Table:
        """Lookup table from a hashed folder ``name`` to the original ``text`` that exceeded the length limit."""
        return Table(f"{self.path}/_long_names/table", "name string, text string", ())

    @property
    def _retired(self) -> Table:
        return Table(f"{self.path}/_retired/table", "piece string", ())

    def _unless_retired(self, lines: DataFrame) -> DataFrame:
        if not files.exists(lines.sparkSession, self._retired.path):
            return lines
        retired_files = broadcast_if_small(self._retired.read(lines.sparkSession))
        return lines.join(retired_files, "piece", "anti").select(lines.columns)

    def _read_written(self, spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
        lines = _with_source_file(self._table().read_folders(spark, *patterns))
        decoded = {name: try_url_decode(name) for name in ("ticker", "part")}
        if files.exists(spark, self._long_names.path):
            for name in decoded:
                lines = lines.join(
                    self._long_names.read(spark).distinct().toDF(name, f"long_{name}"),
                    name,
                    "left",
                )
                decoded[name] = coalesce(f"long_{name}", decoded[name])
        has_arrival = col("part").startswith(ARRIVED)
        file_name = when(has_arrival, DAY_FILE).otherwise(decoded["part"])
        return lines.select(
            concat_ws("/", decoded["ticker"], "year", "month", "day", file_name).alias(
                "object_key"
            ),
            col("value").alias("csv_line"),
            when(has_arrival, substring_index("part", ARRIVED, -1).cast("date")).alias(
                "ingest_date"
            ),
            "piece",
        )

    def _read_plain(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(PARTITION_COLUMNS)
        )
        return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias(
                "object_key"
            ),
            col("value").alias("csv_line"),
            lit(None).cast("date").alias("ingest_date"),
            # Include the size so a plain file counts as new if an external program appends to it.
            concat_ws("#", relative_path, "_metadata.file_size").alias("piece"),
        )


def _with_source_file(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "piece", substring_index(input_file_name(), "/", -len(PARTITION_COLUMNS) - 1)
    )


def _is_too_long(text: Column) -> Column:
    return length(url_encode(text)) > MAX_NAME_LENGTH


def _folder_name(text: Column) -> Column:
    return when(_is_too_long(text), concat(lit(DIGEST), sha2(text, 256))).otherwise(
        url_encode(text)
    )


def _ticker_folder(ticker: str) -> str:
    """Return a ticker's partition folder, matching :func:`_folder_name` followed by Spark's path escaping."""
    name = quote_plus(ticker, safe="*").replace("~", "%7E")
    if len(name) > MAX_NAME_LENGTH:
        name = DIGEST + hashlib.sha256(ticker.encode()).hexdigest()
    return f"ticker={quote(name, safe='+')}"


def _partition_globs(
    days: Sequence[date] | None, tickers: Sequence[str] | None
) -> list[str]:
    date_paths = {
        "/year={}/month={}/day={}".format(*day.isoformat().split("-"))
        for day in days or ()
    }
    ticker_folders = (
        ["ticker=*"] if tickers is None else set(map(_ticker_folder, tickers))
    )
    return [
        folder + date_path
        for folder, date_path in product(
            ticker_folders, [""] if days is None else date_paths
        )
    ]
