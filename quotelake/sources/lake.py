"""The stores and tables that the jobs maintain, and their paths under the lake root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import trunc

from quotelake.functions.times import date_of
from quotelake.sources import files, schemas
from quotelake.sources.csv_store import CsvStore, file_date
from quotelake.sources.landing import LandingZone
from quotelake.sources.log import AppendLog
from quotelake.sources.quarantine import Quarantine
from quotelake.sources.raw_archive import RawArchive
from quotelake.sources.scratch import create_scratch_folder
from quotelake.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """A data lake on any file system that Spark can access. Each store or table is created on first write."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the shared checkpoint folder, kept until the application exits."""
        return cls(create_scratch_folder(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing(self) -> LandingZone:
        """Landing zone for the quote stream."""
        return LandingZone(self.path("landing"))

    @property
    def archive(self) -> RawArchive:
        """Unmodified stream records that contain prices."""
        return RawArchive(self.path("raw_archive"))

    @property
    def store(self) -> CsvStore:
        """USD quotes stored as daily CSV files."""
        return CsvStore(self.path("csv_store"))

    @property
    def cold_store(self) -> Table:
        """Unmodified lines from retired daily files, with their object keys and source files."""
        schema = f"{schemas.QUOTE_LINES}, piece string, file_date date"
        return Table(
            self.path("cold_store"),
            schema,
            ("file_date",),
            ("object_key",),
            {"file_date": file_date()},
        )

    @property
    def quarantine(self) -> Quarantine:
        """Rejected input from all jobs."""
        return Quarantine(self.path("quarantine"))

    def daily(self, spark: SparkSession, by_month: bool = False) -> Table:
        """Return the daily metrics table for all currencies: lowercase tickers, decimal prices, partitioned by date.

        Years of history would create thousands of small partitions, so a new table can be partitioned
        ``by_month`` instead. An existing table keeps its partitioning.
        """
        path = self.path("daily")
        partition_columns = {
            name.partition("=")[0]
            for name in files.children(spark, path)
            if "=" in name
        }
        if "month" in partition_columns or (by_month and not partition_columns):
            derived_columns = {"month": trunc("trade_date", "month")}
            return Table(
                path,
                f"{schemas.DAILY_HISTORY}, month date",
                ("month",),
                ("trade_date", "ticker"),
                derived_columns,
            )
        return Table(path, schemas.DAILY_HISTORY, ("trade_date",), ("ticker",))

    @property
    def quotes(self) -> Table:
        """One quote per ticker and timestamp; ``outcome`` is the row's result from the last merge into its partition."""
        return self._quote_table("quotes", "arrived_at timestamp_ntz, outcome string")

    @property
    def replayed_quotes(self) -> Table:
        """Quotes replayed from the archive, each with the number of archive lines containing its record."""
        return self._quote_table(
            "replayed_quotes", "sequence_number string, copies bigint"
        )

    @property
    def delivered_quotes(self) -> AppendLog:
        """Every valid stream delivery as a USD quote, including duplicates."""
        return self.quote_log(
            "delivered_quotes",
            "arrived_at timestamp_ntz, sequence_number string",
            sort_by="ticker",
        )

    def quote_log(
        self, name: str, *extra_columns: str, sort_by: str = "rate_time"
    ) -> AppendLog:
        """Return a single stream's append-only log of USD quotes, partitioned by quote date."""
        schema = ", ".join(
            (schemas.QUOTE, *extra_columns, "quote_date date, era bigint")
        )
        derived_columns = {"quote_date": date_of("rate_time")}
        return AppendLog(
            self.path(name),
            schema,
            ("quote_date", "era"),
            (sort_by,),
            derived_columns,
            rebalance=False,
        )

    def live_daily(self, name: str) -> Table:
        """Return a single stream's daily metrics table, with tickers as quoted, partitioned by date."""
        return Table(
            self.path(name), schemas.DAILY_METRICS, ("trade_date",), ("ticker",)
        )

    def _quote_table(self, name: str, extra_columns: str) -> Table:
        """Return a USD quote table partitioned by quote date. Input is already balanced, so writes skip the shuffle."""
        schema = f"{schemas.QUOTE}, {extra_columns}, quote_date date"
        derived_columns = {"quote_date": date_of("rate_time")}
        return Table(
            self.path(name),
            schema,
            ("quote_date",),
            ("ticker",),
            derived_columns,
            rebalance=False,
        )
