"""SparkSession setup for the CLI, and the settings that the library reads from any session."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Small writes spend much of their time opening a file per partition, so they should also use every core.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}
DEFAULT_SETTINGS = {**SMALL_PARTITION_SETTINGS, "spark.sql.session.timeZone": "UTC"}


@dataclass(frozen=True)
class Limit:
    """A size threshold in the Spark config above which operators switch strategy without changing results."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows to broadcast; a larger join side is shuffled.
MAX_BROADCAST_ROWS = Limit("spark.quotelake.maxBroadcastRows", 1_000_000)
# Maximum quotes per window partition; a time block with more is split into one-second blocks.
MAX_BLOCK_ROWS = Limit("spark.quotelake.maxBlockRows", 1_000_000)
# Maximum chart series points to collect into one array; longer series are processed as rows.
MAX_SERIES_POINTS = Limit("spark.quotelake.maxSeriesPoints", 50_000)
# Maximum input bytes per micro-batch; a larger backlog is processed over several batches.
MAX_BATCH_BYTES = Limit("spark.quotelake.maxBatchBytes", 64 * 2**30)


def build_session(
    app_name: str = "quotelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    set_defaults(spark, DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` without overriding values that the user has set."""
    for setting, value in defaults.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
