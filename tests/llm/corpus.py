"""Helpers for building and querying small test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo én ßu".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(rows))


def add_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one whose name needs quoting.

    Each column contains its own name as a literal.
    """
    return df.withColumns({name: lit(name) for name in [*column_names, "odd. name"]})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()
