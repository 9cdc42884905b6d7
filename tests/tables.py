"""Helpers for building small test tables and collecting results. All payloads and prices are synthetic."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.functions.prices import METRICS
from quotelake.functions.times import EPOCH, MICROSECOND
from quotelake.sources import schemas

at = datetime.fromisoformat
parse_date = date.fromisoformat


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(path: Path, schema: str, rows: Sequence[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_price_object(pair: str, time: datetime, bid: object, ask: object) -> dict:
    return {
        "instrument": pair,
        "time": str((time - EPOCH) // MICROSECOND),
        "bid": bid,
        "ask": ask,
    }


def payload(
    pair: str, time: datetime, bid: object, ask: object, indent: str | None = None
) -> str:
    return json.dumps(
        {"prices": [make_price_object(pair, time, bid, ask)]}, indent=indent
    )


def record(sequence_number: int, arrived_at: datetime, data: str | None) -> tuple:
    return f"{sequence_number:024}", "filler", arrived_at, data


def make_archive_line(stream_record: tuple) -> str:
    sequence_number, key, arrived_at, data = stream_record
    arrival = (arrived_at - EPOCH).total_seconds()
    fields = {
        "Data": data,
        "PartitionKey": key,
        "SequenceNumber": sequence_number,
        "ApproximateArrivalTimestamp": arrival,
    }
    return json.dumps(fields)


def make_daily_row(
    ticker: str, day: date, price: float | None, **overrides: float | None
) -> tuple:
    """Build a daily history row, using ``price`` for every metric not in ``overrides``."""
    prices = [overrides.get(metric, price) for metric in METRICS]
    return (
        ticker,
        day,
        *(None if value is None else Decimal(f"{value:.12f}") for value in prices),
    )
