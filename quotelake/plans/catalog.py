"""Registry of predefined queries by name, built from the public functions of this package's query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import (
    charts,
    day_files,
    days,
    intraday,
    learning,
    quality,
    records,
    streams,
    trends,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        records,
        streams,
        day_files,
        days,
        charts,
        quality,
        intraday,
        trends,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
