"""Default currencies for the chart page, used when a lake has no instruments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources import schemas

# Maps each polled pair, as named by the price service, to its display name.
LISTED_PAIRS = {
    "AUD_USD": "Australian dollar",
    "EUR_USD": "Euro",
    "GBP_USD": "Pound sterling",
    "USD_CAD": "Canadian dollar",
    "USD_CNH": "Offshore yuan",
    "USD_INR": "Indian rupee",
    "USD_JPY": "Japanese yen",
    "USD_MXN": "Mexican peso",
    "USD_SAR": "Saudi riyal",
    "USD_ZAR": "South African rand",
    "XAU_USD": "Gold, one ounce",
}


def listed_instruments(spark: SparkSession) -> DataFrame:
    """Return ``pair``, ``ticker`` and ``display_name`` for each listed pair; the ticker is its non-USD side."""
    rows = [
        (pair, pair.removeprefix("USD_").removesuffix("_USD"), name)
        for pair, name in LISTED_PAIRS.items()
    ]
    return spark.createDataFrame(rows, schemas.INSTRUMENTS)
