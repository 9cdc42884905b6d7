"""Readers for the corpus tables in a data directory, and settings for the built-in corpus queries."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.piece_model import PieceModel
from quotelake.sources.readers import table_path

log = logging.getLogger(__name__)

# Weights assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.quotelake.surrogateSecret"
DEFAULT_SURROGATE_KEY = "public key for trial runs"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}."
        )
    return PieceModel.load(Path(model_dir, PIECE_MODEL_FILE))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or a public default that leaves the output open to dictionary attacks."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s isn't set; using a public key, which is fit for trial runs only.",
            SURROGATE_KEY_SETTING,
        )
    return key or DEFAULT_SURROGATE_KEY
