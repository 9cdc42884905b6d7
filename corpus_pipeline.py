"""Convert raw documents to training tokens: filter, deduplicate, pseudonymize PII, mix sources and tokenize.

Each stage takes a session, the previous stage's output and the data directory. Stages never truncate text,
return no rows for empty input, and pass through extra columns regardless of their names.

``python corpus_pipeline.py --data-dir FOLDER --output FOLDER`` runs the stages, resuming from the last checkpoint.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotelake.llm import inputs, mixing, pieces, quality, simhash, surrogates
from quotelake.session import build_session
from quotelake.sources import files, scratch

log = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the standard quality policy.

    Null and empty texts fail the minimum word count. Only the text is checked, so duplicates pass or fail together.
    """
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, linked at Hamming distance <= 3).

    Duplicate rows collapse to one. Texts without words, including nulls, form one cluster. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates in every document and recompute ``n_chars`` if present.

    Null texts and texts without PII are unchanged. Duplicate rows are preserved and get the same surrogates.
    """
    replaced = surrogates.replace_entities(docs, inputs.get_surrogate_key(spark))
    return (
        replaced.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else replaced
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to two times with its original id.

    Null counts as a separate source, null and empty texts have zero weight, and duplicates are sampled equally often.
    """
    weights = mixing.cyclic_weights(docs, inputs.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, mixing.MixConfig(volume=1.5, max_epochs=2))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing its text with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null text yields null ids and empty text an empty array. Existing columns with these names are overwritten.
    """
    return pieces.encode_checked(docs, inputs.load_piece_model()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing intermediate results as Parquet in shared scratch storage."""
    docs = inputs.documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``folder`` under the stage's name.

    A checkpoint is renamed into place only once fully written, and a run resumes after the last one it finds.
    An interrupted run therefore loses at most one stage's work. Use a new folder if the input or settings change.
    """
    checkpoint_paths = [f"{folder}/{name}" for name, _ in STAGES]
    num_completed = max(
        (
            number
            for number, path in enumerate(checkpoint_paths, 1)
            if files.exists(spark, path)
        ),
        default=0,
    )
    docs = (
        spark.read.parquet(checkpoint_paths[num_completed - 1])
        if num_completed
        else inputs.documents(spark, sf_dir)
    )
    for (name, stage), path in zip(
        STAGES[num_completed:], checkpoint_paths[num_completed:]
    ):
        staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(staging_path)
        files.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
        log.info("%s left %d rows in %s.", name, docs.count(), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Take raw documents to training tokens."
    )
    parser.add_argument(
        "--data-dir", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets a table per stage; reuse it to resume",
    )
    options = parser.parse_args(argv)
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run_with_checkpoints(
        build_session("quotelake corpus pipeline"), options.data_dir, options.output
    )


if __name__ == "__main__":
    main()
