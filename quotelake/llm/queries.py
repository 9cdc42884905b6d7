"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from quotelake.llm import (
    inputs,
    main_text,
    mixing,
    pieces,
    quality,
    simhash,
    suffix_dedup,
    surrogates,
    threshold_search,
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte spans seen in earlier documents; return per-document stats and a hash of the remaining text."""
    deduplicated_df = suffix_dedup.remove_repeats(inputs.documents(spark, data_dir))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and the minimum id in its group (Hamming radius 3)."""
    groups = simhash.find_near_duplicate_groups(
        inputs.documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a labeller trained on a sample of the same pages."""
    pages = inputs.pages(spark, data_dir)
    extracted_df = main_text.extract_text(pages, main_text.fit_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size, capped at two epochs."""
    docs = inputs.documents(spark, data_dir)
    weights = mixing.cyclic_weights(docs, inputs.SOURCE_WEIGHTS)
    mix_plan = mixing.plan_mix(
        docs, weights, mixing.MixConfig(volume=1.5, max_epochs=2)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of mentions replaced."""
    docs = inputs.documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_entities(
        docs, inputs.get_surrogate_key(spark), count_as="n_replaced"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the minimal policy, and whether it passes the standard one."""
    evaluated_df = quality.apply_policy(
        quality.build_ledger(inputs.documents(spark, data_dir)), quality.STANDARD_POLICY
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.MINIMAL_POLICY.keeps()).alias("base_failed")
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_bits", "policy"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words rejected, and those recovered by removing the rule."""
    return quality.compute_rule_ablations(
        quality.build_ledger(inputs.documents(spark, data_dir))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = threshold_search.quantise(inputs.embeddings(spark, data_dir), scale=1024)
    return threshold_search.top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether decoding restores the text."""
    encoded_df = pieces.encode_checked(
        inputs.documents(spark, data_dir), inputs.load_piece_model()
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")
