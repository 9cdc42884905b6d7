"""Document quality rules, backed by a ledger of per-document metrics and failed-rule bitmasks.

Text is scanned once to compute the metrics. Policies and ablations then read only the ledger, so evaluating
another policy on a corpus costs a scan of one integer per document.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_and,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from quotelake.llm.columns import unique_column_name, limit_arrow_batch_size, utf8_bytes
from quotelake.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# Continuation and lead bytes of multi-byte UTF-8 characters.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
# Maps each character count metric to the bytes it counts.
CHARACTER_COUNTS = {
    "word_chars": bytes(range(256)).translate(
        None, WHITE_SPACE + UTF8_CONTINUATION_BYTES
    ),
    "n_symbols": SYMBOLS,
    "n_letters": string.ascii_letters.encode() + UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}
MEASUREMENTS = (
    "n_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_COUNTS,
)


class Rule(NamedTuple):
    name: str
    fails_if: str


# A rule's index is its bit position. Persisted ledgers depend on this order, so only append new rules.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_capitals > 50 * n_letters"),
    Rule("many_exclamations", "100 * n_exclamations > 25 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("some_repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULE_BITS):
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}.")

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[name] for name in self.rules})

    def keeps(self) -> Column:
        return col("failed_bits").bitwiseAND(self.mask) == 0


MINIMAL_POLICY = Policy("v1-minimal", ("too_few_words", "repeated_phrases"))
_NOISE_RULES = (
    "many_symbols",
    "shouting",
    "many_exclamations",
    "few_letters",
    "odd_word_length",
    "repeated_lines",
)
STANDARD_POLICY = Policy("v2-standard", (*MINIMAL_POLICY.rules, *_NOISE_RULES))
STRICT_POLICY = Policy(
    "v3-strict",
    (*STANDARD_POLICY.rules, "some_repeated_lines", "some_repeated_phrases"),
)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Persist and return ``doc_id``, ``MEASUREMENTS`` and ``failed_bits`` for every row of ``docs``.

    ``path`` must not already exist; if omitted, the ledger lasts for the application's lifetime. Null or empty
    text has all-zero metrics and fails ``too_few_words``. Rows are evaluated independently, regardless of id.
    Text is never truncated. Empty input yields an empty ledger; other columns are ignored.
    """
    ledger = _build_ledger_entries(docs, col("doc_id"))
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``policy`` (its version), ``kept`` (whether the document passes) and ``failed_rules`` (rule names)."""
    rule_exprs = [
        when(col("failed_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    failed_rules = array_compact(array(*rule_exprs).cast("array<string>"))
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": failed_rules,
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``. Metrics are computed alongside each row to avoid shuffling text."""
    struct_col = unique_column_name(docs, "document")
    return (
        _build_ledger_entries(docs, struct("*").alias(struct_col))
        .filter(policy.keeps())
        .select(f"{struct_col}.*")
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """For each policy and rule, count the documents and words that fail the rule, and those that fail only it.

    Removing the rule would recover the latter. ``always_with`` is a bitmask of the policy's other rules that
    fail whenever this one does; any of them makes it redundant. An empty ledger yields no rows.
    """
    counts_by_bitmask = ledger.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(*map(lit, (policy.version, name, policy.mask, RULE_BITS[name])))
        for policy in policies
        for name in policy.rules
    ]
    policy_rules = array(*rule_structs).cast(
        "array<struct<policy: string, rule: string, mask: long, bit: long>>"
    )
    failed_bits = col("failed_bits").bitwiseAND(col("mask"))
    rule_bit = col("bit")
    conditions = {
        "failing": failed_bits.bitwiseAND(rule_bit) != 0,
        "regained": failed_bits == rule_bit,
    }
    agg_exprs = [
        F.sum(when(condition, col(unit)).otherwise(0)).alias(f"{unit}_{name}")
        for name, condition in conditions.items()
        for unit in ("documents", "words")
    ]
    always_with = bit_and(when(conditions["failing"], failed_bits - rule_bit)).alias(
        "always_with"
    )
    return (
        counts_by_bitmask.select("*", inline(policy_rules))
        .groupBy("policy", "rule")
        .agg(*agg_exprs, always_with)
    )


def _build_ledger_entries(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    metrics_udf = arrow_udf(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    metrics_df = docs.select(
        passthrough_col, metrics_udf(utf8_bytes("text")).alias("measured")
    )
    failed_bits = sum(
        when(expr(rule.fails_if), RULE_BITS[rule.name]).otherwise(0) for rule in RULES
    )
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failed_bits", failed_bits.cast("long")
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    byte_masks = np.array(
        [
            [byte in byte_class for byte in range(256)]
            for byte_class in CHARACTER_COUNTS.values()
        ],
        np.int64,
    )
    metrics = np.empty((len(MEASUREMENTS), len(texts)), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        words = text.split()
        lines = list(filter(bytes.strip, text.split(b"\n")))
        char_counts = byte_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        metrics[:, row] = (
            len(words),
            _count_repeated_words(words),
            len(lines),
            len(lines) - len(set(lines)),
            *char_counts,
        )
    return pa.StructArray.from_arrays(list(metrics), MEASUREMENTS)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return 3 + int(np.minimum(np.diff(starts), 3).sum())
