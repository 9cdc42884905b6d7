from __future__ import annotations

import pytest

from quotelake.llm import quality, queries, queries_sql
from quotelake.llm.quality import (
    RULE_BITS,
    MINIMAL_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    run_sql,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import collect_row_counts, collect_rows


def make_distinct_words(count):
    return " ".join(
        "w" + str(i).translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(count)
    )


TEXTS = {
    "fifty": make_distinct_words(50),
    "forty-nine": make_distinct_words(49),
    "half repeated": make_distinct_words(30) + " again" * 30,
    "over half repeated": make_distinct_words(30) + " again" * 31,
    "loud": make_distinct_words(60).upper().replace(" ", "!! "),
    "long": make_distinct_words(200_000),
    "null": None,
    "empty": "",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.build_ledger(documents(spark, enumerate(TEXTS.values())), path)
    return spark.read.parquet(path)


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\na b c d\n \n \nÉ#\xa0<!\r\na b c d \nx a b"
    row = quality.build_ledger(documents(spark, [(1, text)])).first()
    expected = {
        "n_words": 16,
        "word_chars": 20,
        "n_symbols": 2,
        "n_lines": 5,
        "n_dup_lines": 1,
        "n_repeat_words": 12,
    }
    assert expected.items() <= row.asDict().items()


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (MINIMAL_POLICY, ["fifty", "half repeated", "loud", "long"]),
        (STANDARD_POLICY, ["fifty", "half repeated", "long"]),
        (STRICT_POLICY, ["fifty", "long"]),
        (Policy("anything", ()), list(TEXTS)),
    ],
)
def test_applies_policy_to_stored_ledger(ledger, policy, kept):
    verdicts = sorted(
        collect_rows(
            quality.apply_policy(ledger, policy),
            "doc_id",
            "kept",
            "failed_rules",
            "policy",
        )
    )
    assert [name for name, row in zip(TEXTS, verdicts) if row[1]] == kept
    assert all(
        is_kept == (not failed_rules) and version == policy.version
        for _, is_kept, failed_rules, version in verdicts
    )


def test_ablation_matches_applying_policy_without_rule(ledger):
    entries = collect_rows(ledger, "failed_bits", "n_words")
    ablations = {
        row.rule: row
        for row in quality.compute_rule_ablations(ledger, [STRICT_POLICY]).collect()
    }
    for rule, row in ablations.items():
        ablated_mask = STRICT_POLICY.mask - RULE_BITS[rule]
        regained_word_counts = [
            n_words
            for bits, n_words in entries
            if bits & STRICT_POLICY.mask and not bits & ablated_mask
        ]
        assert (row.documents_regained, row.words_regained) == (
            len(regained_word_counts),
            sum(regained_word_counts),
        )
        assert row.documents_failing == sum(
            bits & RULE_BITS[rule] > 0 for bits, _ in entries
        )
    assert set(ablations) == set(STRICT_POLICY.rules)
    assert (
        ablations["repeated_phrases"].always_with == RULE_BITS["some_repeated_phrases"]
    )


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [(1, TEXTS["fifty"]), (1, TEXTS["fifty"]), (1, None), (None, TEXTS["fifty"])]
    docs_df = add_conflicting_columns(
        documents(spark, rows), ["n_words", "failed_bits", "document", "measured"]
    )
    assert collect_row_counts(quality.filter_by_policy(docs_df)) == collect_row_counts(
        docs_df.filter("text IS NOT NULL")
    )


def test_sample_verdicts_match_sql_and_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).toArrow()
    assert_same_rows(verdicts, run_sql(queries_sql.QUALITY_VERDICTS, sample_dir))
    predictions = {
        row["doc_id"]: row["kept"]
        for row in verdicts.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_empty_input_returns_no_rows(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert (
        quality.apply_policy(ledger_df).collect()
        == quality.compute_rule_ablations(ledger_df).collect()
        == []
    )


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="Unknown rules: rude"):
        Policy("v9", ("rude",))
