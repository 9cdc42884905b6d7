from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from quotelake.llm import queries
from quotelake.llm.mixing import MixConfig, cyclic_weights, mix, plan_mix
from tests.llm.corpus import add_conflicting_columns
from tests.tables import collect_row_counts, make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_100_word_sources(spark, sources):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources * 50)],
    )


def get_target_and_sampled_totals(plan_df):
    totals_df = plan_df.groupBy("source", "target").sum("taken")
    return {
        source: (pytest.approx(target), sampled)
        for source, target, sampled in collect_rows(totals_df)
    }


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    weights_df = cyclic_weights(
        make_100_word_sources(spark, ["a", "B", None, "\U0001f600", "\uffff"]),
        [5, 2, 1],
    )
    assert dict(collect_rows(weights_df)) == {
        "B": 5,
        "a": 2,
        "\uffff": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_sources_are_indexed_globally_across_range_partitions(spark):
    session = spark.newSession()
    sources = [f"host-{i}.example" for i in range(5000)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = make_df(
        session,
        DOCUMENTS_SCHEMA,
        [(0, "", source) for source in [None, *sources, *sources[:1] * 2500]],
    )
    weights_df = cyclic_weights(
        add_conflicting_columns(docs_df, ["range", "count", "before"]), [5, 2, 1]
    )
    assert dict(collect_rows(weights_df)) == {
        source: [5, 2, 1][i % 3] for i, source in enumerate([*sorted(sources), None])
    }
    assert (
        max(
            collect_row_counts(
                weights_df.select(spark_partition_id(), "weight")
            ).values()
        )
        < len(sources) / 4
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of the 600-word budget, a's 400 is capped at 200. That raises b to 240, also capped; c and d split the remaining 200.
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 20), ("b", 6), ("c", 3), ("d", 1), ("absent", 9)]
    )
    plan_df = plan_mix(make_100_word_sources(spark, list("abcd")), weights_df)
    assert get_target_and_sampled_totals(plan_df) == {
        "a": (200, 200),
        "b": (200, 200),
        "c": (150, 150),
        "d": (50, 50),
    }


def test_mix_is_under_budget_when_all_weighted_sources_reach_fractional_cap(spark):
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 1), (None, 1), (None, 1), ("b", -1), ("c", None)]
    )
    plan_df = plan_mix(
        make_100_word_sources(spark, ["a", None, "b", "c"]),
        weights_df,
        MixConfig(3, 2.5),
    )
    assert get_target_and_sampled_totals(plan_df) == {
        "a": (250, 250),
        None: (250, 250),
        "b": (0, 0),
        "c": (0, 0),
    }


def test_sampled_totals_are_within_half_a_document_of_source_targets(spark, sample_dir):
    plan_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (plan_pdf.taken == plan_pdf["size"] * plan_pdf.copies).all()
    assert set(plan_pdf.copies) == {0, 1, 2}
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )


def test_edge_case_rows_are_replicated_as_planned_regardless_of_partitioning(spark):
    rows = [(doc_id, "w " * (doc_id % 7), "hot") for doc_id in range(300)] + [
        (1, "w ", "hot"),
        (None, "a\xa0b", None),
    ]
    rows += [(400, None, "blank"), (401, "", "blank"), (402, "word " * 100_000, "long")]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        ["size", "copies", "match", "draw", "weight"],
    )
    weights_df = make_df(
        spark, WEIGHTS_SCHEMA, [("hot", 1), ("long", 110), ("blank", 1), (None, 1)]
    )
    config = MixConfig(seed=5)
    plan_rows = plan_mix(docs_df, weights_df, config).collect()
    assert {row.doc_id: row.size for row in plan_rows if row.source != "hot"} == {
        None: 1,
        400: 0,
        401: 0,
        402: 100_000,
    }
    assert {row.copies for row in plan_rows if row.source == "hot"} == {1, 2}
    expected = Counter(
        (*row[:3], *docs_df.columns[3:]) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        collect_row_counts(mix(docs_df.repartition(5), weights_df, config)) == expected
    )
    assert collect_row_counts(mix(docs_df, weights_df, MixConfig(seed=6))) != expected


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, [1])).collect() == []
