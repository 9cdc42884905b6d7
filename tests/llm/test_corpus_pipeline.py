from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from quotelake.llm import inputs, pieces
from quotelake.sources.scratch import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.tables import make_df, collect_rows, write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic email address.
EMAIL_ADDRESS = "nobody.1@mail.example.org"


def test_every_stage_transforms_edge_case_rows(spark):
    long_text = generate_text(30_000, 1)
    rows = [
        (1, long_text, "a"),
        (2, f"{long_text} again", "b"),
        (3, f"{generate_text(90, 3)} {EMAIL_ADDRESS}", None),
    ]
    rows += [
        (None, generate_text(90, 4), "b"),
        (4, None, "a"),
        (5, "", "a"),
        (6, "spam " * 99, "a"),
        rows[2],
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
    )
    stage_dfs = [
        add_conflicting_columns(
            docs_df, ["size", "match", "n_words", "fingerprint", "copies", "digest"]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))

    ids_per_stage = [
        sorted(doc_id or 0 for (doc_id,) in collect_rows(df, "doc_id"))
        for df in stage_dfs[1:]
    ]
    assert ids_per_stage == [
        [0, 1, 2, 3, 3],
        [0, 1, 3],
        [0, 1, 3],
        [0, 0, 1, 3, 3],
        [0, 0, 1, 3, 3],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    decoded = dict(
        collect_rows(
            pieces.decode(stage_dfs[-1], inputs.load_piece_model()), "doc_id", "text"
        )
    )
    assert decoded[1] == long_text
    assert "@" in decoded[3] and EMAIL_ADDRESS not in decoded[3]


def test_failed_run_resumes_from_last_complete_checkpoint(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name):
        def append_stage_name(spark, docs, data_dir):
            started_stages.append(name)
            should_fail = lit(started_stages == ["a", "b"]) & (col("doc_id") == 2)
            return docs.withColumn(
                "text",
                concat(
                    "text", when(should_fail, raise_error("made-up")).otherwise(name)
                ),
            )

        return name, append_stage_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(doc_id, "", None, None, 0) for doc_id in (1, 2)],
    )
    args = spark, str(tmp_path), str(tmp_path / "out")
    with pytest.raises(Exception, match="made-up"):
        corpus_pipeline.run_with_checkpoints(*args)
    for _ in range(2):
        assert sorted(
            collect_rows(corpus_pipeline.run_with_checkpoints(*args), "doc_id", "text")
        ) == [(1, "abc"), (2, "abc")]
    assert started_stages == ["a", "b", "b", "c"]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert tokens_df.collect() == []
