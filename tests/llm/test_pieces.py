from __future__ import annotations

import os
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quotelake.llm import inputs, pieces, queries
from quotelake.llm.piece_model import PieceModel, Segmenter
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import make_df, collect_rows

TEXTS = [
    "",
    " ",
    "  two  spaces   ",
    " " * 70,
    "tab\tline\nend;\r\n\n x",
    "<s><0x0A>",
    "梦 🙂 ǅ\0",
    "a" * 300_000,
]
TEXTS += ["unbelievable unbelievably unbelief", generate_text(30_000, 1)]
# Protobuf overrides to append to a model file: set the type to unigram, or collapse spaces and disable the dummy prefix.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x04\x18\x00\x20\x01"


@pytest.fixture(scope="module")
def model():
    return inputs.load_piece_model()


@pytest.fixture(scope="module")
def model_bytes(model):
    return Path(os.environ["TOKENIZER_DIR"], inputs.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


@settings(deadline=None, database=None)
@given(st.sets(st.text("aeinrst.é梦🜁", min_size=1, max_size=14), max_size=30))
def test_word_segmentation_matches_sentencepiece(segmenter, library, words):
    actual = dict(segmenter.segment(f" {word}" for word in words))
    assert actual == {
        f" {word}": array("i", library.encode(word)).tobytes() for word in words
    }


def test_shared_prefix_is_scored_once(model):
    segmenter = Segmenter(model)
    dict(segmenter.segment([" interval", " inter", " internet", " internal"]))
    assert segmenter.nodes_scored == len(" inter" + "val" + "net" + "al")


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_dir, library
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, library.encode(list(texts.values())))
    ]
    assert sorted(collect_rows(queries.document_tokens(spark, sample_dir))) == sorted(
        expected
    )


def test_encodes_edge_case_rows_in_small_batches(spark, model, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED_WORDS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = [None, None, *TEXTS, None, *TEXTS, "a▁mark"]
    docs_df = add_conflicting_columns(
        documents(session, [(None, text) for text in texts]), ["encoded", "token_ids"]
    )
    actual = collect_rows(
        pieces.encode_checked(docs_df.coalesce(1), model),
        "token_ids",
        "round_trip",
        "encoded",
    )
    assert actual == [
        (None if text is None else library.encode(text), text != "a▁mark", "encoded")
        for text in texts
    ]


@pytest.mark.parametrize("changes", [SQUEEZING, AS_UNIGRAM + SQUEEZING])
def test_model_variants_match_sentencepiece(spark, model_bytes, tmp_path, changes):
    (tmp_path / "changed.model").write_bytes(model_bytes + changes)
    texts = [
        "",
        "  the   interval ",
        "unbelievably internal",
        "梦🜁",
        *generate_text(300, 2).split(),
    ]
    encoded_df = pieces.encode(
        documents(spark, enumerate(texts)), PieceModel.load(tmp_path / "changed.model")
    )
    expected = SentencePieceProcessor(model_proto=model_bytes + changes).encode(texts)
    assert [ids for (ids,) in collect_rows(encoded_df, "token_ids")] == expected


def test_batch_slices_are_concatenated_in_order(spark, model, library, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 300)
    texts = [generate_text(i % 9, i) if i % 7 else None for i in range(400)]
    encoded_df = pieces.encode_checked(documents(spark, enumerate(texts)), model)
    actual = collect_rows(
        pieces.decode(encoded_df, model, "again").orderBy("doc_id"),
        "token_ids",
        "again",
        "round_trip",
    )
    assert actual == [
        (None if text is None else library.encode(text), text, True) for text in texts
    ]


def test_decodes_control_unknown_and_invalid_token_ids(spark, model, library):
    (word_id,) = library.encode("word")
    cases = [
        ([1, word_id, word_id, 2], "word word"),
        ([word_id, 3 + 0xFF], "word\ufffd"),
        ([], ""),
        (None, None),
    ]
    cases += [
        ([word_id, unknown_id], "word ⁇ ") for unknown_id in (0, -1, 32_000, None)
    ]
    tokens_df = make_df(spark, "token_ids array<int>", [case[:1] for case in cases])
    assert collect_rows(pieces.decode(tokens_df, model)) == cases


def test_rejects_model_with_normalisation_rules(model_bytes, tmp_path):
    (tmp_path / "changed.model").write_bytes(model_bytes + b"\x1a\x03\x12\x01x")
    with pytest.raises(ValueError, match="normalise"):
        PieceModel.load(tmp_path / "changed.model")


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.encode_checked(documents(spark, []), model).collect() == []
