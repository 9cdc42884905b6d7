from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import suffix_dedup
from quotelake.llm.front_coding import front_code, merge_runs
from quotelake.llm.suffix_dedup import SuffixSortConfig, remove_repeats
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def brute_force_dedup(rows, window_size):
    """Compute each row's expected removed spans and kept bytes by indexing every sliding window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    results = Counter()
    for doc_id, text in encoded_docs:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                removed_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        results[
            doc_id,
            tuple(run.span() for run in re.finditer(b"\1+", removed_mask)),
            kept_bytes,
        ] += 1
    return results


def outcome(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0a\x7f", min_size=5, max_size=5), min_size=1, max_size=12),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sort_order_and_lcp_lengths(runs):
    runs = [sorted(text.encode() for text in run) for run in runs]
    encoded_runs = [
        front_code(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5))
        for run in runs
    ]
    order, lcp_lengths = merge_runs(encoded_runs, 5)
    strings = [text for run in runs for text in run]
    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert lcp_lengths.tolist() == [0] + [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def test_front_coding_omits_shared_prefixes():
    encoded = front_code(
        np.frombuffer(b"abcd" b"abce" b"abce" b"bbcd", np.uint8).reshape(-1, 4)
    )
    assert (encoded.shared.tolist(), encoded.tails) == (
        [0, 3, 4, 0],
        b"abcd" b"e" b"bbcd",
    )


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, passage),
        (2, f"<{passage}>"),
        (3, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeats(documents(spark, rows).coalesce(1)).collect()
    }
    assert (results_by_id[2].removed_spans, results_by_id[2].kept_bytes) == (
        [(1, 51)],
        b"<>",
    )
    assert [doc_id for doc_id, row in results_by_id.items() if row.removed_spans] == [2]


@pytest.mark.parametrize(
    "sort",
    [
        SuffixSortConfig(),
        SuffixSortConfig(50, 4000, 3),
        SuffixSortConfig(12, 3000, 20),
        SuffixSortConfig(3, 9000, 10**6),
    ],
    ids=str,
)
def test_edge_case_rows_match_brute_force(spark, sort):
    rng, passage = Random(1), generate_text(60, 0)
    rows = [
        (
            i,
            generate_text(20, i)
            + passage[rng.randrange(80) : rng.randint(99, 299)]
            + "!",
        )
        for i in range(40)
    ]
    rows += [
        (100 + i, "".join(rng.choices("ab\0", [9, 1, 1], k=rng.randrange(300))))
        for i in range(40)
    ]
    rows += [
        (-5, None),
        (-4, ""),
        (None, passage),
        (7, rows[7][1]),
        (7, generate_text(50, 77)),
        (200, generate_text(30, 5) * 3),
    ]
    rows += [
        (201, "a" * 70_000),
        (202, "x" + "a" * 40_000 + "yz" * 300),
        (203, "é" * 90),
        (2**62, "ũé" + "é" * 40),
    ]
    rng.shuffle(rows)
    assert outcome(
        remove_repeats(documents(spark, rows).repartition(3), sort)
    ) == brute_force_dedup(rows, sort.window)


def test_sample_documents_match_brute_force_with_multiple_lanes_per_range(
    spark, sample_root, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 3)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_root / "sf0.001", "documents")
    ]
    result_df = remove_repeats(
        documents(spark, rows), SuffixSortConfig(block_bytes=60_000)
    )
    assert outcome(result_df) == brute_force_dedup(rows, 50)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_other_columns_pass_through(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(1, None), (2, "é")]), ["doc", "row", "block", "kept_bytes"]
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    assert (
        sorted(result_df.drop("kept_bytes", "removed_spans").collect())
        == docs_df.drop("kept_bytes").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
