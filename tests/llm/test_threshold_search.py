from __future__ import annotations

import math

import numpy as np
import pytest

from quotelake.llm import queries, queries_sql
from quotelake.llm.threshold_search import (
    SortedLists,
    estimate_partition_count,
    quantise,
    top_k,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import run_sql, add_conflicting_columns
from tests.tables import make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(vectors, k):
    for query_id, query in sorted(vectors.items()):
        scored = [
            (-sum(map(math.prod, zip(query, vec))), vec_id)
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    ("k", "shard_size", "block_size"),
    [(1, 4000, 4000), (5, 160, 240), (500, 280, 4000)],
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, k, shard_size, block_size
):
    vectors = dict(
        enumerate(np.random.default_rng(k).integers(-2, 3, (150, 3)).tolist(), -9)
    )
    vectors |= {
        200: [],
        201: [0, 0, 0],
        202: [1],
        203: [1, 1, 1, 5],
        204: [2**30, 1, -(2**30)],
    }
    dirty_rows = [
        (200, []),
        (202, [2]),
        (None, [9, 9, 9]),
        (300, None),
        (301, [9, None, 9]),
    ]
    df = add_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*dirty_rows, *vectors.items()]),
        ["shard", "block", "score", "rank"],
    )
    assert sorted(collect_rows(top_k(df, df, k, shard_size, block_size))) == list(
        brute_force_top_k(vectors, k)
    )


def test_partition_count_scales_with_vector_dimension(spark):
    dfs = [
        make_df(spark, VECTORS_SCHEMA, [(vec_id, [1] * dim) for vec_id in range(100)])
        for dim in (9, 99, 999)
    ]
    assert [estimate_partition_count(df, 1000) for df in dfs] == [1, 10, 100]


def test_single_high_dimensional_candidate_is_scored_correctly(spark):
    vectors = {vec_id: [vec_id % 7, 1] for vec_id in range(2000)} | {
        2000: [9] * 500_000
    }
    result = top_k(
        make_df(spark, VECTORS_SCHEMA, [(1, vectors[1])]),
        make_df(spark, VECTORS_SCHEMA, list(vectors.items())),
        k=2,
    )
    assert sorted(collect_rows(result)) == [(1, 1, 2000, 18), (1, 2, 6, 7)]


def test_search_stops_early_once_top_k_scores_exceed_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([3, -2, 0])
    indices, scores, depth = SortedLists(vectors).search(
        query, 10, np.zeros(len(vectors), bool)
    )
    assert (
        indices.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    )
    assert scores.tolist() == (vectors[indices] @ query).tolist()
    assert depth < len(vectors) / 20


def test_quantise_floors_components_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 1.0009],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
    ]
    df = make_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(embeddings))
    )
    assert collect_rows(quantise(df)) == [(0, [512, -1, 1024]), (5, [])]


def test_int64_score_overflow_raises(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="too large"):
        top_k(df, df).collect()


def test_empty_inputs_return_no_rows(spark):
    one_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(one_row_df, empty_df).collect()
        == top_k(empty_df, one_row_df).collect()
        == top_k(one_row_df, one_row_df).collect()
        == []
    )


def test_sample_vectors_match_sql(spark, sample_dir):
    result = queries.nearest_vectors(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(queries_sql.NEAREST_VECTORS, sample_dir))
