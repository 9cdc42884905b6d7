"""Exact top-k search by inner product, with the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task builds a sorted list per dimension
for one shard and searches it for one block of queries; the per-shard results are then merged. Shards and blocks
are sized in vector components, so task memory doesn't grow with dimensionality, and low-dimensional vectors,
which need fewer partitions, are replicated to fewer tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from quotelake.session import shuffle_partitions

HIT_COLUMNS = ["query_id", "vec_id", "score"]


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantised to ``floor(scale * x)``, so that scores are exact.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    components = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite).select("vec_id", components.alias("embedding"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_size: int = 2**22,
    block_size: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Ties go to the smaller id, and a query never
    matches its own id. Rows with a null id, vector or component are dropped. Duplicate ids keep their
    lexicographically smallest vector. Shorter vectors are zero-padded. An error is raised if a score could
    overflow 64 bits. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    n_blocks = estimate_partition_count(queries, block_size)
    n_shards = max(
        estimate_partition_count(candidates, shard_size),
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
    )
    n_tasks = max(shuffle_partitions(spark), n_shards * n_blocks)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        is_valid = col("vec_id").isNotNull() & forall(
            "embedding", lambda x: x.isNotNull()
        )
        replicated = df.filter(is_valid).select(
            col("vec_id").cast("long"),
            col("embedding").cast("array<long>"),
            pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )
        return replicated.repartition(n_tasks, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    tiles = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def estimate_partition_count(vectors: DataFrame, partition_size: int) -> int:
    """Return how many partitions of about ``partition_size`` components are needed. An id counts as a component."""
    (n_components,) = vectors.agg(F.sum(array_size("embedding") + 1)).first()
    return math.ceil((n_components or 1) / partition_size)


class SortedLists:
    """Row indices of a matrix sorted by each dimension: all descending lists first, then all ascending lists."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.vstack([ascending[:, ::-1], ascending])

    def search(
        self, query: np.ndarray, k: int, exclude_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows not in ``exclude_mask``, their scores and the scan depth.

        Lists are scanned descending for positive query weights and ascending for negative ones, and each new row
        is scored in full. The query's inner product with the last values read bounds all unseen scores, so the scan
        stops once the ``k``-th score exceeds it. Equality isn't enough, as an unseen tie may have a smaller id.
        """
        n_rows, n_dims = self.vectors.shape
        nonzero_dims = np.flatnonzero(query)
        if not len(nonzero_dims):
            rows = np.flatnonzero(~exclude_mask)[:k]
            return rows, np.zeros_like(rows), 0
        weights = query[nonzero_dims]
        list_ids = nonzero_dims + n_dims * (weights < 0)
        seen, depth = exclude_mask.copy(), 0
        rows = scores = np.empty(0, np.int64)
        while depth < n_rows:
            batch = self.lists[list_ids, depth : depth + max(k, depth // 2)]
            depth += batch.shape[1]
            prev_seen = seen.copy()
            seen[batch] = True
            new_rows = np.flatnonzero(seen != prev_seen)
            rows, scores = _select_top_k(
                np.append(rows, new_rows),
                np.append(scores, self.vectors[new_rows] @ query),
                k,
            )
            threshold = self.vectors[batch[:, -1], nonzero_dims] @ weights
            if len(rows) == k and scores[-1] > threshold or seen.all():
                break
        return rows, scores, depth


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort([rows, -scores])[:k]
    return rows[order], scores[order]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        # Components beyond the other side's longest vector would only be multiplied by zero padding.
        n_dims = max(
            1,
            min(
                np.max(side["embedding"].combine_chunks().value_lengths())
                for side in (block, shard)
            ),
        )
        (query_ids, queries), (ids, vectors) = _to_matrix(block, n_dims), _to_matrix(
            shard, n_dims
        )
        if (
            np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
        ).max() >= 2.0**63:
            raise OverflowError(
                "The components are too large for scores of 64 bits; choose a smaller scale."
            )
        index = SortedLists(vectors)
        for query_id, query in zip(query_ids, queries):
            rows, scores, _ = index.search(query, k, ids == query_id)
            hits.append(np.array([np.full(len(rows), query_id), ids[rows], scores]))
    return pa.table(list(np.hstack(hits)), HIT_COLUMNS)


def _to_matrix(rows: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and their vectors, truncated or zero-padded to ``n_dims`` components."""
    ids = rows["vec_id"].to_numpy()
    embeddings = pc.list_slice(rows["embedding"].combine_chunks(), 0, n_dims)
    vectors = np.zeros((len(ids), n_dims), np.int64)
    vectors[np.arange(n_dims) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        first_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, vectors[first_indices]
