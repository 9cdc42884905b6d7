"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle Hamming search.

Two fingerprints are within a Hamming radius if and only if some value is within half that radius of both. Each
distinct fingerprint is expanded to its variants within half the radius, and shuffling by variant co-locates similar
fingerprints. Unlike an LSH band, a variant is a full 64-bit key: unrelated documents don't collide regardless
of corpus size, and the number of fingerprints per key is bounded by the size of one Hamming ball.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from quotelake.llm.columns import (
    join_lookup,
    unique_column_name,
    limit_arrow_batch_size,
    utf8_bytes,
)
from quotelake.operators.components import connected_components
from quotelake.operators.joins import broadcast_if_small
from quotelake.session import shuffle_partitions
from quotelake.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
MAX_RADIUS = 5
VARIANTS_PER_TASK = 8_000_000
LINKS_PER_TASK = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the minimum id reachable through fingerprints at most ``radius`` bits apart.
    Null or blank text has fingerprint zero and is matched normally. Duplicate rows are preserved.
    Rows with a null id still connect other rows; ``component_id`` is null if every id in the group is null.
    Text is never truncated. Empty input yields no rows, and other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the minimum non-null id if any.

    The lookup table covers only the rows to drop, so text isn't shuffled as long as that table can be broadcast.
    """
    members = _assign_groups(docs, shingle_words, radius)
    is_canonical = col("doc_id").eqNullSafe(col("component_id")) & (
        col("text_key") == col("first_key")
    )
    canonical_counts = members.groupBy("doc_id", "text_key").agg(
        count_if(is_canonical).alias("firsts")
    )
    duplicate_keys = materialize(canonical_counts.filter(col("firsts") != 1))
    count_col = unique_column_name(docs, "firsts")
    join_keys = {"doc_id": col("doc_id"), "text_key": xxhash64("text")}
    joined_df = join_lookup(
        docs,
        broadcast_if_small(duplicate_keys),
        join_keys,
        lambda match: {count_col: match["firsts"]},
    )
    deduplicated_df = joined_df.filter(col(count_col).isNull())
    if not duplicate_keys.filter(col("firsts") > 1).isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.filter(col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.drop(count_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes, including duplicates.

    Only ASCII letters are lower-cased. Text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return distinct (``fingerprint``, ``hub``) edges within ``radius`` that preserve near-duplicate connectivity.

    A variant's hub is the minimum fingerprint within ``radius // 2`` bits of it. Fingerprints sharing a variant
    are within ``radius`` of its hub and link only to the hub, so a hot key yields at most one edge per row.

    An odd radius needs one extra bit flip. One of any two fingerprints has the majority of their differing
    bits set, so the variants at the extra distance only need to clear bits.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be 0 to {MAX_RADIUS} bits.")
    half_radius, is_odd = divmod(radius, 2)
    variants_per_row = sum(
        math.comb(BITS, distance) for distance in range(half_radius + 1)
    ) + is_odd * math.comb(BITS // 2, half_radius + 1)
    n_partitions = max(
        shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() * variants_per_row // VARIANTS_PER_TASK,
    )
    fingerprint_col = col("fingerprint")
    distinct_df = (
        fingerprints.select(fingerprint_col)
        .filter(fingerprint_col.isNotNull())
        .distinct()
        .repartition(n_partitions)
    )

    inner_variants = _shuffled_variants(
        distinct_df, range(half_radius + 1), n_partitions
    )
    candidates = inner_variants.withColumn(
        "hub", F.min(fingerprint_col).over(Window.partitionBy("variant"))
    )
    if is_odd:
        outer_variants = _shuffled_variants(
            distinct_df, [half_radius + 1], n_partitions, only_clearing=True
        )
        hubs = inner_variants.groupBy("variant").agg(
            F.min(fingerprint_col).alias("hub")
        )
        candidates = candidates.union(
            outer_variants.join(hubs.hint("shuffle_hash"), "variant")
        )
    pairs = (
        candidates.filter(fingerprint_col != col("hub"))
        .select(fingerprint_col, "hub")
        .distinct()
    )
    return pairs.filter(bit_count(fingerprint_col.bitwiseXOR(col("hub"))) <= radius)


def _shuffled_variants(
    df: DataFrame,
    distances: Iterable[int],
    n_partitions: int,
    only_clearing: bool = False,
) -> DataFrame:
    """Explode each ``fingerprint`` into every ``variant`` at the given Hamming distances, partitioned by variant.

    The shuffle carries the mask index instead of the variant, adding two bytes per row rather than eight.
    """
    bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    mask_literals = ", ".join(
        f"{sum(flipped_bits)}L"
        for distance in distances
        for flipped_bits in combinations(bits, distance)
    )
    fingerprint_col = col("fingerprint")
    masks = expr(f"array({mask_literals})")
    exploded_df = df.select(fingerprint_col, posexplode(masks).alias("number", "mask"))
    if only_clearing:
        exploded_df = exploded_df.filter(
            fingerprint_col.bitwiseAND(col("mask")) == col("mask")
        )
    variant = coalesce(fingerprint_col.bitwiseXOR(masks[col("number")]), lit(0))
    return (
        exploded_df.drop("mask")
        .repartition(n_partitions, variant)
        .select(variant.alias("variant"), fingerprint_col)
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root`` for every linked fingerprint except the minimum of each component.

    Edges are first reduced to star graphs within bounded partitions, which avoids most distributed iterations.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.array([batch[0], batch[1]]) for batch in batches]:
            yield pa.record_batch(
                list(_find_local_components(np.hstack(edge_arrays))), ["node", "root"]
            )

    materialized_edges = materialize(edges)
    partitioned_edges = materialized_edges.repartition(
        1 + materialized_edges.count() // links_per_task
    )
    return connected_components(
        partitioned_edges.mapInArrow(reduce_partition, "node long, root long")
    )


def _find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x N edge array and, for each, the minimum node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's id, ``text_key`` and fingerprint, plus the id and ``first_key`` of its group's canonical row."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    limit_arrow_batch_size(docs.sparkSession)
    text_key = xxhash64("text").alias("text_key")
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            text_key,
            compute_fingerprints(utf8_bytes("text")).alias("fingerprint"),
        )
    )
    roots = find_connected_components(
        find_near_duplicate_links(fingerprints_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = fingerprints_df.join(broadcast_if_small(roots), "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "text_key"))
    canonical_df = members.groupBy("root").agg(
        canonical["doc_id"].alias("component_id"),
        canonical["text_key"].alias("first_key"),
    )
    # Materialize the aggregate before the join so Spark can split skewed partitions.
    return members.join(materialize(canonical_df), "root")
