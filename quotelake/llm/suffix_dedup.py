"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Pack documents into compressed blocks, which are written and shuffled once (``suffix_blocks``).
2. Count seeds, using a four-byte hash per anchor, and drop those that occur once. They can't be duplicates.
3. Sort each block's remaining suffixes into runs, split them at shared range boundaries and front-code the segments.
4. Merge the segments of each suffix array range with a loser tree (``front_coding``). The longest common
   prefix (LCP) lengths from the merge identify equal windows (``suffix_runs``).
5. Cogroup the duplicate spans with their blocks and remove them.

Hashes are used only to select and partition suffixes. Every duplicate is verified by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct
from pyspark.sql.types import StructType

from quotelake.llm.columns import limit_arrow_batch_size
from quotelake.llm.suffix_blocks import HASH_MULTIPLIER, SPAN, Block, iter_blocks
from quotelake.llm.suffix_runs import RunBuilder, find_duplicate_spans
from quotelake.session import shuffle_partitions
from quotelake.sources.scratch import materialize

# Cap on broadcast range boundaries. If the corpus or cluster needs more merges, ranges are hash-partitioned into lanes.
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 32
# Sentinel range id for duplicate spans already found within a run. They pass through the merge unchanged.
SETTLED = -1
RESULTS = "removed_spans array<struct<start: int, stop: int>>, kept_bytes binary"
SEGMENTS = pa.schema(
    {
        "block": pa.int64(),
        "range": pa.int64(),
        "lane": pa.int64(),
        "suffixes": pa.binary(),
        "settled": pa.binary(),
    }
)


@dataclass(frozen=True)
class SuffixSortConfig:
    """Suffix sort settings. ``window`` is the minimum length of a duplicate, in bytes.

    The other two affect performance only: a task holds the suffixes of about ``block_bytes`` of text, and
    a seed that occurs more than ``crowd`` times is treated as skewed and has its windows spread over many tasks.
    """

    window: int = 50
    block_bytes: int = 8 * 2**20
    crowd: int = 50_000

    def __post_init__(self) -> None:
        if not 3 <= self.window <= 4096:
            raise ValueError("The window must be 3 to 4096 bytes long.")


def remove_repeats(
    docs: DataFrame, sort: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove from each text every window that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets ``[start, stop)``, and ``kept_bytes``,
    the rest of the UTF-8 text. A span may split a multi-byte character. Windows are compared on the original text.

    Null text is treated as empty, and text shorter than a window is unchanged. Repeats within one id are ignored,
    so duplicate rows get identical results. A row with a null id keeps its text and doesn't affect other rows.
    Empty input returns no rows. Other columns pass through unless their names collide with an output column.
    """
    limit_arrow_batch_size(docs.sparkSession)
    passthrough = struct("*").withField("text", lit("")).alias("row")
    rows = docs.select(
        col("doc_id").cast("long").alias("doc"), col("text").cast("binary"), passthrough
    )
    blocks = materialize(_build_blocks(rows, sort))

    def remove_spans(packed: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = Block.unpack(packed["rows"][0])
        removed_spans, kept_bytes = block.cut(
            np.frombuffer(b"".join(duplicates["spans"].to_pylist()), SPAN)
        )
        return block.rows.append_column("removed_spans", removed_spans).append_column(
            "kept_bytes", kept_bytes
        )

    schema = StructType([*rows.schema, *StructType.fromDDL(RESULTS)])
    result = _apply_per_block(
        blocks, _find_repeated_spans(blocks, sort), remove_spans, schema
    )
    row = col("row").withField("text", col("text").cast("string"))
    row = row.withField("removed_spans", col("removed_spans")).withField(
        "kept_bytes", col("kept_bytes")
    )
    return result.select(row.alias("row")).select("row.*")


def _apply_per_block(
    blocks: DataFrame, other: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Cogroup each block with its rows in ``other`` and apply ``func``. All calls reuse one shuffle of the blocks."""
    return (
        blocks.select("block", "rows")
        .groupBy("block")
        .cogroup(other.groupBy("block"))
        .applyInArrow(func, schema)
    )


def _find_repeated_spans(blocks: DataFrame, sort: SuffixSortConfig) -> DataFrame:
    """Return arrays of possibly overlapping ``spans`` that together cover each ``block``'s duplicate windows."""
    spark = blocks.sparkSession
    n_buckets = max(
        1, math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / sort.block_bytes)
    )
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(blocks, min(1.0, MAX_RANGES / n_buckets), sort.window)
    )
    n_lanes = math.ceil(
        max(n_buckets, shuffle_partitions(spark)) / min(n_buckets, MAX_RANGES)
    )

    def build_segments(packed: pa.Table, seeds: pa.Table) -> pa.Table:
        block_id = packed["block"][0].as_py()
        block = Block.unpack(packed["rows"][0])
        anchors = block.anchors(sort.window)
        builder = RunBuilder(block, sort.window)
        seed_counts = _lookup_seed_counts(_seed_keys(anchors, n_buckets), seeds)
        rows = []
        for runs, fanout in (
            (
                builder.at_anchors(
                    anchors[(seed_counts > 1) & (seed_counts <= sort.crowd)]
                ),
                n_lanes,
            ),
            (
                builder.at_every_window(anchors[seed_counts > sort.crowd]),
                n_lanes * sort.window // 2,
            ),
        ):
            for run in runs:
                rows += [
                    (block_id, *segment, None)
                    for segment in run.segments(boundaries.value, fanout)
                ]
                rows.append((block_id, SETTLED, block_id, None, run.settled.tobytes()))
        return pa.Table.from_pylist(
            [dict(zip(SEGMENTS.names, row)) for row in rows], SEGMENTS
        )

    def merge_range(rows: pa.Table) -> pa.Table:
        if rows["range"][0].as_py() == SETTLED:
            return pa.table({"block": rows["block"], "spans": rows["settled"]})
        segment_spans = find_duplicate_spans(rows["suffixes"].to_pylist(), sort.window)
        return pa.table(
            {
                "block": rows["block"],
                "spans": [spans.tobytes() for spans in segment_spans],
            }
        )

    schema = "block long, range long, lane long, suffixes binary, settled binary"
    segments = _apply_per_block(
        blocks,
        _find_repeated_seeds(blocks, n_buckets, sort.window),
        build_segments,
        schema,
    )
    # Segments are small but expensive to merge, so repartition explicitly to stop Spark from coalescing by size.
    ranges = segments.repartition(shuffle_partitions(spark), "range", "lane").groupBy(
        "range", "lane"
    )
    return ranges.applyInArrow(merge_range, "block long, spans binary").filter(
        length("spans") > 0
    )


def _build_blocks(rows: DataFrame, sort: SuffixSortConfig) -> DataFrame:
    """Pack the rows into compressed blocks, each with a sample of its suffixes."""
    stride = max(1, sort.block_bytes // SAMPLES_PER_RANGE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, sort.block_bytes), first_block_id
        ):
            starts = range(
                np.random.default_rng(block_id).integers(stride),
                len(block.text),
                stride,
            )
            sample = pa.array(
                [[block.text[start : start + sort.window] for start in starts]],
                pa.list_(pa.binary()),
            )
            values = [[block_id], [len(block.text)], [block.pack()], sample]
            yield pa.record_batch(values, ["block", "size", "rows", "sample"])

    return rows.mapInArrow(
        pack_partition, "block long, size long, rows binary, sample array<binary>"
    )


def _sample_range_boundaries(
    blocks: DataFrame, fraction: float, window: int
) -> np.ndarray:
    """Pick evenly spaced boundaries from a sample of at most about ``MAX_RANGES * SAMPLES_PER_RANGE`` suffixes."""
    sample = (
        blocks.select(explode("sample").alias("suffix"))
        .sample(fraction, seed=0)
        .toArrow()
    )
    sorted_suffixes = np.sort(np.array(sample["suffix"].to_pylist(), f"S{window}"))
    return np.unique(sorted_suffixes[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])


def _seed_keys(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return a key for each anchor's seed: its bucket in the high 32 bits and its truncated hash in the low 32."""
    bucket = (anchors["hash"] * HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    ) % n_buckets
    return bucket << 32 | anchors["hash"].astype(np.uint32)


def _find_repeated_seeds(blocks: DataFrame, n_buckets: int, window: int) -> DataFrame:
    """Return lists of each ``block``'s ``seeds`` that occur more than once in the corpus, with their ``totals``.

    Counts are pre-aggregated per block. Hash collisions only add a few extra suffixes to the sort.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["rows"])
        ):
            keys, counts = np.unique(
                _seed_keys(Block.unpack(rows).anchors(window), n_buckets),
                return_counts=True,
            )
            buckets, starts = np.unique(keys >> 32, return_index=True)
            offsets = np.append(starts, len(keys))
            lists = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [buckets, np.full(len(buckets), block_id), *lists],
                ["bucket", "block", "seeds", "counts"],
            )

    def sum_counts(rows: pa.Table) -> pa.Table:
        seed_lists = rows["seeds"].combine_chunks()
        seeds = seed_lists.flatten().to_numpy().view(np.uint32)
        _, group_ids = np.unique(seeds, return_inverse=True)
        totals = np.bincount(group_ids, _flatten_to_numpy(rows["counts"])).astype(
            np.int64
        )[group_ids]
        repeated = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(
            repeated, np.append(0, np.cumsum(seed_lists.value_lengths()))
        )
        keys = np.int64(rows["bucket"][0].as_py() << 32) | seeds
        columns = [
            pa.ListArray.from_arrays(offsets, values[repeated])
            for values in (keys, totals)
        ]
        return pa.table([rows["block"], *columns], ["block", "seeds", "totals"]).filter(
            np.diff(offsets) > 0
        )

    partial_counts = blocks.select("block", "rows").mapInArrow(
        count_per_block, "bucket long, block long, seeds array<int>, counts array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "block long, seeds array<long>, totals array<long>"
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _lookup_seed_counts(keys: np.ndarray, repeated: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a block's seeds."""
    indices = pc.index_in(
        keys, pa.array(_flatten_to_numpy(repeated["seeds"]))
    ).fill_null(-1)
    return np.append(_flatten_to_numpy(repeated["totals"]), 1)[indices.to_numpy()]
