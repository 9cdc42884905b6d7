"""Mix sources to target weights using capped water-filling.

Only one row per source and a few numeric columns per document are shuffled. For each source, the plan holds
the number of full epochs and a seeded hash cutoff up to which documents get one extra copy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from quotelake.llm.columns import WORD_PATTERN, join_lookup, unique_column_name
from quotelake.operators.joins import broadcast_if_small
from quotelake.sources.scratch import materialize

SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``volume`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("Volume and epochs can't be negative.")


def cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last.

    There can be as many sources as hosts in a crawl, so they are range-partitioned and numbered in parallel.
    Only the range counts go through a single task and are broadcast, with at most one range per shuffle partition.
    """
    order = asc_nulls_last("source")
    count = col("count")
    partitioned_df = materialize(
        docs_df.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("range", spark_partition_id())
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .withColumn("before", F.sum(count).over(Window.orderBy("range")) - count)
    )
    source_index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = lit([float(weight) for weight in weights])[
        (source_index % len(weights)).cast("int")
    ]
    return partitioned_df.join(broadcast(offsets_df), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (sampled words) to each document.

    The volume is allocated to sources in proportion to ``weight``. Allocations above a source's cap are
    clamped and the excess is redistributed until none exceeds its cap. If every source is capped, the mix falls
    short of the volume. Documents are sampled whole, so each source is within half a document of its target.

    Null is treated as a regular source. Sources without a positive weight get no copies, and duplicate weights
    are summed. Null or blank text has size 0. Rows with the same id and text are counted separately but
    sampled together. The result depends only on the rows and the seed. Empty input returns no rows. Other
    columns pass through unless their names collide with an output column.
    """

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        source_columns = {name: source_plan[name] for name in ("source_size", "target")}
        return {
            "size": _word_count(),
            **source_columns,
            "copies": _copy_count(source_plan, config),
        }

    planned_df = join_lookup(
        docs_df,
        _plan_sources(docs_df, weights_df, config),
        {"source": col("source")},
        build_output_columns,
    )
    return planned_df.withColumn("taken", col("size") * col("copies"))


def mix(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, replicating each row by its ``plan_mix`` copy count. Columns are unchanged."""
    copies_col = unique_column_name(docs_df, "copies")
    plan_df = _plan_sources(docs_df, weights_df, config)
    with_copies_df = join_lookup(
        docs_df,
        plan_df,
        {"source": col("source")},
        lambda source_plan: {copies_col: _copy_count(source_plan, config)},
    )
    return with_copies_df.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(copies_col)


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _sample_hash(config: MixConfig) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    )


def _copy_count(source_plan: Column, config: MixConfig) -> Column:
    return (
        source_plan["epochs"]
        + when(_sample_hash(config) <= source_plan["last_draw"], 1).otherwise(0)
    ).cast("int")


def _plan_sources(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and hash cutoff (``last_draw``) for the partial epoch."""
    hashed_df = materialize(
        docs_df.select(
            "source", _word_count().alias("size"), _sample_hash(config).alias("draw")
        )
    )
    positive_weights_df = weights_df.filter(col("weight") > 0).select(
        "source", col("weight").cast("double")
    )
    sources_df = materialize(
        hashed_df.unionByName(positive_weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").alias("weight"),
            F.count("draw").alias("documents"),
        )
        .fillna(0, ["source_size", "weight"])
    )
    total_words, max_docs_per_source = sources_df.agg(
        F.sum("source_size"), F.max("documents")
    ).first()
    cap = col("source_size") * float(config.max_epochs)
    target = least(
        cap,
        col("weight")
        * _words_per_unit_weight(sources_df, cap, config.volume * (total_words or 0)),
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    plan_df = sources_df.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "wanted": target - epochs * col("source_size"),
        }
    )
    cutoffs_df = _find_hash_cutoffs(hashed_df, plan_df, max_docs_per_source or 1)
    plan_df = join_lookup(
        plan_df,
        cutoffs_df,
        {"source": col("source")},
        lambda cutoff: {"last_draw": cutoff["last_draw"]},
    )
    return broadcast_if_small(materialize(plan_df))


def _words_per_unit_weight(
    sources_df: DataFrame, cap: Column, word_budget: float
) -> float:
    """Return the words per unit of weight for sources below their cap. Iterates until no more sources are capped."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_hash_cutoffs(
    hashed_df: DataFrame, plan_df: DataFrame, max_docs_per_source: int
) -> DataFrame:
    """Find the hash cutoff at which each source's cumulative word count is closest to ``wanted``.

    To avoid sorting a whole source, totals per hash bucket locate the bucket containing the cutoff, and only
    that bucket is searched. Each step sorts about sqrt(n) rows for a source with n documents.
    """
    shift = SAMPLE_HASH_BITS - math.ceil(math.log2(max_docs_per_source) / 2)
    bucketed_df = hashed_df.withColumn("range", shiftright("draw", shift))
    size = col("size")
    remaining_words = col("wanted")

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size

    totals_df = (
        bucketed_df.groupBy("source", "range")
        .agg(F.sum(size).alias("size"))
        .withColumn("before", sum_preceding_words("range"))
    )
    totals_df = join_lookup(
        totals_df,
        plan_df,
        {"source": col("source")},
        lambda source_plan: {"wanted": source_plan["wanted"] - col("before")},
    )
    cutoff_buckets_df = broadcast_if_small(
        materialize(totals_df.filter((remaining_words > 0) & (remaining_words <= size)))
    )
    join_keys = {"source": col("source"), "range": col("range")}
    candidates_df = join_lookup(
        bucketed_df,
        cutoff_buckets_df,
        join_keys,
        lambda bucket: {"wanted": bucket["wanted"]},
    ).filter(remaining_words.isNotNull())
    candidates_df = candidates_df.groupBy("source", "range", "wanted", "draw").agg(
        F.sum(size).alias("size")
    )
    cutoff = when(
        sum_preceding_words("draw") + size / 2 <= remaining_words, col("draw")
    ).otherwise(shiftleft("range", shift) - 1)
    return (
        candidates_df.withColumn("last", cutoff)
        .groupBy("source")
        .agg(F.max("last").alias("last_draw"))
    )
