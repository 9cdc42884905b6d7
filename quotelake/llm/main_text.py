"""Extract the main text of web pages by classifying their blocks with a recurrent model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from quotelake.llm.block_lstm import BlockLabeller, PageVectors
from quotelake.llm.columns import limit_arrow_batch_size
from quotelake.llm.html_blocks import leaves
from quotelake.llm.page_examples import (
    LabelledPage,
    LayoutGenerator,
    labelled_by_markup,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, independent of crawl size.

    Training uses ``sample_pages`` pages of at most ``sample_page_bytes`` each, plus ``layouts`` synthetic pages.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 256 * 2**10
    layouts: int = 2000
    steps: int = 600
    seed: int = 0


def fit_labeller(
    pages_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    labelled_pages: Sequence[LabelledPage] = (),
) -> BlockLabeller:
    """Train a labeller on a sample of ``pages_df`` (see ``page_examples``) and any hand-annotated ``labelled_pages``.

    Pages are sampled by content hash, so the same crawl produces the same labeller regardless of storage layout.
    """
    parsed_pages = [leaves(html) for html in _sample_pages(pages_df, config)]
    generator = LayoutGenerator(
        [word for page in parsed_pages for leaf in page for word in leaf.text.split()],
        config.seed,
    )
    examples = [*labelled_pages, *filter(None, map(labelled_by_markup, parsed_pages))]
    examples += [generator.page() for _ in range(config.layouts)]
    training_data = [
        (PageVectors.of(page), np.array(labels)) for page, labels in examples if page
    ]
    return BlockLabeller.untrained(config.seed).fit(
        training_data, config.steps, config.seed
    )


def extract_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that ``labeller`` classifies as main text, joined by blank lines.

    Character references are decoded and whitespace is collapsed within each block. Null, empty and
    boilerplate-only pages produce an empty string. Each page is processed independently, without truncation
    or a shuffle, so duplicate rows are preserved and empty input returns no rows. All columns other than
    ``text`` pass through unchanged.
    """
    limit_arrow_batch_size(pages_df.sparkSession)
    broadcast_weights = pages_df.sparkSession.sparkContext.broadcast(labeller.weights)

    @arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parsed_pages = [leaves(html or "") for html in batch.to_pylist()]
            labels = BlockLabeller(broadcast_weights.value).label(
                [PageVectors.of(page) for page in parsed_pages]
            )
            texts = [
                "\n\n".join(leaf.text for leaf in compress(*page))
                for page in zip(parsed_pages, labels)
            ]
            yield pa.array(texts, pa.string())

    return pages_df.withColumn("text", extract_main_text(make_valid_utf8("html")))


def _sample_pages(pages_df: DataFrame, config: TrainingConfig) -> list[str]:
    """Collect the distinct pages with the smallest hashes. Hashes are selected first to avoid shuffling other pages."""
    eligible_df = pages_df.filter(octet_length("html") <= config.sample_page_bytes)
    hashed_df = eligible_df.select(
        xxhash64(lit(config.seed), "html").alias("draw"), "html"
    )
    smallest_hashes = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(config.sample_pages)
        .collect()
    )
    sampled_df = hashed_df.filter(
        col("draw").isin([row.draw for row in smallest_hashes])
    ).dropDuplicates(["draw"])
    return [
        html
        for _, html in sorted(
            sampled_df.select("draw", make_valid_utf8("html")).collect()
        )
    ]
