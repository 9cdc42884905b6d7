"""A blocked Bloom filter: all bits for a key are in one 512-bit block, so a probe reads a single cache line."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_or,
    call_function,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotelake.llm.columns import unique_column_name

# Each key sets one bit per word in its block; six bits of a second hash select each bit position.
WORDS, WORD_BITS, CHOICE_BITS = 8, 64, 6
BLOCK_BYTES = WORDS * WORD_BITS // 8


class BlockedBloomFilter:
    """A Bloom filter over the single string column of ``keys``, built with Spark and broadcast to the executors.

    Its size is capped at ``max_bytes``. Larger key sets get fewer bits per key, which raises the false
    positive rate but never causes false negatives.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 * 2**20
    ) -> None:
        target_bytes = min(keys.count() * bits_per_key / 8, max_bytes)
        self.blocks = max(1, math.floor(target_bytes / BLOCK_BYTES))
        addresses = keys.select(inline(array(self._address(keys[0]))))
        bits = [
            shiftrightunsigned("choices", CHOICE_BITS * word).bitwiseAND(WORD_BITS - 1)
            for word in range(WORDS)
        ]
        bitmasks = [
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit.cast("int")))
            for bit in bits
        ]
        block_ids, *word_columns = (
            addresses.groupBy("block").agg(*bitmasks).toArrow().columns
        )
        words = np.zeros((self.blocks, WORDS), np.int64)
        words[block_ids.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in word_columns]
        )
        self.words = keys.sparkSession.sparkContext.broadcast(words)

    def keep_possible_hits(self, df: DataFrame, keys: str) -> DataFrame:
        """Filter the array column ``keys`` of ``df`` to the elements that the Bloom filter might contain."""
        words = self.words

        @arrow_udf("array<boolean>")
        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                block_ids, bit_hashes = (
                    field.to_numpy() for field in batch.flatten().flatten()
                )
                bits = (
                    bit_hashes[:, None] >> CHOICE_BITS * np.arange(WORDS)
                    & WORD_BITS - 1
                )
                is_hit = (words.value[block_ids] >> bits & 1).all(axis=1)
                yield pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(batch.value_lengths().fill_null(0))), is_hit
                )

        probe_column = unique_column_name(df, "probed")
        hashed = df.withColumn(probe_column, transform(keys, self._address))
        # Mark the UDF nondeterministic, or Spark would inline it and its key expressions into every downstream filter.
        probed = hashed.withColumn(
            probe_column, probe.asNondeterministic()(probe_column)
        )
        hits = array_compact(
            zip_with(keys, probe_column, lambda key, is_hit: when(is_hit, key))
        )
        return probed.withColumn(keys, hits).drop(probe_column)

    def _address(self, key: Column) -> Column:
        block_id = pmod(xxhash64(key), lit(self.blocks))
        return struct(block_id.alias("block"), xxhash64(lit(1), key).alias("choices"))
