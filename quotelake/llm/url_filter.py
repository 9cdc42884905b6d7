"""Classify URLs using site rules and a page block list, either of which may be very large.

Both are combined into one lookup table. Each URL yields a few candidate keys, and a Bloom filter on the table
rules out most URLs without a shuffle. Only possible hits go on to an exact hash join, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    isnull,
    left,
    lit,
    pmod,
    size,
    some,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from quotelake.llm import urls
from quotelake.llm.bloom import BlockedBloomFilter
from quotelake.llm.columns import let, join_lookup, unique_column_name
from quotelake.sources.scratch import materialize

# Number of salt values for pages that hit the same keys. Avoids join skew, as one rule may match a third of all pages.
LANES = 256


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_list: DataFrame | None = None,
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict`` columns.

    A rule matches its ``host`` and all subdomains if the URL's path starts with the rule's ``path``. The longest
    match sets the verdict, ``allow`` or ``block``, with ties going to ``block``. If no rule matches, a page
    is blocked if its canonical URL equals that of a ``url`` in ``block_list``, and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Rules and listed URLs
    without a host are ignored, a null rule path is treated as empty, and any verdict other than ``allow`` blocks.
    Duplicate list entries have no effect, and duplicate pages are kept. Empty lists allow everything, and empty
    ``pages`` returns no rows. Other columns pass through unless their names collide with an output column.
    """
    lookup = materialize(_build_lookup_table(rules, block_list))
    bloom = BlockedBloomFilter(lookup.select("key"), max_bytes=max_filter_bytes)
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest path.
    max_labels, path_lengths = lookup.agg(
        F.max("labels"), collect_set("path_length")
    ).first()

    url = col("url")
    hits_col = unique_column_name(pages, "hits")
    keys = array_append(
        _candidate_rule_keys(max_labels or 1, path_lengths), urls.canonical(url)
    )
    parsed = pages.withColumns({"host": urls.host(url), "path": urls.path(url)})
    probed = bloom.keep_possible_hits(parsed.withColumn(hits_col, keys), hits_col)
    unmatched = probed.filter(size(hits_col) == 0)
    candidates = probed.filter(size(hits_col) > 0)

    join_keys = {"hits": col(hits_col), "lane": pmod(xxhash64(url), lit(LANES))}
    distinct_keys = candidates.select(
        *[value.alias(key) for key, value in join_keys.items()]
    ).distinct()
    matches = distinct_keys.withColumn("key", explode("hits")).join(
        lookup.hint("shuffle_hash"), "key"
    )
    best_match = F.max(struct(F.length("rule"), "verdict", "rule")).alias("best")
    verdicts = matches.groupBy(*join_keys).agg(
        best_match, some(isnull("rule")).alias("listed")
    )

    def extract_verdict(match: Column) -> dict[str, Column]:
        return _verdict_columns(
            match["best"]["rule"], match["listed"], match["best"]["verdict"]
        )

    classified = join_lookup(
        candidates, materialize(verdicts), join_keys, extract_verdict
    )
    return (
        unmatched.withColumns(_verdict_columns(*[lit(None)] * 3))
        .drop(hits_col)
        .union(classified.drop(hits_col))
    )


def _verdict_columns(
    rule: Column, is_listed: Column, verdict: Column
) -> dict[str, Column]:
    return {
        "rule": rule.cast("string"),
        "is_listed": coalesce(is_listed, lit(False)),
        "verdict": coalesce(verdict, lit("allow")),
    }


def _build_lookup_table(rules: DataFrame, block_list: DataFrame | None) -> DataFrame:
    """Combine the rules and block list by ``key``. Rule keys have a ``#`` after the host; canonical URLs never do."""
    host = urls.lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    entries = rules.filter(host != "").select(
        concat_ws("#", host, path).alias("key"),
        when(col("verdict") == "allow", "allow").otherwise("block").alias("verdict"),
        concat(host, path).alias("rule"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    if block_list is not None:
        blocked = block_list.select(
            urls.canonical(col("url")).alias("key"), lit("block").alias("verdict")
        )
        entries = entries.unionByName(
            blocked.filter(col("key").isNotNull()), allowMissingColumns=True
        )
    return entries.distinct()


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build every rule key that could match: each host suffix paired with each path prefix of a listed length."""
    lengths = lit(sorted(path_lengths)).cast("array<int>")
    path_prefixes = array_distinct(
        transform(lengths, lambda length: left("path", length))
    )
    domains = array_distinct(
        array(
            *[substring_index("host", ".", -count - 1) for count in range(max_labels)]
        )
    )

    def build_keys(paths: Column) -> Column:
        return transform(
            domains,
            lambda domain: transform(paths, lambda path: concat_ws("#", domain, path)),
        )

    return flatten(let(path_prefixes, build_keys))
