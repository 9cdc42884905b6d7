from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, size

from quotelake.llm import urls
from quotelake.llm.bloom import BlockedBloomFilter
from quotelake.llm.url_filter import classify_urls
from tests.llm.corpus import add_conflicting_columns
from tests.tables import collect_row_counts, make_df, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/es/ok", "allow"),
    ("tie.example", "/a", "allow"),
    ("tie.example", "/a", None),
    ("whole.example", None, "block"),
    (None, "/", "block"),
]
LISTED_URLS = [
    "https://www.spam.example/win/?b=2&a=1",
    "http://example.org/listed",
    None,
    "no address",
]
# Each input URL with its expected host, path, rule, is_listed and verdict.
CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        False,
        "block",
    ),
    (
        "http://example.org/es/okay",
        "example.org",
        "/es/okay",
        "example.org/es/ok",
        False,
        "allow",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", False, "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", False, "allow"),
    ("http://example.org?/es/", "example.org", "", None, False, "allow"),
    ("http://example.org/listed", "example.org", "/listed", "org/", True, "allow"),
    ("http://tie.example/ab", "tie.example", "/ab", "tie.example/a", False, "block"),
    ("x://whole.example", "whole.example", "", "whole.example", False, "block"),
    (
        "http://spam.example:80/./w%69n?a=1&utm_source=x&b=2",
        "spam.example:80",
        "/./w%69n",
        None,
        True,
        "block",
    ),
    ("http://spam.example/win?a=1", "spam.example", "/win", None, False, "allow"),
    ("see ://É.example/a://b", "É.example", "/a://b", None, False, "allow"),
    (
        "http://long.example/" + "a/" * 200_000,
        "long.example",
        "/" + "a/" * 200_000,
        None,
        False,
        "allow",
    ),
    *[
        (url, "", "", None, False, "allow")
        for url in (None, "", "no address", "example.org/es/")
    ],
]


@pytest.mark.parametrize("max_filter_bytes", [64 * 2**20, 1])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, max_filter_bytes):
    blocklist = LISTED_URLS * 2 + [
        f"http://other.example/{number}" for number in range(3000)
    ]
    pages = add_conflicting_columns(
        make_df(spark, "url string", [case[:1] for case in CASES] * 2),
        ["hits", "host", "key"],
    )
    lookup_dfs = make_df(spark, RULES_SCHEMA, RULES * 2), make_df(
        spark, "url string", [(url,) for url in blocklist]
    )
    result = classify_urls(pages, *lookup_dfs, max_filter_bytes)
    row_counts = collect_row_counts(
        result, "url", "host", "path", "rule", "is_listed", "verdict", "hits", "key"
    )
    assert row_counts == {(*case, "hits", "key"): 2 for case in CASES}


def test_empty_tables(spark):
    rules = make_df(spark, RULES_SCHEMA, RULES)
    pages = make_df(spark, "url string", [("http://example.org/es/",)])
    assert collect_rows(classify_urls(pages, rules.limit(0)), "rule", "verdict") == [
        (None, "allow")
    ]
    assert classify_urls(pages.limit(0), rules, pages.limit(0)).collect() == []


def test_canonical_forms(spark):
    expected = {
        "HTTPS://user@WWW.Site.example.:443/a//b/../%7ec/?z=1&&fbclid=9&y=%2f#top": "//site.example/a/~c?y=%2F&z=1",
        "http://site.example": "//site.example/",
        "http://site.example:8080/../100%/%zz": "//site.example:8080/100%/%zz",
        "http:///path": None,
    }
    result = make_df(spark, "url string", [(url,) for url in expected]).withColumn(
        "canonical", urls.canonical(col("url"))
    )
    assert dict(collect_rows(result)) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter(keys.filter("id < 10000").select("key"))
    candidates = bloom.keep_possible_hits(
        keys.withColumn("key", array("key")), "key"
    ).filter(size("key") == 1)
    counts = dict(collect_rows(candidates.groupBy(col("id") < 10_000).count()))
    assert counts[True] == 10_000
    assert counts[False] < 0.003 * 30_000
    assert bloom.words.value.nbytes <= 2 * 10_000
