"""Test that operators return the same rows when tasks fail midway and are retried, as on executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from quotelake.llm import (
    mixing,
    quality,
    simhash,
    suffix_dedup,
    surrogates,
    threshold_search,
    url_filter,
)
from tests.llm.corpus import generate_text
from tests.tables import make_df
from tests.test_task_failures import fail_first_task_attempt

INPUT_SCHEMA = (
    "doc_id long, text string, source string, url string, embedding array<long>"
)


def judge_urls(rows):
    rules_df = make_df(
        rows.sparkSession,
        "host string, path string, verdict string",
        [("1.example", "/", "block")],
    )
    return url_filter.classify_urls(rows, rules_df, rows.filter("doc_id > 20"))


def search(rows):
    vectors_df = rows.withColumn("vec_id", col("doc_id"))
    return threshold_search.top_k(vectors_df, vectors_df, k=2)


OPERATORS = {
    "surrogates": lambda rows: surrogates.replace_entities(rows, "test key"),
    "near_duplicates": simhash.drop_near_duplicates,
    "mix": lambda rows: mixing.mix(rows, mixing.cyclic_weights(rows, [5, 2, 1])),
    "repeats": suffix_dedup.remove_repeats,
    "urls": judge_urls,
    "search": search,
    "ledger": quality.build_ledger,
}


@pytest.fixture(scope="module")
def results(spark, pool):
    # The IP addresses are synthetic.
    texts = [f"{generate_text(60, i % 12)} 192.0.2.{i % 4}" for i in range(30)]
    records = [
        (n, text, "aabc"[n % 4], f"http://{n % 3}.example/{n}", [n % 5, -n % 7])
        for n, text in enumerate(texts)
    ]
    docs_df = make_df(spark, INPUT_SCHEMA, records).coalesce(2)

    def run_operator(operator, rows):
        return sorted(operator(rows).collect())

    input_dfs = docs_df, fail_first_task_attempt(docs_df)
    return {
        name: [pool.submit(run_operator, operator, df) for df in input_dfs]
        for name, operator in OPERATORS.items()
    }


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_results(results, operator):
    baseline_rows, retried_rows = (future.result() for future in results[operator])
    assert baseline_rows and retried_rows == baseline_rows
