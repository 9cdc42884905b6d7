from __future__ import annotations

import re
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from quotelake.llm import queries, simhash
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import collect_row_counts, make_df, collect_rows


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def least_connected(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\v",
        "One",
        "one\x1ctwo\xa0three",
        "ÉÀ Ab",
        "a b c d",
        "a b c " * 99,
        generate_text(70_000, 1),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == compute_reference_simhash(
        text
    )


@pytest.mark.parametrize("radius", range(6))
def test_links_yield_same_connected_components_as_brute_force(spark, radius):
    rng = Random(radius)
    fingerprints = {0, -1, 7, -8, -(2**63)}
    for n_flips in [radius, radius + 1, 1] * 12:
        value = rng.getrandbits(64)
        for _ in range(3):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), n_flips))
    edges = collect_rows(
        simhash.find_near_duplicate_links(
            make_df(
                spark, "fingerprint long", [(value,) for value in fingerprints] * 2
            ),
            radius,
        )
    )
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert len(set(edges)) == len(edges)
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert least_connected(fingerprints, edges) == least_connected(
        fingerprints, near_pairs
    )


def test_chain_partitioned_across_tasks_forms_one_component(spark):
    chain = Random(2).sample(range(-30, 30), 60)
    roots_df = simhash.find_connected_components(
        make_df(spark, "one long, other long", list(pairwise(chain))), links_per_task=30
    )
    assert sorted(collect_rows(roots_df)) == [(node, -30) for node in range(-29, 30)]


def test_sample_documents_match_brute_force(spark, sample_root):
    rows = read_sample_rows(sample_root / "sf0.001", "documents")
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"]) for row in rows
    }
    near_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(least_connected(fingerprints, near_pairs).items())
    ]
    assert near_pairs
    assert (
        sorted(
            collect_rows(queries.near_duplicates(spark, str(sample_root / "sf0.001")))
        )
        == expected
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_text(5000, 1)
    text_a = generate_text(80, 2)
    text_b = generate_text(80, 3)
    rows = [
        (4, long_text),
        (4, long_text),
        (5, long_text + " more"),
        (None, long_text),
        (3, None),
        (2, " "),
        (5, text_a),
        (None, text_b),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), ["fingerprint", "firsts", "match", "root", "text_key"]
    )
    group_counts = collect_row_counts(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert group_counts == {
        (4, 4): 2,
        (5, 4): 1,
        (None, 4): 1,
        (3, 2): 1,
        (2, 2): 1,
        (5, 5): 1,
        (None, None): 1,
    }
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df) == {
        (*row, *docs_df.columns[2:]): 1
        for row in [(4, long_text), (2, " "), (5, text_a), (None, text_b)]
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
