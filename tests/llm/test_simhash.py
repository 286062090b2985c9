"""Tests for SimHash fingerprints and near-duplicate clustering."""

import random

import numpy as np
import pytest
import xxhash

from tallyward.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_near_duplicate_pairs(fingerprints, max_distance):
    array = np.array(fingerprints).view(np.uint64)
    pairs = np.argwhere(np.bitwise_count(array[:, None] ^ array) <= max_distance)
    return [
        (fingerprints[left], fingerprints[right])
        for left, right in pairs
        if left != right
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_fingerprints_and_components_match_brute_force(request, session):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a b", "A B", "a b c d", "x y z " * 100_000]
    for seed in range(4):
        words = random_text(seed, 400).split()
        for _ in range(15):
            words[rng.randrange(400)] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    fingerprints = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (i, fp, min(map(fingerprints.index, components[fp])))
        for i, fp in enumerate(fingerprints)
    ]
    assert max(map(len, components.values())) > 5
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                make_documents_df(request.getfixturevalue(session), texts)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 9999), (2, 9999), (3, 9999), (3, 250), (4, 9999)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, cell_rows):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(fp, rng.randrange(1, 6)) for fp in fingerprints * 2
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(1, 5)) for _ in range(350)
    ]
    fingerprints = sorted({to_signed_int64(fp) for fp in fingerprints})
    nodes = spark.createDataFrame([(fp,) for fp in fingerprints], "node long")
    edges = collect_sorted_rows(find_spanning_edges(nodes, distance, cell_rows))
    pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert set(edges) <= set(pairs)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A b"),
        (9, "a  b"),
        (5, "c"),
        (None, None),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    assignments = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id"
    )
    assert assignments == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 5),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, None),
        (5, "a b"),
        (5, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
