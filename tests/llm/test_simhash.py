"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from jobsift.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
    simhash_report,
)
from tests.llm.support import CONFLICTING_COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, table_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (30, LONG_TEXT.replace(" ", "  ").replace("ba", "BA") + " more"),
    (31, "two words"),
    (32, "x " * 70_000),
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_corpus_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_groups(rows)
    ]
    assert_rows(simhash_report(spark, sample_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for bit_range in [range(64), range(16), range(48, 64), range(10, 22)] * 40:
        base_fingerprint = rng.getrandbits(64)
        flipped_bits = rng.sample(
            bit_range, rng.choice([radius, radius, radius + 1, 1])
        )
        fingerprints |= {
            to_signed_int64(base_fingerprint),
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints |= {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4)))
        for _ in range(200)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = set(map(tuple, find_fingerprint_edges(fingerprints_df, radius).collect()))
    reference_pairs = find_pairs_within_radius(fingerprints, radius)
    assert edges <= set(reference_pairs)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, reference_pairs
    )


def test_groups_edge_case_rows(spark):
    expected = [
        (doc_id, to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in reference_groups(ROWS)
    ]
    assert_rows(
        find_near_duplicate_groups(documents(spark, ROWS, CONFLICTING_COLUMNS)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(ROWS, reference_groups(ROWS))
        if doc_id == canonical_id
    }
    assert {1, 6, 7, 30, None} <= {doc_id for doc_id, _ in canonical_rows} and (
        2**62,
        LONG_TEXT,
    ) not in canonical_rows
    assert_rows(
        drop_near_duplicates(documents(spark, ROWS, CONFLICTING_COLUMNS)),
        [(*row, *CONFLICTING_COLUMNS) for row in canonical_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
