import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoplake.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    find_connected_components,
    documents,
    id_order,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(len(rows), close(fingerprints, 2))
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups, strict=True):
        yield doc_id, fingerprint, min(
            (rows[member][0] for member in group), key=id_order
        )


def make_clustered_fingerprints(seed):
    """Generate random walks of 1-3 bit flips per step, starting from 0, 2**64 - 1 and random values."""
    rng, fingerprints = random.Random(seed), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(25):
            fingerprints.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.choice([63, 62, 60, 59, 55, rng.randrange(64)])
    return sorted(fingerprints)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_search_matches_brute_force_hamming_pairs(budget, monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 64)
    fingerprints = make_clustered_fingerprints(budget)
    values = np.array(fingerprints, np.uint64)

    def find_sorted_pairs(left, right):
        batches = simhash.find_hamming_pairs(left, right, budget)
        return sorted(
            pair
            for a, b in batches
            for pair in zip(a.tolist(), b.tolist(), strict=True)
        )

    assert find_sorted_pairs(values, None) == close(fingerprints, budget)
    cross_pairs = [(a, b - 90) for a, b in close(fingerprints, budget) if a < 90 <= b]
    assert find_sorted_pairs(values[:90], values[90:]) == cross_pairs


def test_preserves_connectivity_across_subtrees_of_different_depths(spark):
    fingerprints = make_clustered_fingerprints("deep")
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(fingerprints_df, 2, subtree_size=9).collect()
    index_pairs = [
        (signed.index(source), signed.index(target)) for source, target in edges
    ]
    assert find_connected_components(
        len(fingerprints), index_pairs
    ) == find_connected_components(len(fingerprints), close(fingerprints, 2))


NEAR_COPIES = [
    (100 + n, generate_text("base", 3_000) + " " + generate_text(n, n % 9))
    for n in range(30)
]


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + NEAR_COPIES
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert bag(actual) == bag(reference_duplicate_groups(rows))
    assert (
        len({fingerprint for _, fingerprint, component in actual if component == 100})
        > 1
    )


def test_keeps_exactly_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert bag(deduplicated_df, "doc_id", "text") == bag(
        [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 9, 12, 13, 14)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_sample_data_matches_all_pairs_reference(spark, sample_dir, sample):
    expected = reference_duplicate_groups(sample("documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert bag(queries.simhash_near_duplicates(spark, sample_dir)) == bag(expected_hex)
