import math
from itertools import combinations

import numpy as np
import pytest

from shoplake.llm import queries
from shoplake.llm.embedding_dedup import (
    near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.corpora import (
    bag,
    find_connected_components,
    id_order,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def reference_duplicate_groups(rows):
    vectors = {
        index: np.array(vector, float)
        for index, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(vectors.items(), 2)
        if len(u) == len(v) and u @ v / math.sqrt((u @ u) * (v @ v)) >= 0.9
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    for (vec_id, _), degree, group in zip(
        rows, degrees, find_connected_components(len(rows), edges), strict=True
    ):
        min_id = min((rows[member][0] for member in group), key=id_order)
        yield vec_id, degree, min_id, vec_id == min_id


def make_pairs_near_threshold(num_pairs, dim, margin):
    """Generate pairs of unit vectors with cosine similarity within ``margin`` of 0.9."""
    rng = np.random.default_rng(dim)
    u, v = rng.standard_t(2, (2, num_pairs, dim))
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    v -= u * (u * v).sum(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    cosines = 0.9 + rng.uniform(-margin, margin, (num_pairs, 1))
    return u, cosines * u + np.sqrt(1 - cosines**2) * v


@pytest.mark.parametrize("size", [2, 64, 1_500])
def test_candidates_include_all_matches_and_exclude_dissimilar_pairs(size):
    left, right = make_pairs_near_threshold(700, size, 1e-9)
    is_candidate = np.zeros((700, 700), bool)
    for a, b in find_candidate_pairs(quantise(left), quantise(right), 0.9):
        is_candidate[a, b] = True
    cosines = left @ right.T
    assert is_candidate[cosines >= 0.9].all()
    assert not is_candidate[cosines < 0.7].any()


def test_edge_cases_chains_and_skewed_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *np.concatenate(make_pairs_near_threshold(60, 16, 1e-7)).tolist(),
        *[[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(9)],
        *(1 + 0.3 * rng.normal(size=(80, 16))).tolist(),
        *[[1.0] * 16] * 50,
        *([3.0, 1.0, 0.0], [3.0, -0.0, 1.0], [-3.0, -1.0, 0.0]),
        *[None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    duplicate_id_rows = [
        (ids[0], vectors[0]),
        (ids[0], vectors[1]),
        (None, vectors[2]),
        (None, [5.0]),
    ]
    rows = [*zip(ids, vectors, strict=True), *duplicate_id_rows, (None, None)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert bag(near_duplicate_vectors(df, tile_bytes=300)) == bag(
        reference_duplicate_groups(rows)
    )


def test_preserves_vector_direction_at_extreme_magnitudes(spark):
    df = spark.createDataFrame([(1, [1e300, 2e300]), (2, [1e-310, 2e-310])], SCHEMA)
    assert bag(near_duplicate_vectors(df)) == bag([(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir, sample):
    expected = reference_duplicate_groups(sample("embeddings", "vec_id", "embedding"))
    assert bag(queries.embedding_near_duplicates(spark, sample_dir)) == bag(expected)
