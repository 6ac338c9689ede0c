"""Exact near-duplicate detection for embeddings, with an int8-quantised prefilter.

A unit vector u is quantised to integer codes q with scale s and quantisation error e = |u - s q|.
By the Cauchy-Schwarz inequality

    u . v  <=  s_u s_v (q_u . q_v) + e_u + e_v + e_u e_v,

so any pair whose upper bound is below the threshold can be pruned. Tiles of codes are multiplied
pairwise to find the few candidate vectors. Only these are fetched at full precision, and only
pairs that pass the bound are verified in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import union_components
from shoplake.operators.graph import connected_components
from shoplake.operators.skew import join_on_key
from shoplake.sources.scratch import materialize, stored_result

COSINE_THRESHOLD = 0.9
TILE_BYTES = 8 * 1024 * 1024

_MAX_QUANTISED_VALUE = 127
_BLOCK_ROWS = 512
_VALUES_PER_BATCH = 1 << 20
# Allows for rounding error in the bound itself, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_TILE_PAIR_KEYS = ["size", "left", "right"]


@dataclass(frozen=True)
class QuantisedVectors:
    """Quantised unit vectors, one per row."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (
        np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTISED_VALUE
    ).astype(np.float32)
    codes = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1) + _ROUNDING_TOLERANCE
    return QuantisedVectors(
        codes.astype(np.int8), scales[:, 0], errors.astype(np.float32)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs whose cosine similarity may reach ``threshold``.

    When a tile is compared with itself, each pair is yielded once.
    """
    # BLAS has no integer matmul, but floats are exact as long as the sums fit in the mantissa.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    right_codes = right.codes.astype(dtype)
    for left_start in range(0, len(left.codes), _BLOCK_ROWS):
        left_block = slice(left_start, left_start + _BLOCK_ROWS)
        left_codes = left.codes[left_block].astype(dtype)
        scales = left.scales[left_block]
        errors = left.errors[left_block]
        for right_start in range(
            left_start if left is right else 0, len(right_codes), _BLOCK_ROWS
        ):
            right_block = slice(right_start, right_start + _BLOCK_ROWS)
            products = left_codes @ right_codes[right_block].T
            products *= right.scales[right_block]
            right_errors = right.errors[right_block]
            upper_bound = (
                products.max(axis=1) * scales
                + errors
                + (1 + errors) * right_errors.max()
            )
            candidates = np.flatnonzero(upper_bound >= threshold)
            slack = (
                errors[candidates, None] + (1 + errors[candidates, None]) * right_errors
            )
            a, b = np.nonzero(
                products[candidates] * scales[candidates, None] + slack >= threshold
            )
            a, b = left_start + candidates[a], right_start + b
            yield (a[a < b], b[a < b]) if left is right else (a, b)


@stored_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Link all ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Vectors that are null, empty, all zero or contain a null or non-finite element are never
    linked, nor are vectors of different lengths. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if all ids in the component are null. Identical vectors
    are deduplicated before comparison, and tasks return counts and a spanning forest rather than
    pairs. An exact result requires a number of dot products quadratic in the distinct vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors_df = embeddings.select(
        "vec_id", vector, _is_finite_nonzero(vector).alias("valid")
    )
    valid_df = vectors_df.filter("valid").drop("valid")
    nodes_df = materialize(
        valid_df.groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matches_df = materialize(
        _verify_candidates(
            _find_candidates(nodes_df, threshold, tile_bytes), nodes_df, threshold
        )
    )

    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        matches_df.select("node", "leader").toDF("source", "target")
    )
    # Use a 128-bit digest as the join key to avoid shuffling the vectors again.
    digest = F.array(*(F.xxhash64(F.lit(seed), "vector") for seed in (0, 1))).alias(
        "digest"
    )
    labelled_df = materialize(
        nodes_df.select("node", "copies", "first", digest)
        .join(degrees_df, "node", "left")
        .join(components_df, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    )
    min_ids_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    results_df = join_on_key(labelled_df, min_ids_df, ["component"], "inner")
    return (
        join_on_key(valid_df.select("vec_id", digest), results_df, ["digest"], "inner")
        .select("vec_id", "n_links", "component_id")
        .union(vectors_df.filter(~F.col("valid")).select("vec_id", F.lit(0), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (is_finite & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)


def _find_candidates(
    nodes_df: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return the candidate nodes for each tile pair, with the ``tile`` each node belongs to."""
    code_bytes = nodes_df.agg(F.sum(F.size("vector"))).first()[0] or 0
    n_cores = nodes_df.sparkSession.sparkContext.defaultParallelism
    # Tiles are replicated for every pairing, so use only as many as memory and parallelism require.
    n_tiles = max(math.ceil(code_bytes / tile_bytes), math.isqrt(8 * n_cores))

    def pack_tile(group: pa.Table) -> pa.Table:
        arrays = {
            "nodes": group["node"].to_numpy(),
            **vars(quantise(_to_matrix(group))),
        }
        list_columns = {name: [array.reshape(-1)] for name, array in arrays.items()}
        return pa.table(
            {"size": group["size"][:1], "tile": group["tile"][:1], **list_columns}
        )

    def select_candidates(pair: pa.Table) -> pa.Table:
        tiles = [_unpack_tile(pair, row) for row in range(len(pair))]
        masks = [np.zeros(len(tile.codes), bool) for tile in tiles]
        if len(pair) == 2 or pair["left"][0] == pair["right"][0]:
            for a, b in find_candidate_pairs(tiles[0], tiles[-1], threshold):
                masks[0][a] = masks[-1][b] = True
        rows = np.repeat(np.arange(len(pair)), [mask.sum() for mask in masks])
        candidates = (
            pair["nodes"].combine_chunks().flatten().filter(np.concatenate(masks))
        )
        return (
            pair.select([*_TILE_PAIR_KEYS, "tile"])
            .take(rows)
            .append_column("node", candidates)
        )

    tile_id = F.pmod(F.xxhash64("vector"), F.lit(n_tiles)).cast("int")
    array_schema = "nodes array<long>, codes array<tinyint>, scales array<float>, errors array<float>"
    return (
        nodes_df.select(
            "node", "vector", F.size("vector").alias("size"), tile_id.alias("tile")
        )
        .groupBy("size", "tile")
        .applyInArrow(pack_tile, f"size int, tile int, {array_schema}")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .withColumns(
            {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}
        )
        .repartition(min(n_tiles * n_tiles, 64 * n_cores), *_TILE_PAIR_KEYS)
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            select_candidates, "size int, left int, right int, tile int, node long"
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, nodes_df: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs using double-precision cosine similarity.

    Returns one row per linked ``node`` and tile pair, with the number of rows it ``links`` to and
    its component's representative within that tile pair (``leader``).
    """

    def verify_tile_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by("tile")
        vectors = _rescale_vectors(_to_matrix(group))
        copies = group["copies"].to_numpy()
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        tile_ids = group["tile"].to_numpy()
        right_start = np.searchsorted(tile_ids, tile_ids[-1])
        right = quantise(vectors[right_start:])
        left = quantise(vectors[:right_start]) if right_start else right

        link_counts = np.zeros(len(group), np.int64)
        roots = np.arange(len(group))
        for rows, columns in find_candidate_pairs(left, right, threshold):
            n_batches = 1 + len(rows) * vectors.shape[1] // _VALUES_PER_BATCH
            for a, b in np.array_split(
                np.stack([rows, right_start + columns]), n_batches, axis=1
            ):
                dot_products = np.einsum("ij,ij->i", vectors[a], vectors[b])
                is_match = (
                    dot_products / np.sqrt(squared_norms[a] * squared_norms[b])
                    >= threshold
                )
                a, b = a[is_match], b[is_match]
                np.add.at(
                    link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
                )
                roots = union_components(roots, a, b)
        result = {
            "node": group["node"],
            "links": link_counts,
            "leader": group["node"].take(roots),
        }
        return pa.table(result).filter(link_counts > 0)

    return (
        candidates_df.join(nodes_df.drop("first"), "node")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(verify_tile_pair, "node long, links long, leader long")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _unpack_tile(tiles: pa.Table, row: int) -> QuantisedVectors:
    codes, scales, errors = (
        tiles[n][row].values.to_numpy() for n in ("codes", "scales", "errors")
    )
    return QuantisedVectors(codes.reshape(len(scales), -1), scales, errors)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (a lossless operation) so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
