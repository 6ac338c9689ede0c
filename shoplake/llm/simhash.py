"""Near-duplicate detection using SimHash fingerprints and a self-join of a binary trie.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and
prunes a pair as soon as it exceeds the maximum. Spark traverses the top of the trie, four bits per
step, until every subtree fits in a task. Tasks traverse the remaining subtree pairs bit by bit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import iter_utf8, union_components
from shoplake.llm.corpus import document_key, unique_column_name, text_or_empty
from shoplake.operators.graph import connected_components
from shoplake.operators.skew import join_on_key
from shoplake.sources.scratch import materialize_lookup, materialize, stored_result
from shoplake.sources.tables import literal_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SUBTREE_SIZE = 32_768
SEED = 42

_BITS = 64
_PAIRS_AT_ONCE = 1 << 17
_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in most of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
    shingle is a single shingle. A null text or one without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text, shingle_words) for text in iter_utf8(texts)
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Group the documents that are connected by fingerprints at most ``max_distance`` bits apart.

    Returns for every row ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id,
    null only if it has none) and ``leader`` (the ``document_key`` of its first document). Texts
    without words share a fingerprint, and so form one group. Fingerprints are deduplicated before
    the trie is built.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(document_key().alias("key"), fingerprint_col))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("first")))

    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, subtree_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left").select(
        "fingerprint",
        "first",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    leaders = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = join_on_key(labelled, leaders, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    return join_on_key(rows, leader_lookup, ["fingerprint"], "inner").select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "leader",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row of each group; ``options`` are passed to ``near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by the smallest text digest. Any
    remaining ties are broken arbitrarily.
    """
    join_key = unique_column_name(docs, "key")
    groups = near_duplicate_groups(docs, **options)
    # JSON keys have the same type on both sides, so the join reuses the preceding shuffle.
    leaders = groups.select(F.to_json("leader").alias(join_key)).distinct()
    deduplicated = docs.withColumn(join_key, F.to_json(document_key())).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(leaders, join_key, "left_semi").drop(join_key)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Return ``(source, target)`` edges spanning each cluster of nearby distinct fingerprints.

    Each task reduces its matches to a spanning forest, which preserves the connected components. A
    dense cluster therefore yields no more edges than it has members, for each pair of subtrees.
    """
    if subtree_size < 1 or not 0 <= max_distance <= _BITS:
        raise ValueError(
            "subtrees need room for a fingerprint, and distances lie in 0..64"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_struct_array()):
            left, right = (
                np.sort(side.values.to_numpy().view("u8")) for side in pair.values()
            )
            is_self_join = left[0] == right[0]
            members = (left if is_self_join else np.concatenate([left, right])).view(
                np.int64
            )
            indices = roots = np.arange(len(members))
            for a, b in find_hamming_pairs(
                left, None if is_self_join else right, max_distance
            ):
                roots = union_components(roots, a, b if is_self_join else len(left) + b)
            non_root = roots != indices
            yield pa.record_batch(
                {"source": members[non_root], "target": members[roots[non_root]]}
            )

    pairs, subtrees = _partition_trie(fingerprints, max_distance, subtree_size)
    for side in ("left", "right"):
        pairs = pairs.join(subtrees.toDF(side, f"{side}_members"), side)
    member_pairs = pairs.select("left_members", "right_members")
    return member_pairs.mapInArrow(build_edges, "source long, target long")


def _partition_trie(
    fingerprints: DataFrame, max_distance: int, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the trie into subtrees of at most ``size`` members; pair those within ``max_distance``.

    A node is identified by its hex prefix. Only oversized nodes are split, so the partitioning
    goes deeper where many fingerprints are similar.
    """
    pair_schema = {"left": "string", "right": "string", "errors": "int"}
    pairs = literal_table(fingerprints.sparkSession, [("", "", 0)], pair_schema)
    path = F.lpad(F.hex("fingerprint"), _BITS // 4, "0")
    pending, assigned = fingerprints, []
    for depth in count(1):
        pending = pending.select(
            "fingerprint", F.substring(path, 1, depth).alias("node")
        )
        nodes = materialize_lookup(
            pending.groupBy("node").agg((F.count("*") > size).alias("large"))
        )
        pairs = materialize(_expand_node_pairs(pairs, nodes, depth, max_distance))
        pending = pending.join(nodes, "node")
        assigned.append(pending.filter(~F.col("large")))
        pending = pending.filter("large")
        if nodes.filter("large").isEmpty():
            members = reduce(DataFrame.union, assigned).groupBy("node")
            return pairs, materialize(
                members.agg(F.collect_list("fingerprint").alias("members"))
            )


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand each pair into child pairs within ``max_distance``; unsplit nodes are unchanged."""
    parent = F.substring("node", 1, depth - 1)
    digit = F.conv(F.substring("node", -1, 1), 16, 10)
    trie_edges = children.select(parent, "node", digit.cast("int"))
    for side in ("left", "right"):
        pairs = pairs.join(trie_edges.toDF(side, "child", f"{side}_bits"), side, "left")
        pairs = pairs.withColumn(side, F.coalesce("child", side)).drop("child")
    differing_bits = F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits")))
    distance = F.col("errors") + F.coalesce(differing_bits, F.lit(0))
    is_candidate = (distance <= max_distance) & (F.col("left") <= F.col("right"))
    return pairs.filter(is_candidate).select("left", "right", distance.alias("errors"))


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of all pairs within ``max_distance`` bits in two sorted, deduplicated arrays.

    If ``right`` is None, ``left`` is self-joined and each pair is yielded once. The traversal is
    depth-first over batches of node pairs, which bounds memory use.
    """
    left_levels = _build_trie(left)
    right_levels = left_levels if right is None else _build_trie(right)
    stack = [(0, np.zeros((3, 1), np.int32))]
    while stack:
        depth, (a, b, distances) = stack.pop()
        if depth == _BITS:
            yield (a[a != b], b[a != b]) if right is None else (a, b)
            continue
        children_a = left_levels[depth].take(a, axis=1)
        children_b = right_levels[depth].take(b, axis=1)
        child_pairs = []
        for bit_a, bit_b in ((0, 0), (1, 1), (0, 1), (1, 0)):
            pair = np.stack(
                [children_a[bit_a], children_b[bit_b], distances + (bit_a ^ bit_b)]
            )
            valid = (pair[0] >= 0) & (pair[1] >= (pair[0] if right is None else 0))
            child_pairs.append(
                pair.take(np.flatnonzero(valid & (pair[2] <= max_distance)), axis=1)
            )
        pairs = np.concatenate(child_pairs, axis=1)
        for start in range(0, pairs.shape[1], _PAIRS_AT_ONCE):
            stack.append((depth + 1, pairs[:, start : start + _PAIRS_AT_ONCE]))


def _build_trie(values: np.ndarray) -> list[np.ndarray]:
    """Return, for each depth, every node's child index for bit 0 and bit 1, or -1 if absent."""
    levels = []
    for _ in range(_BITS):
        parents = values >> np.uint64(1)
        is_first = np.concatenate([[True], parents[1:] != parents[:-1]])
        children = np.full((2, is_first.sum()), -1, np.int32)
        children[values & np.uint64(1), np.cumsum(is_first) - 1] = np.arange(
            len(values)
        )
        levels.append(children)
        values = parents[is_first]
    return levels[::-1]
