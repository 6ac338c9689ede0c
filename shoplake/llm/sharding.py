"""Split a corpus into size-balanced shards of similar documents using a k-d tree over metadata.

All nodes of a level are split together, each along its widest dimension, at the weighted median.
Medians are found by iterative histogram refinement, so no task sorts a node, and only a few
numbers per node are collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from shoplake.llm.corpus import doc_id, text_digest, text_or_empty
from shoplake.operators.skew import join_on_key
from shoplake.sources.scratch import (
    IterationResults,
    materialize_lookup,
    materialize,
    stored_result,
)

ROW_OVERHEAD_BYTES = 8
TOLERANCE = 0.002

_NUM_BINS = 2_048
# Break ties in the split dimension by text digest, then document id, then row id.
_TIE_BREAKER_COLUMNS = ("digest", "doc_id", "row")


@dataclass(frozen=True)
class _MedianSearch:
    """The candidate rows for a node's median: their sort key bounds and total size in bytes.

    ``wanted`` is the number of these bytes that belong to the left child.
    """

    low: list[float]
    high: list[float]
    size: int
    wanted: float

    def cut(self) -> list[float]:
        """Return the right child's minimum sort key, keeping the candidate rows on one side."""
        return self.low if self.wanted < self.size / 2 else [*self.high, 0.0]


@stored_result
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign documents to shards, given a shard count (``shards``) or size (``target_bytes``).

    Returns for every row ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``digest`` (of the text), ``shard`` and ``slot`` (0-based row number in the shard, by id).

    Numeric dimensions are used by value, and all others are hashed. Widths are relative to the
    whole corpus, and null or non-finite values are treated as the minimum. A node with an odd
    number of leaves is split proportionally. Each split is accurate to within half of one document
    or of ``tolerance`` times the shard size, whichever is larger.

    Identical texts share one position and are separated only if their total size exceeds that
    tolerance, so a hot value, text or duplicate row spreads over as many shards as it fills. Shards
    stay empty if there are too few documents, or next to a document that is larger than a shard.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either a number of shards or a size for them")
    if not dimensions:
        raise ValueError("give at least one dimension")
    points = _to_points(docs, dimensions).withColumn("shard", F.lit(0))
    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    # A node is identified by the index of its first shard.
    leaf_counts, root_widths, levels = {0: shards}, None, IterationResults()
    while nodes_to_split := {
        node: leaves for node, leaves in leaf_counts.items() if leaves > 1
    }:
        boxes = _compute_bounding_boxes(
            points.groupBy("shard"),
            "position",
            len(dimensions) + len(_TIE_BREAKER_COLUMNS),
        ).collect()
        split_axes, searches = {}, {}
        for box in (box for box in boxes if box.shard in nodes_to_split):
            widths = [box.high[axis] - box.low[axis] for axis in range(len(dimensions))]
            root_widths = root_widths or [width or 1.0 for width in widths]
            axis = max(
                range(len(widths)), key=lambda axis: widths[axis] / root_widths[axis]
            )
            low, high = (
                [bound[axis], *bound[-len(_TIE_BREAKER_COLUMNS) :]]
                for bound in (box.low, box.high)
            )
            leaves = nodes_to_split[box.shard]
            split_axes[box.shard] = axis
            searches[box.shard] = _MedianSearch(
                low, high, box.size, box.size * (leaves // 2) / leaves
            )

        split_coordinate = F.col("position")[_lookup_by_node(split_axes, "int")]
        keyed = points.withColumn(
            "key", F.array_prepend(_tie_breakers(), split_coordinate)
        )
        split_keys = _find_weighted_medians(
            keyed, searches, tolerance * total_bytes / shards
        )
        goes_right = F.col("key") >= _lookup_by_node(split_keys, "array<double>")
        right_child = _lookup_by_node(
            {node: node + n // 2 for node, n in nodes_to_split.items()}, "int"
        )
        child = F.when(goes_right, right_child).otherwise(F.col("shard"))
        points = levels.advance(keyed.withColumn("shard", child).drop("key"))
        for node, leaves in nodes_to_split.items():
            leaf_counts |= {node: leaves // 2, node + leaves // 2: leaves - leaves // 2}
    return _with_slots(points.drop("position"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new Parquet dataset partitioned by shard."""
    texts = docs.select(text_digest().alias("digest"), text_or_empty()).dropDuplicates(
        ["digest"]
    )
    rows = join_on_key(assignment, texts, ["digest"], "inner")
    (
        rows.select("shard", "slot", "doc_id", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _to_points(docs: DataFrame, dimensions: Sequence[Column | str]) -> DataFrame:
    """Return document metadata with a ``position`` array of coordinates, then tie breakers."""
    data_types = [field.dataType for field in docs.select(*dimensions).schema]
    columns = [F.col(name) if isinstance(name, str) else name for name in dimensions]
    rows = materialize(
        docs.select(
            doc_id(),
            (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(text_or_empty()).alias("text_crc32"),
            text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("row"),
            F.array(*map(_to_coordinate, columns, data_types)).alias("own"),
        )
    )
    axes = range(len(dimensions))
    minima = rows.agg(*(F.min(F.col("own")[axis]) for axis in axes)).first()
    digest_coords = rows.groupBy("digest").agg(F.min("own").alias("shared"))
    coordinates = (
        F.coalesce(F.col("shared")[axis], F.lit(minima[axis] or 0.0)) for axis in axes
    )
    position = F.array(
        *coordinates, *(F.xxhash64(name) / 2.0**63 for name in _TIE_BREAKER_COLUMNS)
    )
    points = join_on_key(rows, digest_coords, ["digest"], "inner").withColumn(
        "position", position
    )
    return materialize(points.drop("own", "shared"))


def _to_coordinate(value: Column, kind: DataType) -> Column:
    if not isinstance(kind, NumericType):
        return F.when(value.isNotNull(), F.xxhash64(value) / 2.0**63)
    # Halve the values so that the difference of any two cannot overflow.
    halved = value.cast("double") / 2
    return F.when(F.abs(halved) < math.inf, halved)


def _tie_breakers() -> Column:
    return F.slice("position", -len(_TIE_BREAKER_COLUMNS), len(_TIE_BREAKER_COLUMNS))


def _lookup_by_node(values: dict[int, object], kind: str) -> Column:
    """Look up the value for each row's node in a literal array indexed by shard; null if absent."""
    table = [values.get(node) for node in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(table)), f"array<{kind}>"), F.col("shard")
    )


def _compute_bounding_boxes(
    groups: GroupedData, array_col: str, length: int
) -> DataFrame:
    """Return each group's total bytes and element-wise array bounds, ``low`` and ``high``."""
    elements = [F.col(array_col)[index] for index in range(length)]
    low = F.array(*map(F.min, elements))
    high = F.array(*map(F.max, elements))
    return groups.agg(F.sum("size").alias("size"), low.alias("low"), high.alias("high"))


def _find_weighted_medians(
    points: DataFrame, searches: dict[int, _MedianSearch], tolerance_bytes: float
) -> dict[int, list[float]]:
    """Narrow every search to ``tolerance_bytes`` or one row, and return each node's split key."""
    box_type = (
        "struct<low: array<double>, high: array<double>, part: int, wanted: double>"
    )
    while pending := {
        n: s
        for n, s in searches.items()
        if s.size > tolerance_bytes and s.low != s.high
    }:
        # Build the histogram over the first key component in which the rows differ.
        states = {
            node: vars(search)
            | {"part": list(map(float.__ne__, search.low, search.high)).index(1)}
            for node, search in pending.items()
        }
        box, key = F.col("box"), F.col("key")
        fraction = (key[box.part] - box.low[box.part]) / (
            box.high[box.part] - box.low[box.part]
        )
        bins = (
            points.withColumn("box", _lookup_by_node(states, box_type))
            .filter(key.between(box.low, box.high))
            .groupBy(
                "shard",
                box.wanted.alias("wanted"),
                F.floor(fraction * _NUM_BINS).alias("bin"),
            )
        )
        bytes_before = F.sum("size").over(
            Window.partitionBy("shard").orderBy("bin")
        ) - F.col("size")
        median_bins = (
            _compute_bounding_boxes(bins, "key", 1 + len(_TIE_BREAKER_COLUMNS))
            .withColumn("wanted", F.col("wanted") - bytes_before)
            .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("size")))
        )
        refined = {
            r.shard: _MedianSearch(r.low, r.high, r.size, r.wanted)
            for r in median_bins.collect()
        }
        searches = searches | refined
    return {node: search.cut() for node, search in searches.items()}


def _with_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows in parallel, then offset each partition by the rows before it."""
    order = "shard", F.asc_nulls_last("doc_id"), "digest", "row"
    index_cols = {
        "range": F.spark_partition_id(),
        "slot": F.monotonically_increasing_id(),
    }
    df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(index_cols)
    )
    counts = df.groupBy("shard", "range").agg(
        F.count("*").alias("n"), F.min("slot").alias("first")
    )
    rows_before = F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col(
        "n"
    )
    offsets = counts.select(
        "shard", "range", (rows_before - F.col("first")).alias("shift")
    )
    slot = (F.col("slot") + F.col("shift")).alias("slot")
    with_offsets = df.join(materialize_lookup(offsets), ["shard", "range"])
    return with_offsets.select("doc_id", "size", "text_crc32", "digest", "shard", slot)
