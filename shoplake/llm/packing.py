"""Best-fit packing of documents into training sequences.

Based on Ding et al., "Fewer truncations improve language modeling", 2024: only documents longer
than the sequence length are split, and the chunks are packed using best-fit decreasing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.arrays import (
    to_binary_array,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from shoplake.llm.corpus import doc_id, share, text_or_empty
from shoplake.llm.tokens import Encoder

SEQUENCE_LENGTH = 2_048
DOCUMENTS_PER_POOL = 16_384

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Open bins, indexed by remaining capacity with a segment tree.

    Each node stores the maximum remaining capacity of any bin in its range. The best-fit bin is
    found by descending from the root, taking the left child whenever it has enough capacity.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self._most_room[1] < length:
            bin_id, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            node = 1
            while node < self._first_leaf:
                node = 2 * node + (self._most_room[2 * node] < length)
            remaining = node - self._first_leaf
            bin_id = self._bins_with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._bins_with_room[remaining - length].append(bin_id)
            self._update(remaining - length)
        return bin_id, self.capacity - remaining

    def _update(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = remaining if self._bins_with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk
    containing the end token. Rows with null or duplicate ids are encoded too.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                chunk_counts = -(-np.diff(offsets) // capacity)
                doc_idx = parent_indices(chunk_counts)
                chunk_idx = concat_ranges(0, chunk_counts)
                ends = (
                    offsets[doc_idx + 1]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
                )
                bounds = np.concatenate([[0], ends])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": bounds[:-1] - offsets[doc_idx],
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                    }
                )
                pa.default_memory_pool().release_unused()

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def compute_num_pools(
    docs: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL
) -> int:
    """Return a pool count that bounds the open bins per pool (at most one per document)."""
    return max(1, math.ceil(docs.count() / documents_per_pool))


def pack_chunks(
    chunks: DataFrame, num_pools: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Chunks are hash-partitioned into ``num_pools`` pools that are packed independently. Each pool
    has the same length distribution as the corpus, so the overhead is only a few sequences per
    pool. Spark sorts each pool by descending length, breaking ties by ``doc_id`` and ``piece``,
    and streams it through the bin packer.
    """
    # Salt the hash with the input partition id to spread null and duplicate ids across pools.
    chunk_hash = F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    num_tasks = min(
        num_pools, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # sequence_id holds the pool id until the chunk is assigned to a bin.
    partitioned = (
        chunks.drop("sequence_id", "offset")
        .withColumn("sequence_id", F.pmod(chunk_hash, F.lit(num_pools)))
        .repartitionById(num_tasks, F.col("sequence_id").cast("int"))
        .sortWithinPartitions(
            "sequence_id", F.desc("length"), F.asc_nulls_last("doc_id"), "piece"
        )
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool = bins = None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
            for i, chunk in enumerate(
                batch.select(["sequence_id", "length"]).to_pylist()
            ):
                if chunk["sequence_id"] != current_pool:
                    current_pool = chunk["sequence_id"]
                    bins = OpenBins(capacity)
                bin_id, offsets[i] = bins.place(chunk["length"])
                sequence_ids[i] = bin_id * num_pools + current_pool
            packed = batch.set_column(
                batch.num_columns - 1, "sequence_id", pa.array(sequence_ids)
            )
            yield packed.append_column("offset", pa.array(offsets))

    return partitioned.mapInArrow(
        pack_batches, StructType(list(partitioned.schema)).add("offset", "long")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    Sequences are not padded. The chunk offsets let a trainer build per-document attention masks.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.unhex(
        F.array_join(F.transform(chunks["ids"], lambda ids: F.hex(ids)), "")
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
