"""File storage for the token ids of a corpus, compressed with a Re-Pair grammar per shard.

A store is a folder with two Parquet tables, so Spark handles file commits and any file system is
supported.

``shards`` has one row per run of whole documents, in ascending ``doc_id`` order. ``part`` is the
writing task's partition id, ``offset`` the shard's token offset in that part and ``n_tokens`` its
token count. ``doc_ids`` and ``doc_lengths`` list its documents, and ``first_doc`` and ``last_doc``
enable data skipping. ``alphabet``, ``rules``, ``lengths`` and ``symbols`` are the arrays of its
``Grammar``, each stored as little-endian uint32, split into byte planes and Zstandard-compressed.

``parts`` holds each part's ``origin``, its global token offset. It is written last.
"""

from collections.abc import Iterator
from dataclasses import fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.arrays import to_binary_array, lengths_to_offsets, iter_slices
from shoplake.llm.corpus import doc_id, share, text_or_empty
from shoplake.llm.grammar import Grammar, compress
from shoplake.llm.tokens import ID_TYPE, Encoder
from shoplake.sources.files import Folder
from shoplake.sources.scratch import materialize_lookup

SHARD_TOKENS = 1 << 19

_ENCODE_BYTES = 6 * 1024 * 1024
_GRAMMAR_ARRAYS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("part", "offset", "n_tokens", "first_doc", "last_doc")
    }
    | {name: pa.list_(pa.int64()) for name in ("doc_ids", "doc_lengths")}
    | {name: pa.binary() for name in _GRAMMAR_ARRAYS}
)
# Rows are large, so check the writer's buffer size after every row and keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame, store: Folder, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize all documents into a new store, in shards of about ``shard_tokens`` tokens.

    Every row is written. A null or empty text is encoded as just the end token, rows with the same
    id are ordered by text hash, and null ids sort last. A document is never split, so a very long
    one produces an oversized shard. An existing store raises an error and is left unchanged.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], _ENCODE_BYTES):
                ids, offsets = shared_encoder.value.encode(batch["text"][chunk])
                doc_ids = batch["doc_id"][chunk]
                for start, stop in _split_evenly(offsets, shard_tokens):
                    shard = _build_shard(
                        doc_ids[start:stop], offsets[start : stop + 1], ids
                    )
                    shard |= {
                        "part": partition_id,
                        "offset": tokens_written + offsets[start],
                    }
                    yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
                tokens_written += len(ids)

    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    (
        # Use the input partition id as the last range key to spread heavily duplicated rows.
        docs.select(doc_id(), text_or_empty(), F.spark_partition_id().alias("origin"))
        .repartitionByRange(*order, "origin")
        .sortWithinPartitions(*order)
        .drop("origin")
        .mapInArrow(encode_partition, from_arrow_schema(_SHARD_SCHEMA))
        .write.options(**_LARGE_ROW_PARQUET_OPTIONS)
        .parquet((store / "shards").path)
    )
    # One row per non-empty write partition.
    totals = _read_shards(store).groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offset = F.sum("total").over(
        Window.partitionBy(F.lit(0)).orderBy("part")
    ) - F.col("total")
    totals.select("part", part_offset.alias("origin")).write.parquet(
        (store / "parts").path
    )


def read_documents(
    store: Folder, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents, or only those with an id in the inclusive ``doc_id_range``.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian
    uint32, including the end token).
    """
    shards = _read_shards_with_offsets(store)
    if doc_id_range:
        min_id, max_id = doc_id_range
        shards = shards.where(
            (F.col("last_doc") >= min_id) & (F.col("first_doc") <= max_id)
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            doc_ids = shard["doc_ids"].values
            offsets = lengths_to_offsets(shard["doc_lengths"].values)
            if doc_id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = non_null_ids.searchsorted(min_id)
                stop = non_null_ids.searchsorted(max_id, "right")
                doc_ids = doc_ids[start:stop]
                offsets = offsets[start : stop + 1]
            if len(doc_ids):
                ids = _decode_grammar(shard).expand(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": shard["start"].as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]).cast(
                            pa.binary()
                        ),
                    }
                )

    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(store: Folder, start: int, stop: int) -> DataFrame:
    """Read the tokens at global offsets ``[start, stop)``, as ``start`` and ``ids`` per shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            shard_start, first, end = (
                shard[name].as_py() for name in ("start", "first", "end")
            )
            ids = _decode_grammar(shard).expand(first - shard_start, end - shard_start)
            yield pa.record_batch({"start": [first], "ids": [ids.tobytes()]})

    # Filter on literal part ids so that predicate pushdown skips the files of all other parts.
    parts = _parts(store)
    first_part, last_part = parts.agg(
        F.max(F.when(parts.origin <= max(start, 0), parts.part)),
        F.max(F.when(parts.origin < stop, parts.part)),
    ).first()
    return (
        _read_shards_with_offsets(store)
        .where(F.col("part").between(first_part, last_part))
        .withColumn("first", F.greatest("start", F.lit(start)))
        .withColumn("end", F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)))
        .where(F.col("first") < F.col("end"))
        .mapInArrow(decode, "start long, ids binary")
    )


def _read_shards(store: Folder) -> DataFrame:
    return store.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        (store / "shards").path
    )


def _parts(store: Folder) -> DataFrame:
    return store.spark.read.parquet((store / "parts").path)


def _read_shards_with_offsets(store: Folder) -> DataFrame:
    shards = _read_shards(store).join(materialize_lookup(_parts(store)), "part")
    return shards.withColumn("start", F.col("origin") + F.col("offset"))


def _split_evenly(offsets: np.ndarray, target_tokens: int) -> Iterator[tuple[int, int]]:
    """Split documents into ranges of near-equal length, about ``target_tokens`` or fewer."""
    split_points = np.linspace(0, offsets[-1], 1 - (-offsets[-1] // target_tokens))
    return pairwise(np.unique(np.searchsorted(offsets, split_points)).tolist())


def _build_shard(doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> dict:
    grammar = compress(ids[offsets[0] : offsets[-1]])
    return {
        "n_tokens": offsets[-1] - offsets[0],
        "first_doc": pc.min(doc_ids).as_py(),
        "last_doc": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_lengths": np.diff(offsets),
        **{name: _compress_array(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS},
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_grammar(shard: pa.StructScalar) -> Grammar:
    arrays = {name: _decompress_array(shard[name].as_py()) for name in _GRAMMAR_ARRAYS}
    return Grammar(**arrays | {"rules": arrays["rules"].reshape(-1, 2)})


def _compress_array(values: np.ndarray) -> bytes:
    planes = (
        values.astype(ID_TYPE)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, ID_TYPE.itemsize)
        .T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), level=1)


def _decompress_array(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        ID_TYPE.itemsize, -1
    )
    return np.stack(planes, axis=1).reshape(-1).view(ID_TYPE)
