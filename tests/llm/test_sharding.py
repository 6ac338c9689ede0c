import math
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, generate_text


def get_validated_shards(assignment_df):
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(assignment_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def compute_sizes_and_checksums(rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    return [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]


def test_splits_grid_into_quadrants_of_target_size(spark):
    docs = documents(spark, [(cell, f"{cell:02d}") for cell in range(64)])
    dimensions = [F.col("doc_id") % 8, 1_000 * F.floor(F.col("doc_id") / 8)]
    shards = get_validated_shards(assign_shards(docs, dimensions, target_bytes=160))
    quadrants = {
        n: {(row.doc_id % 8 // 4, row.doc_id // 32) for row in shards[n]}
        for n in shards
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_balances_shard_bytes_despite_skew_and_duplicates(spark):
    rows = [
        (n, generate_text(n, 1 + n % 20), "en", "hot" if n % 2 else f"s{n}")
        for n in range(400)
    ]
    rows += [(400 + n, generate_text("copy", 10), "en", "hot") for n in range(400)]
    rows += [(None, generate_text("row", 10), None, None)] * 400
    shards = get_validated_shards(
        assign_shards(documents(spark, rows), ["source", "n_chars"], shards=7)
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    assert sum(map(len, shards.values())) == 1_200
    assert max(sizes) < 1.03 * min(sizes)


def test_edge_case_rows_are_assigned_and_written_to_shards(spark, odd_docs, folder):
    non_finite_col = F.when(F.col("doc_id") > 5, math.inf).when(
        F.col("doc_id") > 2, math.nan
    )
    assignment_df = assign_shards(
        odd_docs, ["lang", "n_chars", non_finite_col], shards=3
    )
    assert set(get_validated_shards(assignment_df)) <= {0, 1, 2}
    assert bag(assignment_df, "doc_id", "size", "text_crc32") == bag(
        compute_sizes_and_checksums(EDGE_CASE_ROWS)
    )

    write_shards(odd_docs, assignment_df, (folder / "shards").path)
    written_df = spark.read.parquet((folder / "shards").path).withColumn(
        "text_crc32", F.crc32("text")
    )
    columns = "doc_id", "text_crc32", "shard", "slot"
    assert bag(written_df, *columns) == bag(assignment_df, *columns)


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, ["lang"], shards=4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(no_docs, ["lang"])


def test_sample_data_produces_balanced_shards(spark, sample_dir, sample):
    shards = get_validated_shards(queries.metadata_shards(spark, sample_dir))
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert bag([row[:3] for row in rows]) == bag(
        compute_sizes_and_checksums(sample("documents", "doc_id", "text"))
    )
    mean_shard_size = sum(row.size for row in rows) / 24
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shards[n]) - mean_shard_size) <= max_row_size
        for n in range(24)
    )
