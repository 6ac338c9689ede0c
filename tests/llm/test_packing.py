import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm import packing, queries
from shoplake.llm.tokens import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, generate_text


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def get_validated_sequences(chunks, capacity):
    """Group chunks by sequence, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_open_bins_selects_best_fit_bin(case):
    capacity, lengths = case
    bins, free_space = packing.OpenBins(capacity), []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = bins.place(length)
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= length


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError):
        packing.OpenBins(8).place(9)


def test_longer_chunks_are_placed_first(spark):
    rows = [
        (doc_id, 0, length, "extra")
        for doc_id, length in enumerate([2, 5, 4, 7, 1, 3, 8])
    ]
    chunks = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    sequences = get_validated_sequences(
        packing.pack_chunks(chunks, 1, 10).collect(), 10
    )
    lengths = sorted(
        [chunk.length for chunk in chunks] for chunks in sequences.values()
    )
    assert lengths == [[5, 4, 1], [7, 3], [8, 2]]


def test_packs_and_assembles_all_edge_case_rows(odd_docs):
    packed = packing.pack_chunks(
        packing.chunk_documents(odd_docs, queries.get_packing_encoder(), 512), 20, 512
    )
    chunks = packed.collect()
    assert bag([chunk[:5] for chunk in chunks]) == bag(
        expected_pieces(EDGE_CASE_ROWS, 512)
    )
    expected = [
        (n, b"".join(c.ids for c in parts))
        for n, parts in get_validated_sequences(chunks, 512).items()
    ]
    assert bag(packing.assemble_sequences(packed), "sequence_id", "ids") == bag(
        expected
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs = documents(spark, [(1, generate_text(1, 5))] * 200, partitions=16)
    packed = packing.pack_chunks(
        packing.chunk_documents(docs, queries.get_packing_encoder()), 4
    ).collect()
    assert len(packed) == 200 and len({chunk.sequence_id % 4 for chunk in packed}) > 1


def test_empty_input_returns_no_sequences(no_docs):
    chunks = packing.chunk_documents(no_docs, queries.get_packing_encoder())
    assert packing.assemble_sequences(
        packing.pack_chunks(chunks, packing.compute_num_pools(no_docs))
    ).isEmpty()


def test_sample_data_packs_within_one_percent_of_lower_bound(spark, sample_dir, sample):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(sample("documents", "doc_id", "text"), 2_048)
    assert bag([c[:5] for c in chunks]) == bag(
        [(*c[:4], zlib.crc32(c[4])) for c in expected]
    )
    lower_bound = math.ceil(sum(chunk.length for chunk in chunks) / 2_048)
    assert len(get_validated_sequences(chunks, 2_048)) <= 1.01 * lower_bound
