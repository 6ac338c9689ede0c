import zlib
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shoplake.llm import queries, token_store
from shoplake.llm.grammar import MIN_COUNT, _choose, _find_frequent_pairs, compress
from shoplake.llm.tokens import Encoder, get_tokenizer_path
from shoplake.sources.files import Folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    id_order,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"
ROWS = EDGE_CASE_ROWS + [(100 + n, generate_text(n)) for n in range(60)]


def encode_rows(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        yield doc_id, np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 5, 2**32 - 1]), min_size=1),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    remaining_pair_counts = Counter(
        (a, b) for a, b in pairwise(grammar.symbols.tolist()) if a != b
    )
    assert max(remaining_pair_counts.values(), default=0) < MIN_COUNT


def test_compression_creates_nested_rules():
    grammar = compress(np.array([7, 8, 9, 7, 8, 9, 7, 8], np.uint32), min_count=2)
    assert grammar.alphabet.tolist() == [7, 8, 9]
    assert grammar.rules.tolist() == [[0, 1], [3, 2]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.symbols.tolist() == [4, 4, 3]


def test_rule_count_is_logarithmic_in_run_length():
    grammar = compress(np.zeros(100_000, np.uint32))
    assert len(grammar.rules) + len(grammar.symbols) < 40


def test_only_frequent_pairs_are_rule_candidates():
    ids = np.arange(10, 10_010, dtype=np.uint32)
    ids[::100], ids[1::100] = 1, 2
    with patch("shoplake.llm.grammar._choose", wraps=_choose) as choose_spy:
        grammar = compress(ids)
    assert [len(call.args[0]) for call in choose_spy.call_args_list] == [100]
    assert (grammar.rules.tolist(), len(grammar.symbols)) == ([[0, 1]], 9_900)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("highest", [9, 2**30 - 1, 2**32 - 1])
def test_counts_pairs_for_any_symbol_bit_width(highest):
    left = np.array([highest, 0, 0, highest, highest, 0], np.uint32)
    right = np.array([highest, highest, 0, 0, highest, highest], np.uint32)
    positions, pair_indices, pairs = _find_frequent_pairs(left, right, 2)
    assert (positions.tolist(), pair_indices.tolist()) == ([0, 1, 4, 5], [1, 0, 1, 0])
    assert pairs.view(np.uint32).tolist() == [0, highest, highest, highest]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("tokens"))
    docs = with_conflicting_columns(documents(spark, ROWS))
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        token_store.write_tokens(
            docs, folder, Encoder(get_tokenizer_path(TOKENIZER_FILE), 1), 500
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    return folder


def test_edge_case_rows_round_trip_in_doc_id_order(store):
    rows = sorted(
        token_store.read_documents(store).collect(), key=lambda row: row.start
    )
    assert bag([(row.doc_id, row.ids) for row in rows]) == bag(encode_rows(ROWS))
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=id_order
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in rows]),
    ][:-1]


def test_reads_doc_id_ranges_and_token_ranges(store):
    all_rows = sorted(
        token_store.read_documents(store).collect(), key=lambda row: row.start
    )
    expected = [row for row in all_rows if row.doc_id in range(111, 125)]
    assert bag(token_store.read_documents(store, (111, 124))) == bag(expected)
    assert token_store.read_documents(store, (8, 9)).isEmpty()

    start = expected[0].start - 3
    stop = expected[-1].start + 5
    chunks = sorted(token_store.read_range(store, start, stop).collect())
    stream = b"".join(row.ids for row in all_rows)
    assert (
        len(chunks) > 1
        and b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]
    )


def test_empty_store_returns_no_rows_and_rejects_overwrite(no_docs, folder):
    encoder = Encoder(get_tokenizer_path(TOKENIZER_FILE), 1)
    token_store.write_tokens(no_docs, folder, encoder)
    assert token_store.read_documents(folder).isEmpty()
    with pytest.raises(AnalysisException):
        token_store.write_tokens(no_docs, folder, encoder)


def test_sample_data_round_trips_through_store(spark, sample_dir, sample):
    expected, start = [], 0
    for doc_id, ids in sorted(encode_rows(sample("documents", "doc_id", "text"))):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert bag(queries.stored_token_ids(spark, sample_dir)) == bag(expected)
