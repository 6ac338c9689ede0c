import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.llm import decontamination, queries
from shoplake.llm.expected_sql import BENCHMARK_HITS_PER_DOCUMENT
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "item_id long, text string"
QUESTION = "Which of these ten or more words come in order, exactly as here?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper()),
    (10, "two words"),
    (11, "漢字かな it"),
    (None, generate_text("no id", 15)),
    (12, None),
    (13, " ... "),
    (14, generate_text(8_999, 12)),
    (14, generate_text(8_999, 12)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"😀 Intro: {QUESTION.replace(' ', ' -_\n')} The end; two, words."),
    (21, "Which of these ten or more words come in disorder"),
    (22, "twó words, two wordsé, words two"),
]


def split_words(text):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def reference_contamination(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    sizes = set(map(len, ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for size, start in (
            (size, start) for size in sizes for start in range(len(words))
        ):
            if (ngram := tuple(words[start : start + size])) in ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def get_sql_hits(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return bag(connection.sql(BENCHMARK_HITS_PER_DOCUMENT).fetchall())


@pytest.mark.parametrize("max_bytes", [10**6, 400])
def test_results_are_independent_of_benchmark_sharding(spark, max_bytes):
    docs = documents(spark, ROWS)
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    scanned = decontamination.with_contamination(
        with_conflicting_columns(docs),
        with_conflicting_columns(benchmark),
        max_bytes=max_bytes,
    )
    rows = scanned.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert bag([(*row[:3], tuple(row[3])) for row in rows]) == bag(
        reference_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "HASH_FACTOR", np.uint64(1))
    index = decontamination.WindowIndex(
        pa.table({"item_id": ["1"], "text": ["a b c"]}), 10
    )
    assert not index.scan(b"c b a".split())[0].any()
    assert index.scan(b"b a b c".split())[0].tolist() == [False, True, True, True]


def test_removes_contaminated_spans_or_documents(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS[:3], SCHEMA)
    clean_rows = [row for row in ROWS if row[0] not in (5, 20)]
    filtered = decontamination.drop_contaminated(docs, benchmark)
    redacted = decontamination.remove_contaminated_spans(docs, benchmark)
    assert filtered.columns == redacted.columns == docs.columns
    assert bag(filtered, "doc_id", "text") == bag(clean_rows)
    assert bag(redacted, "doc_id", "text") == bag(
        [*clean_rows, (5, ""), (20, "😀 Intro: ? The end; .")]
    )


def test_handles_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    no_items = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    assert decontamination.drop_contaminated(odd_docs, no_items).count() == len(
        EDGE_CASE_ROWS
    )
    assert decontamination.with_contamination(no_docs, items).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir, sample):
    items = sample("benchmark", "item_id", "text")
    reference_rows = reference_contamination(
        sample("documents", "doc_id", "text"), items
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert bag(queries.benchmark_contamination(spark, sample_dir)) == bag(expected)
    assert get_sql_hits(sample_dir) == bag(expected)


def test_edge_cases_match_reference_sql(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert bag(queries.benchmark_contamination(spark, str(tmp_path))) == get_sql_hits(
        tmp_path
    )
