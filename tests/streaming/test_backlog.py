"""Test that streaming jobs keep the rows per task bounded when processing a log backlog."""

from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.search.answers import search_logs, open_searchable_logs
from shoplake.plans.search.index import StoredIndex
from shoplake.plans.search.matching import create_requests
from shoplake.streaming.ingest import start_log_ingest
from shoplake.streaming.runner import AVAILABLE_NOW_TRIGGER
from shoplake.streaming.search import LiveIndex
from tests.support import (
    FakeStreamSource,
    assert_same_rows,
    max_file_row_count,
    make_similar_logs,
    table,
)


def test_live_index_processes_backlog_in_bounded_tasks(spark, folder, task_rows):
    logs = make_similar_logs(spark, 3_000)
    job = LiveIndex(folder / "job")
    source = FakeStreamSource(folder / "inbox", logs)
    source.deliver(logs)
    job.start(source.stream, AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert max_file_row_count(job.index.open().stored_postings) <= 2 * task_rows
    term_counts = job.result().groupBy("df", "occurrences").count()
    assert_same_rows(term_counts, [(3_000, 3_000, 3), (1, 1, 3_000)])


def test_ingested_backlog_is_indexed_in_bounded_tasks_and_searchable(
    spark, folder, task_rows
):
    logs = make_similar_logs(spark, 3_000)
    store = LogStore(folder / "logs")
    index = StoredIndex(folder / "index")
    source = FakeStreamSource(folder / "inbox", logs)
    checkpoint = folder / "progress"
    source.deliver(logs)
    start_log_ingest(
        source.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER, index=index
    ).awaitTermination()
    assert max_file_row_count(index.open().stored_postings) <= 2 * task_rows

    noop_lemmatizer = Lemmatizer(table(spark, [], form="string", lemma="string"))
    requests = create_requests(spark, "paris")
    hits = search_logs(
        *open_searchable_logs(store, index),
        requests,
        noop_lemmatizer,
        both_fields=False,
    )
    expected = [(log_id + 1, log_id, 3_000) for log_id in range(10)]
    assert_same_rows(hits.select("hit_rank", "log_id", "total_hits"), expected)
