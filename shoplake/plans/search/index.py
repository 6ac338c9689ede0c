"""Inverted index of the logs: persisted for repeated searches, or scanned for a one-off search.

A log's terms are the tokens of its raw message, whether or not the message is valid JSON.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.log_fields import ingest_date
from shoplake.functions.text import tokenize
from shoplake.operators.partitions import hashed, ranged, total
from shoplake.operators.skew import join_on_key
from shoplake.plans.common import run_concurrently
from shoplake.schemas import Fields
from shoplake.sources.daily_store import DAY_PARTITION_FIELDS, DailyStore, StoredDay
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchId
from shoplake.sources.scratch import materialize_lookup, materialize, temporary_steps
from shoplake.sources.topics import LOG_TOPIC

# tf: term frequency in a log; dl: document length in tokens; df: number of logs with the term.
_POSTING: Fields = {
    "term": "string",
    "log_id": "bigint",
    "tf": "bigint",
    "dl": "bigint",
}
_TERM: Fields = {"term": "string", "df": "bigint"}
# "messages" counts all messages; "logs" counts only those with at least one token.
_CORPUS: Fields = {"messages": "bigint", "logs": "bigint", "tokens": "bigint"}

_PUSHED_DOWN_KEYS = 1_000

type DayTest = Callable[[StoredDay], bool]


class CorpusStats(NamedTuple):
    """Document count and mean length in tokens, excluding logs with no tokens."""

    logs: int
    mean_length: float


def lookup_by_keys(source: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose ``key`` is in ``lookup``, a ``materialize_lookup`` result.

    Small key sets are pushed down as a filter, so the scan can skip files whose key range
    contains none of the keys. Larger sets use a semi join.
    """
    keys = [row[0] for row in lookup.select(key).distinct().take(_PUSHED_DOWN_KEYS + 1)]
    if len(keys) <= _PUSHED_DOWN_KEYS:
        return source.filter(F.col(key).isin(keys))
    return source.join(lookup, key, "left_semi")


def tokenize_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``log_id``, ``extra_cols`` and a ``tokens`` array for each message."""
    return messages.select(
        "log_id", *extra_cols, once(tokenize(F.col("message"))).alias("tokens")
    )


def with_partition_columns(messages: DataFrame, dataset: str = LOG_TOPIC) -> DataFrame:
    """Add the index partition columns ``dataset`` and ``ingest_date`` to incoming messages."""
    return messages.withColumns(
        {"dataset": F.lit(dataset), "ingest_date": ingest_date()}
    )


def _tokenize_with_doc_length(messages: DataFrame, *extra_cols: str) -> DataFrame:
    return tokenize_messages(messages, *extra_cols).withColumn(
        "dl", F.size("tokens").cast("bigint")
    )


def _compute_corpus_stats(logs: DataFrame, *group_cols: str) -> DataFrame:
    totals = F.count("*"), F.count_if(F.col("dl") > 0), F.sum("dl")
    return logs.groupBy(*group_cols).agg(*totals).toDF(*group_cols, *_CORPUS)


def _compute_doc_frequencies(logs: DataFrame, *group_cols: str) -> DataFrame:
    doc_terms = logs.select(
        *group_cols, F.explode(F.array_distinct("tokens")).alias("term")
    )
    return doc_terms.groupBy(*group_cols, "term").agg(F.count("*").alias("df"))


def _build_range_partitioned_postings(logs: DataFrame) -> DataFrame:
    """Build postings range-partitioned by day, term and log; the aggregation reuses that shuffle.

    Even a small file holds many tokens, so the token count determines the number of tasks on
    both the write and read sides of the shuffle.
    """
    range_cols = (*DAY_PARTITION_FIELDS, "term", "log_id")
    token_count = total(logs, "dl")
    # Tokens never contain spaces, and a space-delimited string is smaller to shuffle than an array.
    lines = logs.filter(F.col("dl") > 0).withColumn(
        "tokens", F.array_join("tokens", " ")
    )
    term = F.explode(F.split("tokens", " ")).alias("term")
    tokens = hashed(lines, token_count, "log_id").select(
        *DAY_PARTITION_FIELDS, "log_id", "dl", term
    )
    return (
        ranged(tokens, token_count, *range_cols)
        .groupBy(*range_cols, "dl")
        .agg(F.count("*").alias("tf"))
    )


class TermIndex(ABC):
    """Inverted index interface: ``terms`` with their ``df``, ``corpus`` statistics and postings.

    ``terms`` is lazy, so a search aggregates only the terms that pass its filters.
    """

    def __init__(self, terms: DataFrame, corpus: DataFrame):
        self.terms = terms
        self._corpus = corpus

    def corpus(self) -> CorpusStats:
        log_count, token_count = self._corpus.agg(
            F.sum("logs"), F.sum("tokens")
        ).first()
        return (
            CorpusStats(log_count, token_count / log_count)
            if log_count
            else CorpusStats(0, 0.0)
        )

    @abstractmethod
    def postings(self, terms: DataFrame) -> DataFrame:
        """Return ``term``, ``log_id``, ``tf`` and ``dl`` for terms from ``materialize_lookup``.

        Postings are partitioned by log, never by term: field names occur in every log, so terms
        are heavily skewed. Downstream per-log aggregations need no further shuffle.
        """

    def _by_log(self, postings: DataFrame, terms: DataFrame) -> DataFrame:
        """Repartition by log, sized for a join where each ``terms`` row matches ``df`` logs."""
        doc_frequencies = (
            terms if "df" in terms.columns else self.terms.join(terms, "term")
        )
        return hashed(postings, total(doc_frequencies, "df"), "log_id")


class ScannedIndex(TermIndex):
    """An index that tokenizes messages once and builds only the postings a search needs."""

    def __init__(self, messages: DataFrame):
        self._logs = materialize(_tokenize_with_doc_length(messages))
        super().__init__(
            _compute_doc_frequencies(self._logs), _compute_corpus_stats(self._logs)
        )

    def postings(self, terms: DataFrame) -> DataFrame:
        tokens = self._logs.select("log_id", "dl", F.explode("tokens").alias("term"))
        return (
            self._by_log(tokens.join(terms, "term", "left_semi"), terms)
            .groupBy("term", "log_id", "dl")
            .agg(F.count("*").alias("tf"))
        )


class IndexSnapshot(TermIndex):
    """A snapshot of selected daily partitions of a ``StoredIndex``, taken when it was opened."""

    def __init__(self, postings: DataFrame, terms: DataFrame, corpus: DataFrame):
        super().__init__(terms.groupBy("term").agg(F.sum("df").alias("df")), corpus)
        self.stored_postings = postings.select(*_POSTING)

    def postings(self, terms: DataFrame) -> DataFrame:
        return self._by_log(lookup_by_keys(self.stored_postings, terms, "term"), terms)

    def entries(self) -> DataFrame:
        """Return every posting with its term's ``df``; the join does not sort the postings."""
        return join_on_key(
            self.stored_postings, materialize_lookup(self.terms), ["term"], "inner"
        )


class StoredIndex:
    """A persisted index that is appended in batches and expired by day, like the log store.

    Each batch stores its postings, document frequencies and corpus totals. Postings are
    range-partitioned by term and log, so a rare term lands in one file per batch and day, while a
    term that occurs in every log is spread across many files.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._postings = DailyStore(
            folder / "postings", _POSTING, sort_by=["term", "log_id"]
        )
        self._terms = DailyStore(folder / "terms", _TERM)
        self._corpus = DailyStore(folder / "corpus", _CORPUS)

    def add(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Index messages that have ``dataset`` and ``ingest_date``; idempotent per ``batch_id``."""
        with temporary_steps():
            logs = materialize(
                _tokenize_with_doc_length(messages, *DAY_PARTITION_FIELDS)
            )
            outputs = {
                self._postings: _build_range_partitioned_postings(logs),
                self._terms: _compute_doc_frequencies(logs, *DAY_PARTITION_FIELDS),
            }
            append_tasks = [
                partial(store.append, rows, batch_id) for store, rows in outputs.items()
            ]
            run_concurrently(messages.sparkSession, append_tasks)
            self._corpus.append(
                _compute_corpus_stats(logs, *DAY_PARTITION_FIELDS), batch_id
            )

    def catch_up(self, logs: DailyStore) -> None:
        """Reindex the daily partitions of ``logs`` that are unindexed or only partially indexed."""
        stored_counts = logs.read().groupBy(*DAY_PARTITION_FIELDS).count()
        indexed_counts = (
            self._corpus.read().groupBy(*DAY_PARTITION_FIELDS).agg(F.sum("messages"))
        )
        stale_keys = {
            (dataset, day)
            for dataset, day, _ in stored_counts.subtract(indexed_counts).collect()
        }
        if stale_keys:
            self.drop(lambda day: day.key in stale_keys)
            self.add(
                logs.read(day for day in logs.days() if day.key in stale_keys),
                "whole-day",
            )

    def days(self) -> list[StoredDay]:
        """List the daily partitions with at least one indexed log, even if it has no tokens."""
        return self._corpus.days()

    def drop(self, predicate: DayTest) -> None:
        for store in (self._corpus, self._terms, self._postings):
            store.drop(filter(predicate, store.days()))

    def open(self, predicate: DayTest | None = None) -> IndexSnapshot:
        """Return a searchable snapshot of all days, or only those matching ``predicate``."""
        keys = {day.key for day in filter(predicate, self.days())}
        stores = self._postings, self._terms, self._corpus
        return IndexSnapshot(
            *(s.read(day for day in s.days() if day.key in keys) for s in stores)
        )
