"""Streaming jobs over log text: trending keywords, the inverted index and saved search alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.log_fields import is_event, normalized_keyword
from shoplake.functions.text import tokenize
from shoplake.functions.times import hour_start, interval
from shoplake.operators.lemmas import Lemmatizer
from shoplake.operators.ranking import top_n_per_group
from shoplake.plans.clickstream.store import parse_logs
from shoplake.plans.search.index import StoredIndex, with_partition_columns
from shoplake.plans.search.matching import query_tokens
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchOutput
from shoplake.sources.scratch import cached, materialize_lookup
from shoplake.sources.topics import LOG_TOPIC
from shoplake.sources.versioned import VersionedTable
from shoplake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_unique_batch_name,
    start_foreach_batch,
)


class TrendingKeywords:
    """Count searches per keyword in ingestion-time windows of ``hours`` that slide on the hour.

    Keyword cardinality is unbounded and windows never close, so the counts are not kept in
    streaming state. Each micro-batch is merged into the stored counts for the affected days.
    """

    def __init__(self, folder: Folder, hours: int = 6):
        self.folder = folder
        self.hours = hours
        fields = {
            "window_start": "timestamp_ntz",
            "keyword": "string",
            "searches": "bigint",
        }
        self.counts = VersionedTable(folder / "counts", fields)

    def start(
        self, messages: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        searches = (
            parse_logs(messages, ["event", "search_keywords"])
            .filter(is_event("search") & (normalized_keyword() != ""))
            .select(
                hour_start(F.col("ingest_ts")).alias("hour"),
                normalized_keyword().alias("keyword"),
            )
        )
        return start_foreach_batch(
            searches, self._add, self.folder / "checkpoint", trigger
        )

    def _add(self, searches: DataFrame, batch_id: int) -> None:
        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates)
            return combined.groupBy("window_start", "keyword").agg(
                F.sum("searches").alias("searches")
            )

        window_starts = [
            F.col("hour") - interval(timedelta(hours=offset))
            for offset in range(self.hours)
        ]
        windowed = (
            searches.groupBy("hour", "keyword")
            .agg(F.count("*").alias("searches"))
            .select(
                F.explode(F.array(*window_starts)).alias("window_start"),
                "keyword",
                "searches",
            )
        )
        with cached(windowed):
            day = F.col("window_start").cast("date")
            self.counts.update(windowed, merge_counts, day, label=f"batch-{batch_id}")
        self.counts.release_history()

    def result(self, top_n: int = 3) -> DataFrame:
        """Return the most searched keywords per window, including incomplete windows."""
        order_by = [F.desc("searches"), "keyword"]
        top_keywords = top_n_per_group(
            self.counts.read(), ["window_start"], order_by, top_n, "keyword_rank"
        )
        return top_keywords.select(
            "window_start", "keyword_rank", "keyword", "searches"
        )


class LiveIndex:
    """Maintain a ``StoredIndex`` in ``folder`` for the latest log date and ``retention_days`` prior."""

    def __init__(
        self, folder: Folder, retention_days: int = 2, dataset: str = LOG_TOPIC
    ):
        self.index = StoredIndex(folder)
        self.checkpoint = folder / "checkpoint"
        self.kept_days = retention_days
        self.dataset = dataset

    def start(
        self, messages: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        dated_messages = with_partition_columns(messages, self.dataset)
        return start_foreach_batch(dated_messages, self._add, self.checkpoint, trigger)

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        batch_max_date = messages.agg(F.max("ingest_date")).first()[0]
        if batch_max_date is None:
            return
        latest_date = max(
            [batch_max_date, *(day.ingest_date for day in self.index.days())]
        )
        cutoff_date = latest_date - timedelta(days=self.kept_days)
        retained_messages = messages.filter(F.col("ingest_date") >= cutoff_date)
        self.index.add(
            retained_messages, get_unique_batch_name(self.checkpoint, batch_id)
        )
        self.index.drop(lambda day: day.ingest_date < cutoff_date)

    def result(self) -> DataFrame:
        """Return the document frequency and total occurrence count of each indexed term."""
        terms = self.index.open().stored_postings.groupBy("term")
        return terms.agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))


class SavedSearchAlerts:
    """Record each incoming log that contains every token of a saved search, in any inflection."""

    _MATCH = {"query_id": "bigint", "log_id": "bigint", "ingest_ts": "timestamp_ntz"}

    def __init__(
        self, folder: Folder, saved_searches: DataFrame, lemmatizer: Lemmatizer
    ):
        self.folder = folder
        self.requests = saved_searches
        self.lemmatizer = lemmatizer
        self.matches = BatchOutput(folder / "matches", self._MATCH)

    def start(
        self, messages: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        # Expand the few query tokens to their surface forms to avoid lemmatizing every log token.
        tokens = query_tokens(self.requests, self.lemmatizer)
        surface_forms = (
            tokens.select("token")
            .union(self.lemmatizer.forms.select("form"))
            .distinct()
        )
        lemmatized = self.lemmatizer.words(
            surface_forms.withColumn("spelling", F.col("token")), "token"
        )
        token_lookup = materialize_lookup(lemmatized.join(tokens, "token"))

        def write_matches(batch: DataFrame, batch_id: int) -> None:
            matches = (
                batch.withColumn("spelling", F.explode(tokenize(F.col("message"))))
                .join(token_lookup, "spelling")
                .repartition("log_id")
                .groupBy(*self._MATCH, "token_count")
                .agg(F.count_distinct("token").alias("matched"))
                .filter(F.col("matched") == F.col("token_count"))
            )
            self.matches.append(matches, batch_id)

        return start_foreach_batch(
            messages, write_matches, self.folder / "checkpoint", trigger
        )

    def result(self) -> DataFrame:
        """Return the match count and lowest log ID per saved search and ingestion hour."""
        return (
            self.matches.read()
            .groupBy("query_id", hour_start(F.col("ingest_ts")).alias("hour_start"))
            .agg(
                F.count("*").alias("match_count"), F.min("log_id").alias("first_log_id")
            )
        )
