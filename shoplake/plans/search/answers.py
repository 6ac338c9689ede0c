"""High-level search API: free-text queries to ranked hits with total counts and messages."""

from pyspark.sql import DataFrame

from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.search import ranking
from shoplake.plans.search.index import ScannedIndex, StoredIndex, TermIndex
from shoplake.plans.search.matching import query_tokens


def open_searchable_logs(
    store: LogStore, index: StoredIndex | None = None
) -> tuple[TermIndex, DataFrame]:
    """Return a searchable index and the corresponding log messages.

    A stored index is restricted to the days in the store, so expired logs affect neither ranking
    nor statistics, even if they are still indexed. If no index is given, the store is scanned.
    """
    store.root.require()
    days = store.days()
    if index is None:
        return ScannedIndex(store.read(days)), store.read(days)
    index.folder.require()
    partition_keys = {day.key for day in days}
    return index.open(lambda day: day.key in partition_keys), store.read(days)


def search_logs(
    index: TermIndex,
    messages: DataFrame,
    requests: DataFrame,
    lemmatizer: Lemmatizer,
    *,
    both_fields: bool = True,
    hits: int = ranking.DEFAULT_MAX_HITS,
) -> DataFrame:
    """Lemmatize each request and return its top-ranked logs using fuzzy matching.

    A log gets the higher of its raw and lemmatized text scores, or just the raw text score if
    ``both_fields`` is false. ``total_hits`` counts all matching logs. Requests with no hits
    produce no rows.
    """
    tokens = query_tokens(requests, lemmatizer)
    if both_fields:
        scores = ranking.score_multi_field(index, tokens, lemmatizer, fuzzy=True)
    else:
        scores = ranking.score_messages(index, tokens)
    scores = scores.select("query_id", "log_id", "score")
    return ranking.with_messages(
        ranking.get_top_hits_with_totals(scores, hits), messages
    )
