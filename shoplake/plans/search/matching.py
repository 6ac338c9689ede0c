"""Match logs against search queries, without ranking."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.log_fields import ingest_date
from shoplake.functions.text import tokenize
from shoplake.operators.fuzzy import fuzzy_join
from shoplake.operators.lemmas import Lemmatizer
from shoplake.operators.skew import with_share
from shoplake.plans.clickstream.store import parse_logs
from shoplake.plans.search.index import TermIndex
from shoplake.sources.scratch import materialize_lookup, materialize
from shoplake.sources.tables import TABLE_SCHEMAS, literal_table


def create_requests(
    spark: SparkSession, texts: str | Iterable[str | None]
) -> DataFrame:
    """Create a requests DataFrame from one or more query texts, with IDs starting at 1."""
    texts = [texts] if isinstance(texts, str) else texts
    return literal_table(spark, enumerate(texts, 1), TABLE_SCHEMAS["search_requests"])


def query_tokens(requests: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Return one row per ``query_id`` and distinct lemmatized ``token``, with ``token_count``."""
    raw_tokens = requests.select(
        "query_id", F.explode(tokenize(F.col("query_text"))).alias("token")
    )
    return (
        lemmatizer.words(raw_tokens, "token")
        .groupBy("query_id")
        .agg(F.collect_set("token").alias("tokens"))
        .select("query_id", F.explode("tokens"), F.size("tokens"))
        .toDF("query_id", "token", "token_count")
    )


def find_fuzzy_terms(index: TermIndex, tokens: DataFrame) -> DataFrame:
    """Fuzzy-match query tokens to indexed terms, with edit distance and document frequency."""
    return fuzzy_join(tokens, index.terms).join(tokens, "token")


def _get_matching_postings(index: TermIndex, tokens: DataFrame) -> DataFrame:
    terms = materialize_lookup(find_fuzzy_terms(index, tokens))
    return index.postings(terms).join(terms, "term")


def find_logs_matching_all_tokens(index: TermIndex, tokens: DataFrame) -> DataFrame:
    """Return the logs that fuzzy-match every token of a query, with the total edit distance."""
    return (
        _get_matching_postings(index, tokens)
        .groupBy("query_id", "token_count", "log_id", "token")
        .agg(F.min("distance").alias("distance"))
        .groupBy("query_id", "token_count", "log_id")
        .agg(F.count("*").alias("matched"), F.sum("distance").alias("total_distance"))
        .filter(F.col("matched") == F.col("token_count"))
        .select("query_id", "log_id", "total_distance")
    )


def count_hits(index: TermIndex, requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the logs that match any token of each request, and those with an exact match."""
    hit_counts = (
        _get_matching_postings(index, tokens)
        .groupBy("query_id", "log_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("query_id")
        .agg(
            F.count("*").alias("total_hits"),
            F.count_if(F.col("distance") == 0).alias("exact_hits"),
        )
    )
    return requests.select("query_id").join(hit_counts, "query_id", "left").fillna(0)


def compute_facets(messages: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count the logs that contain any of a query's tokens, by ingest date and event."""
    group_columns = ["query_id", "ingest_date", "event"]
    message_tokens = F.explode(F.array_distinct(tokenize(F.col("message")))).alias(
        "token"
    )
    hit_counts = (
        parse_logs(messages, ["event"])
        .select("log_id", ingest_date(), "event", message_tokens)
        .join(materialize_lookup(tokens), "token")
        .groupBy(*group_columns)
        .agg(F.count_distinct("log_id").alias("hits"))
    )
    return with_share(materialize(hit_counts), ["query_id"], "hits")
