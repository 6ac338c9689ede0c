"""Entry points that run the search plans on the tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import tokenize
from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.search import demand, documents, matching, ranking
from shoplake.plans.search.answers import search_logs
from shoplake.plans.search.index import (
    IndexSnapshot,
    ScannedIndex,
    StoredIndex,
    with_partition_columns,
)
from shoplake.plans.search.language_model import lemmatize_in_context
from shoplake.plans.search.lemma_model import LemmaModel, count_lemmatized_hits
from shoplake.sources.scratch import new_scratch_folder
from shoplake.sources.tables import read_table, read_tables

QueryTexts = str | Iterable[str] | None


def _load_lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    return Lemmatizer(read_table(spark, data_dir, "lemma_forms"))


def _build_scanned_index(spark: SparkSession, data_dir: str) -> ScannedIndex:
    return ScannedIndex(read_table(spark, data_dir, "log_messages"))


def _open_stored_index(spark: SparkSession, data_dir: str) -> IndexSnapshot:
    index = StoredIndex(new_scratch_folder(spark, "index"))
    index.add(
        with_partition_columns(read_table(spark, data_dir, "log_messages")), batch_id=0
    )
    return index.open()


def _load_requests(spark: SparkSession, data_dir: str, texts: QueryTexts) -> DataFrame:
    if texts is None:
        return read_table(spark, data_dir, "search_requests")
    return matching.create_requests(spark, texts)


def _get_query_tokens(
    spark: SparkSession, data_dir: str, texts: QueryTexts = None
) -> DataFrame:
    return matching.query_tokens(
        _load_requests(spark, data_dir, texts), _load_lemmatizer(spark, data_dir)
    )


def log_search(
    spark: SparkSession, data_dir: str, texts: QueryTexts = None
) -> DataFrame:
    """Return the ten most relevant logs per keyword query, defaulting to the saved requests."""
    hits = ranking.search(
        _build_scanned_index(spark, data_dir), _get_query_tokens(spark, data_dir, texts)
    )
    return ranking.with_messages(hits, read_table(spark, data_dir, "log_messages"))


def search_multi_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logs on exact term matches, using the higher of the raw and lemmatized field scores."""
    index = _build_scanned_index(spark, data_dir)
    tokens = _get_query_tokens(spark, data_dir)
    lemmatizer = _load_lemmatizer(spark, data_dir)
    return ranking.get_top_hits(
        ranking.score_multi_field(index, tokens, lemmatizer, fuzzy=False)
    )


def search_fuzzy_multi_field(
    spark: SparkSession, data_dir: str, texts: QueryTexts = None
) -> DataFrame:
    """Fuzzy-search the raw and lemmatized fields, returning hits with totals and message text."""
    messages = read_table(spark, data_dir, "log_messages")
    requests = _load_requests(spark, data_dir, texts)
    lemmatizer = _load_lemmatizer(spark, data_dir)
    return search_logs(ScannedIndex(messages), messages, requests, lemmatizer)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the term index of the logs, and return its entries."""
    return _open_stored_index(spark, data_dir).entries()


def search_stored_index(
    spark: SparkSession, data_dir: str, texts: QueryTexts = None
) -> DataFrame:
    """Store the term index and run keyword queries on it, as recommended for repeated searches."""
    hits = ranking.search(
        _open_stored_index(spark, data_dir), _get_query_tokens(spark, data_dir, texts)
    )
    return ranking.with_messages(hits, read_table(spark, data_dir, "log_messages"))


def lemma_model_search(
    spark: SparkSession, data_dir: str, texts: QueryTexts = None
) -> DataFrame:
    """Train and save a lemmatizer with the query words held out, then search with it."""
    requests = _load_requests(spark, data_dir, texts)
    index = _build_scanned_index(spark, data_dir)
    query_forms = requests.select(
        F.explode(tokenize(F.col("query_text"))).alias("form")
    )
    training_examples = read_table(spark, data_dir, "lemma_forms").join(
        query_forms, "form", "left_anti"
    )
    model_folder = new_scratch_folder(spark, "lemma-model")
    LemmaModel(model_folder).train(index, training_examples)
    return count_lemmatized_hits(LemmaModel(model_folder), index, requests)


def search_lemmatize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the lemmatized text field of every log."""
    messages = read_table(spark, data_dir, "log_messages")
    return documents.lemmatize_messages(messages, _load_lemmatizer(spark, data_dir))


def model_lemmatize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize all logs and requests with a language model trained on them."""
    messages, requests = read_tables(spark, data_dir, "log_messages", "search_requests")
    texts = messages.select(F.lit("log"), "log_id", "message").union(
        requests.select(F.lit("query"), "query_id", "query_text")
    )
    key_columns = ["source", "text_id"]
    return lemmatize_in_context(texts.toDF(*key_columns, "text"), key_columns, "text")


def search_fuzzy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexed terms within each query token's maximum edit distance."""
    terms = matching.find_fuzzy_terms(
        _build_scanned_index(spark, data_dir), _get_query_tokens(spark, data_dir)
    )
    return terms.select("query_id", "token", "term", "distance", "df")


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every log that fuzzy-matches all tokens of a request."""
    return matching.find_logs_matching_all_tokens(
        _build_scanned_index(spark, data_dir), _get_query_tokens(spark, data_dir)
    )


def search_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each request, including requests with no hits."""
    requests = read_table(spark, data_dir, "search_requests")
    return matching.count_hits(
        _build_scanned_index(spark, data_dir),
        requests,
        _get_query_tokens(spark, data_dir),
    )


def search_hit_fields(
    spark: SparkSession, data_dir: str, text: str = "Safari, logout"
) -> DataFrame:
    """Explode the logs that contain every token of ``text`` into field-value pairs."""
    messages = read_table(spark, data_dir, "log_messages")
    return documents.explode_message_fields(
        documents.filter_by_all_tokens(messages, text)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's hits by ingest date and event."""
    return matching.compute_facets(
        read_table(spark, data_dir, "log_messages"), _get_query_tokens(spark, data_dir)
    )


def keyword_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shoppers' search keywords to the products sold."""
    logs, sales = read_tables(spark, data_dir, "site_logs", "warehouse_sales")
    return demand.match_keywords_to_products(
        logs, sales, _load_lemmatizer(spark, data_dir)
    )


def search_related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related terms from searches and subsequent page views."""
    return demand.find_related_terms(read_table(spark, data_dir, "site_logs"))
