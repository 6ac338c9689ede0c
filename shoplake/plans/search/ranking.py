"""Rank logs by BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.fuzzy import fuzzy_join
from shoplake.operators.lemmas import Lemmatizer
from shoplake.operators.partitions import hashed, total
from shoplake.operators.ranking import top_n_per_group
from shoplake.plans.common import union_by_name
from shoplake.plans.search.index import CorpusStats, TermIndex, lookup_by_keys
from shoplake.plans.search.matching import find_fuzzy_terms
from shoplake.sources.scratch import materialize_lookup, materialize

BM25_K1 = 1.2
B = 0.75
DEFAULT_MAX_HITS = 10


def _compute_term_weights(
    matches: DataFrame, corpus: CorpusStats, fields: Sequence[str]
) -> DataFrame:
    """Compute per-field weights for each token-term match: IDF discounted by edit distance.

    All terms matching a token use the IDF of the most frequent one, so that a rare misspelling
    does not outrank the correct word. ``df`` counts the term's own postings across all fields.
    """
    similarity = 1 - F.col("distance") / F.least(F.length("token"), F.length("term"))

    def compute_weight(field: str) -> Column:
        max_doc_freq = F.max(f"{field}_df").over(
            Window.partitionBy("query_id", "token")
        )
        idf = F.log(1 + (corpus.logs - max_doc_freq + 0.5) / (max_doc_freq + 0.5))
        return (similarity * idf).alias(f"{field}_weight")

    posting_count = sum(F.col(f"{field}_df") for field in fields).alias("df")
    return materialize_lookup(
        matches.select(
            "query_id", "token", "term", posting_count, *map(compute_weight, fields)
        )
    )


def _compute_field_scores(
    postings: DataFrame, weights: DataFrame, corpus: CorpusStats, fields: Sequence[str]
) -> DataFrame:
    """Sum each token's highest BM25 term score per query, log and field."""
    length_norm = BM25_K1 * (1 - B + B * F.col("dl") / (corpus.mean_length or 1.0))

    def compute_max_term_score(field: str) -> Column:
        tf = F.col(f"{field}_tf")
        return F.max(
            F.col(f"{field}_weight") * (BM25_K1 + 1) * tf / (tf + length_norm)
        ).alias(field)

    return (
        postings.join(weights, "term")
        .groupBy("query_id", "log_id", "token")
        .agg(*map(compute_max_term_score, fields))
        .groupBy("query_id", "log_id")
        .agg(*[F.sum(field).alias(f"{field}_score") for field in fields])
    )


def get_top_hits(scores: DataFrame, max_hits: int = DEFAULT_MAX_HITS) -> DataFrame:
    """Return the highest-scoring hits for each query, with their ``hit_rank``."""
    # Round the scores so that floating-point error does not decide the order of tied logs.
    order_by = [F.floor(F.col("score") * 1e6 + 0.5).desc(), "log_id"]
    ranked = top_n_per_group(scores, ["query_id"], order_by, max_hits, "hit_rank")
    return ranked.select("query_id", "hit_rank", *scores.drop("query_id").columns)


def get_top_hits_with_totals(
    scores: DataFrame, max_hits: int = DEFAULT_MAX_HITS
) -> DataFrame:
    """Return the ``get_top_hits`` result with each query's full hit count as ``total_hits``."""
    scores = materialize(scores)
    hit_counts = scores.groupBy("query_id").agg(F.count("*").alias("total_hits"))
    return get_top_hits(scores, max_hits).join(hit_counts, "query_id")


def search(
    index: TermIndex, tokens: DataFrame, max_hits: int = DEFAULT_MAX_HITS
) -> DataFrame:
    """Return the top logs for each query, scored on their raw messages."""
    return get_top_hits(score_messages(index, tokens), max_hits)


def score_messages(index: TermIndex, tokens: DataFrame) -> DataFrame:
    """Score every log that fuzzy-matches at least one token of a query."""
    corpus = index.corpus()
    matches = find_fuzzy_terms(index, tokens).withColumnRenamed("df", "message_df")
    weights = _compute_term_weights(matches, corpus, ["message"])
    postings = index.postings(weights).withColumnRenamed("tf", "message_tf")
    scores = _compute_field_scores(postings, weights, corpus, ["message"])
    return scores.withColumnRenamed("message_score", "score")


def score_multi_field(
    index: TermIndex, tokens: DataFrame, lemmatizer: Lemmatizer, *, fuzzy: bool
) -> DataFrame:
    """Score every matching log by the higher of its raw and lemmatized field scores.

    The lemmatized field needs no separate index: a lemma's postings are the sum of those of its
    surface forms, and both fields have the same length. Exact matching also skips the vocabulary.
    """
    if fuzzy:
        vocabulary = index.terms.select("term").union(lemmatizer.forms.select("lemma"))
        matches = materialize(fuzzy_join(tokens, vocabulary)).join(tokens, "token")
    else:
        matches = tokens.withColumns({"term": F.col("token"), "distance": F.lit(0)})
    surface_forms = (
        matches.select("term").union(lemmatizer.forms.select("form")).distinct()
    )
    surface_forms = surface_forms.select(F.col("term").alias("spelling"), "term")
    terms_by_field = {
        "message": surface_forms,
        "processed": lemmatizer.words(surface_forms, "term"),
    }
    term_lookup = union_by_name(
        terms.withColumn("field", F.lit(name)) for name, terms in terms_by_field.items()
    )

    term_lookup = materialize_lookup(term_lookup.join(matches, "term", "left_semi"))
    term_freqs = {
        field: F.sum(F.when(F.col("field") == field, F.col("tf")))
        for field in terms_by_field
    }
    postings = materialize(
        index.postings(term_lookup.select(F.col("spelling").alias("term")))
        .withColumnRenamed("term", "spelling")
        .join(term_lookup, "spelling")
        .groupBy("term", "log_id", "dl")
        .agg(*[tf.alias(f"{field}_tf") for field, tf in term_freqs.items()])
    )
    doc_freqs = [
        F.count(f"{field}_tf").alias(f"{field}_df") for field in terms_by_field
    ]
    matches = matches.join(postings.groupBy("term").agg(*doc_freqs), "term")

    corpus = index.corpus()
    weights = _compute_term_weights(matches, corpus, list(terms_by_field))
    postings = hashed(postings, total(weights, "df"), "log_id")
    scores = _compute_field_scores(postings, weights, corpus, list(terms_by_field))
    score_columns = [f"{field}_score" for field in terms_by_field]
    scores = scores.fillna(0.0, score_columns)
    max_field_score = F.greatest(*score_columns).alias("score")
    return scores.select("query_id", "log_id", max_field_score, *score_columns)


def with_messages(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the message text onto ranked hits. Ranking omits the text to avoid shuffling it."""
    hits = materialize_lookup(hits)
    hit_messages = lookup_by_keys(messages.select("log_id", "message"), hits, "log_id")
    return hit_messages.join(hits, "log_id").select(*hits.columns, "message")
