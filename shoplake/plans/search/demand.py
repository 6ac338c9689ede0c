"""Site search analysis: match shoppers' keywords to products and page views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.log_fields import is_event
from shoplake.functions.text import tokenize
from shoplake.operators.fuzzy import fuzzy_join
from shoplake.operators.lemmas import Lemmatizer
from shoplake.operators.ranking import top_n_per_group
from shoplake.operators.skew import join_on_key
from shoplake.plans.clickstream.journeys import with_last_search
from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize


def match_keywords_to_products(
    logs: DataFrame, sales: DataFrame, lemmatizer: Lemmatizer
) -> DataFrame:
    """Count searches and matching products per keyword, allowing for typos and plurals.

    A product matches if every keyword token matches a token in its name. ``top_product`` is the
    matching product with the most sales, so a null indicates unmet demand.
    """
    search_counts = (
        logs.filter(is_event("search"))
        .groupBy("search_keywords")
        .count()
        .withColumn("tokens", once(tokenize(F.col("search_keywords"))))
        .filter(F.size("tokens") > 0)
    )
    keywords = materialize(
        lemmatizer.texts(search_counts, "search_keywords")
        .groupBy(F.array_join("lemmas", " ").alias("keyword"))
        .agg(
            F.sum("count").alias("searches"),
            F.min(F.array_distinct("lemmas")).alias("words"),
        )
        .withColumn("keyword_id", F.unhex(F.sha2("keyword", 256)))
    )
    tokens = keywords.select(
        "keyword_id",
        F.size("words").alias("token_count"),
        F.explode("words").alias("token"),
    )
    product_terms = materialize(
        sales.groupBy("product")
        .agg(F.count("*").alias("sale_count"))
        .withColumn("term", F.explode(F.array_distinct(tokenize(F.col("product")))))
    )
    token_products = (
        fuzzy_join(tokens, product_terms.select("term").distinct())
        .join(product_terms, "term")
        .select("token", "product", "sale_count")
        .distinct()
    )
    best_seller = F.min(F.struct(-F.col("sale_count"), "product"))["product"]
    keyword_matches = (
        tokens.join(token_products, "token")
        .groupBy("keyword_id", "token_count", "product", "sale_count")
        .count()
        .filter(F.col("count") == F.col("token_count"))
        .groupBy("keyword_id")
        .agg(F.count("*").alias("product_count"), best_seller.alias("top_product"))
    )
    return (
        keywords.join(keyword_matches, "keyword_id", "left")
        .fillna({"product_count": 0})
        .select("keyword", "searches", "product_count", "top_product")
    )


def _words(text_col: str) -> Column:
    """Explode a text column into its distinct tokens that contain a letter."""
    word_tokens = F.filter(
        tokenize(F.col(text_col)), lambda token: token.rlike(r"\p{L}")
    )
    return F.explode(F.array_distinct(word_tokens))


def find_related_terms(
    logs: DataFrame,
    top_n: int = 5,
    attribution_window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return the ``top_n`` related terms for each term, based on page views after a search.

    Each page view is attributed to the visitor's last search, and each search term is paired with
    each term in the page path. The relation is symmetric: a misspelled or foreign term maps to the
    site's term for query expansion, and the site's term maps to the terms users search for.

    ``score`` is the normalized pointwise mutual information (NPMI), from 0 for independent terms
    to 1 for terms that only occur together. It uses the lower 95% confidence bound of the joint
    count so that chance co-occurrences of rare terms do not rank first.
    """
    views = with_event_time(logs, "user_id").select("user_id", "moment", "page_views")
    pair_counts = materialize(
        with_last_search(views, logs, attribution_window)
        .filter(F.col("keyword").isNotNull())
        .select("keyword", F.array_join("page_views", " ").alias("paths"))
        .select("keyword", _words("paths").alias("viewed"))
        .groupBy("keyword", "viewed")
        .count()
        .select("viewed", "count", _words("keyword").alias("typed"))
        .groupBy("typed", "viewed")
        .agg(F.sum("count").alias("together"))
    )
    total = pair_counts.agg(F.sum("together")).first()[0] or 1

    scored = pair_counts.filter(
        (F.col("together") > 1) & (F.col("typed") != F.col("viewed"))
    )
    for side in ("typed", "viewed"):
        marginals = pair_counts.groupBy(side).agg(
            (F.sum("together") / total).alias(f"{side}_chance")
        )
        scored = join_on_key(scored, marginals, [side], "inner")
    joint_prob = (F.sqrt("together") - 1) ** 2 / total
    score = F.log(
        joint_prob / (F.col("typed_chance") * F.col("viewed_chance"))
    ) / -F.log(joint_prob)

    symmetric_pairs = F.array(F.array("typed", "viewed"), F.array("viewed", "typed"))
    related = (
        scored.filter(score > 0)
        .withColumn("pair", F.explode(symmetric_pairs))
        .groupBy(F.get("pair", 0).alias("term"), F.get("pair", 1).alias("related_term"))
        .agg(F.sum("together").alias("together"), F.max(score).alias("score"))
    )
    order_by = [F.desc("score"), "related_term"]
    top_related = top_n_per_group(related, ["term"], order_by, top_n, "related_rank")
    return top_related.select(
        "term", "related_rank", "related_term", "together", "score"
    )
