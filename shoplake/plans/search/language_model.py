"""Dictionary-free lemmatization using a bigram language model trained on the input texts.

Suffix rules generate base forms. A base form becomes a candidate if it is well attested, or if it
is derived from different words with different suffixes, as "buy" is from "buys" and "buying". The
unchanged word is always a candidate too. At each position, the model picks the most likely
candidate given the two neighboring tokens: a lemma is scored on the contexts of its other forms,
and the unchanged word on the contexts of its other occurrences. Irregular forms such as "bought"
are left unchanged.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.text import tokenize
from shoplake.operators.skew import join_on_key
from shoplake.sources.scratch import materialize_lookup, materialize

# Regular English inflections, as (whole-word pattern, base form replacement) pairs.
INFLECTION_RULES = (
    (r"(\p{L}{2,}[^s])s", "$1"),
    (r"(\p{L}+(?:s|x|z|ch|sh|o))es", "$1"),
    (r"(\p{L}{2,})ves", "$1f"),
    (r"(\p{L}{2,})ves", "$1fe"),
    (r"(\p{L}{2,})ie[sd]", "$1y"),
    (r"(\p{L}{3,})(?:ed|ing)", "$1"),
    (r"(\p{L}{2,}[^e])(?:ed|ing)", "$1e"),
    (r"(\p{L}{2,}([bdglmnprt]))\2(?:ed|ing)", "$1"),
)

# Common English words that look inflected but are not.
UNINFLECTED_WORDS = """
    always besides ceiling during evening herring hundred indeed lens means morning naked news
    nothing perhaps pudding sacred series something species spring string this thus wicked
""".split()

# Prior odds, ignoring context, that a word with a candidate lemma is inflected.
_INFLECTION_ODDS = 30
_NEIGHBOUR_PROBABILITY_FLOOR = 0.02
_UNSEEN_PENALTY = 2.0
_MIN_LEMMA_COUNT = 2
_MIN_LEMMA_RATIO = 0.01
_NEIGHBOUR_OFFSETS = {"before": -1, "after": 1}
_BOUNDARY_TOKEN = ""


def is_attested(lemma_count: Column, word_count: Column) -> Column:
    """Check whether a lemma's count, absolute and relative to the word's, rules out a typo."""
    return (lemma_count >= _MIN_LEMMA_COUNT) & (
        lemma_count >= _MIN_LEMMA_RATIO * word_count
    )


def lemmatize_in_context(texts: DataFrame, key: list[str], text_col: str) -> DataFrame:
    """Return each text's ``key``, lemmatized ``processed_text``, and total and changed token counts."""
    tokens = once(tokenize(F.col(text_col))).alias("tokens")
    tokenized = texts.select(*key, tokens)
    neighbor_cols = {
        side: F.coalesce(
            F.get("tokens", F.col("place") + offset), F.lit(_BOUNDARY_TOKEN)
        )
        for side, offset in _NEIGHBOUR_OFFSETS.items()
    }
    words = tokenized.select("*", F.posexplode("tokens").alias("place", "word"))
    words = words.withColumns(neighbor_cols).drop("tokens")

    tokens_with_boundary = F.explode(F.array_append("tokens", _BOUNDARY_TOKEN)).alias(
        "word"
    )
    unigrams = materialize(
        tokenized.select(tokens_with_boundary).groupBy("word").count()
    )
    candidates = materialize_lookup(_generate_lemma_candidates(unigrams))
    candidate_vocab = candidates.select(
        F.explode(F.array("word", "lemma")).alias("word")
    ).distinct()
    occurrences = materialize(words.join(materialize_lookup(candidate_vocab), "word"))

    context_cols = ["word", *_NEIGHBOUR_OFFSETS]
    replacements = _select_most_likely_lemmas(occurrences, candidates, unigrams).filter(
        F.col("lemma") != F.col("word")
    )
    changes = (
        join_on_key(occurrences, replacements, context_cols, "inner")
        .groupBy(*key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "lemma"))).alias(
                "changes"
            )
        )
    )
    lemmas = F.transform(
        "tokens", lambda word, pos: F.coalesce(F.col("changes")[pos], word)
    )
    annotated = texts.join(changes, key, "left").select(*key, "changes", tokens)
    return annotated.select(
        *key,
        F.array_join(lemmas, " ").alias("processed_text"),
        F.size("tokens").cast("bigint").alias("token_count"),
        F.greatest(F.size("changes"), F.lit(0)).cast("bigint").alias("changed_count"),
    )


def _generate_lemma_candidates(unigrams: DataFrame) -> DataFrame:
    """Pair each potentially inflected ``word`` with every candidate ``lemma`` other than itself."""
    word = F.col("word")
    base_forms = [
        F.when(
            word.rlike(rf"\A{pattern}\z"),
            F.regexp_replace(word, rf"\A{pattern}\z", base),
        )
        for pattern, base in INFLECTION_RULES
    ]
    pairs = materialize(
        unigrams.filter(word.rlike(r"\A\p{L}+\z") & ~word.isin(UNINFLECTED_WORDS))
        .withColumn(
            "lemma", F.explode(F.array_distinct(F.array_compact(F.array(*base_forms))))
        )
        .join(unigrams.toDF("lemma", "lemma_count"), "lemma", "left")
    )
    # An unseen lemma requires its plain -s form, the only form that determines its spelling.
    is_s_form = word == F.concat("lemma", F.lit("s"))
    has_other_suffix = ~word.endswith("s")
    paradigms = pairs.groupBy("lemma").agg(
        F.bool_or(is_s_form) & F.bool_or(has_other_suffix)
    )
    return (
        pairs.join(paradigms.toDF("lemma", "has_paradigm"), "lemma")
        .filter(
            F.col("has_paradigm") | is_attested(F.col("lemma_count"), F.col("count"))
        )
        .select("word", "lemma")
    )


def _select_most_likely_lemmas(
    occurrences: DataFrame, candidates: DataFrame, unigrams: DataFrame
) -> DataFrame:
    """Return the highest-scoring ``lemma`` for each distinct word and pair of neighbors.

    Neighbor probabilities use Witten-Bell smoothing plus a floor. Logs repeat a few templates so
    often that, without the floor, any other use of a word would be ruled out.
    """
    word = F.col("word")
    lemma = F.col("lemma")
    pair_cols = ["word", "lemma"]
    identity_pairs = candidates.select(word, word.alias("lemma")).distinct()
    lemma_forms = candidates.union(candidates.select(lemma, lemma)).distinct()
    evidence_forms = (
        candidates.join(lemma_forms.toDF("witness", "lemma"), "lemma")
        .filter(F.col("witness") != word)
        .unionByName(identity_pairs.withColumn("witness", word))
    )
    total_tokens = unigrams.agg(F.sum("count")).first()[0] or 1
    log_prior = F.when(lemma != word, math.log(_INFLECTION_ODDS)).otherwise(0.0)
    hypotheses = (
        occurrences.select("word", *_NEIGHBOUR_OFFSETS)
        .distinct()
        .join(candidates.union(identity_pairs), "word")
    )
    hypotheses = hypotheses.withColumn("score", log_prior)
    for side in _NEIGHBOUR_OFFSETS:
        bigrams = occurrences.groupBy(word.alias("witness"), side).count()
        neighbor_counts = (
            bigrams.join(evidence_forms, "witness")
            .groupBy(*pair_cols, side)
            .agg(F.sum("count"))
        )
        neighbor_counts = materialize(neighbor_counts.toDF(*pair_cols, side, "seen"))
        neighbor_stats = neighbor_counts.groupBy(*pair_cols).agg(
            F.count("*"), F.sum("seen")
        )
        # Leave-one-out: the occurrence being scored must not count as evidence for itself.
        bigram_count = F.coalesce("seen", F.lit(0)) - (lemma == word).cast("int")
        distinct_neighbors = F.coalesce("kinds", F.lit(1))
        total_neighbors = F.coalesce("weight", F.lit(0))
        smoothed = (
            bigram_count + distinct_neighbors * F.col("overall") / total_tokens
        ) / (total_neighbors + distinct_neighbors)
        likelihood = smoothed + _NEIGHBOUR_PROBABILITY_FLOOR
        hypotheses = (
            hypotheses.join(neighbor_counts, [*pair_cols, side], "left")
            .join(neighbor_stats.toDF(*pair_cols, "kinds", "weight"), pair_cols, "left")
            .join(unigrams.toDF(side, "overall"), side)
            .select(
                *pair_cols,
                *_NEIGHBOUR_OFFSETS,
                (F.col("score") + F.log(likelihood)).alias("score"),
            )
        )
    # Prefer lemmas observed in the corpus over those that are only inferred.
    hypotheses = hypotheses.join(unigrams.toDF("lemma", "lemma_count"), "lemma", "left")
    score = F.col("score") - F.when(F.isnull("lemma_count"), _UNSEEN_PENALTY).otherwise(
        0.0
    )
    best_lemma = F.max(F.struct(score.alias("score"), "lemma"))["lemma"]
    return hypotheses.groupBy("word", *_NEIGHBOUR_OFFSETS).agg(
        best_lemma.alias("lemma")
    )
