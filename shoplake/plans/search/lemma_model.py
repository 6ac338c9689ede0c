"""A lemmatization model that is trained once, persisted, and loaded at query time.

It learns suffix rules from (form, lemma) examples and its vocabulary from the logs. A word that is
not in the examples changes only if a suffix rule maps it to a well-attested word, so names and
misspellings are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import tokenize
from shoplake.operators.lemmas import Lemmatizer
from shoplake.operators.merge import deduplicate_by_key
from shoplake.plans.search import matching
from shoplake.plans.search.index import TermIndex
from shoplake.plans.search.language_model import UNINFLECTED_WORDS, is_attested
from shoplake.sources.files import Folder
from shoplake.sources.scratch import materialize_lookup, materialize, temporary_steps
from shoplake.sources.tables import TABLE_SCHEMAS, literal_table
from shoplake.sources.versioned import VersionedTable

# Regular English suffixes and their replacements. Each counts as one training example.
REGULAR_SUFFIX_RULES = [
    *[(suffix, "") for suffix in ("s", "es", "ed", "ing")],
    *[("ed", "e"), ("ing", "e"), ("ies", "y"), ("ied", "y")],
    *[
        (2 * letter + suffix, letter)
        for letter in "bdglmnprt"
        for suffix in ("ed", "ing")
    ],
]

_MAX_SUFFIX_LENGTH = 7
_CONTEXT_LETTERS = 2
_MIN_LEMMA_LENGTH = 3
_RULE_FIELDS = {"ending": "string", "replacement": "string", "examples": "bigint"}
_WORD_FIELDS = {"word": "string", "logs": "bigint", "is_lemma": "boolean"}


class LemmaModel:
    """A model persisted in ``folder``: suffix rules, vocabulary and form-to-lemma mappings."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._rules = VersionedTable(folder / "rules", _RULE_FIELDS)
        self._words = VersionedTable(folder / "words", _WORD_FIELDS)
        self._forms = VersionedTable(folder / "forms", TABLE_SCHEMAS["lemma_forms"])

    def train(self, index: TermIndex, examples: DataFrame) -> "LemmaModel":
        """Train on the index's terms and zero or more ``(form, lemma)`` examples."""
        spark = self.folder.spark
        regular_rules = literal_table(
            spark, [(*rule, 1) for rule in REGULAR_SUFFIX_RULES], _RULE_FIELDS
        )
        rules = (
            _extract_suffix_rules(examples)
            .union(regular_rules)
            .groupBy("ending", "replacement")
        )
        self._rules.overwrite(rules.agg(F.sum("examples").alias("examples")))

        corpus_words = index.terms.filter(F.col("term").rlike(r"\A\p{L}+\z")).select(
            "*", F.lit(False)
        )
        lemmas = literal_table(spark, zip(UNINFLECTED_WORDS), {"lemma": "string"})
        lemmas = lemmas.union(examples.select("lemma")).select(
            "*", F.lit(0), F.lit(True)
        )
        words = corpus_words.union(lemmas).toDF(*_WORD_FIELDS).groupBy("word")
        self._words.overwrite(
            words.agg(F.sum("logs"), F.bool_or("is_lemma")).toDF(*_WORD_FIELDS)
        )

        with temporary_steps():
            inferred = self._infer(self._words.read().filter(~F.col("is_lemma")))
            labeled = examples.select("form", "lemma")
            self._forms.overwrite(
                labeled.union(inferred.join(labeled, "form", "left_anti"))
            )
        return self

    def lemmatizer(self, requests: DataFrame) -> Lemmatizer:
        """Load a dictionary lemmatizer covering the log vocabulary and the words in ``requests``."""
        if not self._forms.versions():
            raise FileNotFoundError(f"{self.folder.path} holds no trained model")
        forms = self._forms.read()
        query_words = requests.select(
            F.explode(tokenize(F.col("query_text"))).alias("word")
        ).distinct()
        unseen_words = query_words.join(
            self._words.read(), "word", "left_anti"
        ).withColumn("logs", F.lit(0))
        return Lemmatizer(
            forms.union(
                materialize(self._infer(unseen_words).join(forms, "form", "anti"))
            )
        )

    def _infer(self, words: DataFrame) -> DataFrame:
        """Infer each word's lemma, if any; prefer the longest suffix, then the most frequent rule."""
        word, suffix_length = F.col("word"), F.col("size")
        stem = F.left(word, F.length(word) - suffix_length)
        vocabulary = self._words.read().toDF("lemma", "lemma_logs", "listed")
        candidates = (
            words.select("word", "logs")
            .withColumn(
                "size", F.explode(F.sequence(F.lit(1), F.lit(_MAX_SUFFIX_LENGTH)))
            )
            .filter((suffix_length < F.length(word)) & ~word.endswith("ss"))
            .withColumn("ending", F.right(word, suffix_length))
            .join(materialize_lookup(self._rules.read()), "ending")
            .withColumn("lemma", F.concat(stem, "replacement"))
            .filter(F.length("lemma") >= _MIN_LEMMA_LENGTH)
            .join(vocabulary, "lemma")
            .filter(F.col("listed") | is_attested(F.col("lemma_logs"), F.col("logs")))
        )
        best_lemmas = deduplicate_by_key(
            candidates, ["word"], ["size", "examples", "lemma_logs", "lemma"]
        )
        return best_lemmas.select(word.alias("form"), "lemma")


def _extract_suffix_rules(examples: DataFrame) -> DataFrame:
    """Extract each example's suffix replacement, with up to two common-prefix letters as context."""

    def split_chars(column: str) -> Column:
        return F.split(column, "")

    char_matches = F.zip_with(
        split_chars("form"), split_chars("lemma"), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_pos = F.col("differs_at")
    start = F.col("start")
    return (
        examples.withColumn(
            "differs_at", F.array_position(char_matches, False).cast("int")
        )
        # A shorter common prefix indicates an irregular form, which does not generalize.
        .filter(mismatch_pos > _MIN_LEMMA_LENGTH)
        .withColumn(
            "start",
            F.explode(F.sequence(mismatch_pos - _CONTEXT_LETTERS, mismatch_pos)),
        )
        .select(F.substr("form", start), F.substr("lemma", start), F.lit(1))
        .toDF(*_RULE_FIELDS)
    )


def count_lemmatized_hits(
    model: LemmaModel, index: TermIndex, requests: DataFrame
) -> DataFrame:
    """Lemmatize each request with the stored model and count its matching logs."""
    lemmatizer = model.lemmatizer(requests)
    tokenized = requests.select(
        "query_id", tokenize(F.col("query_text")).alias("tokens")
    )
    hit_counts = matching.count_hits(
        index, requests, matching.query_tokens(requests, lemmatizer)
    )
    return (
        lemmatizer.texts(tokenized, "query_id")
        .join(hit_counts, "query_id")
        .select(
            "query_id",
            F.size("tokens").cast("bigint").alias("token_count"),
            F.array_join("lemmas", " ").alias("processed_query"),
            "total_hits",
        )
    )
