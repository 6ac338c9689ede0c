"""Replace inflected words with their base forms using a ``(form, lemma)`` lookup table."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_FORMS = 1_000


class Lemmatizer:
    """Dictionary-based lemmatizer. Forms must be unique, and lookups are not recursive."""

    def __init__(self, forms: DataFrame, inline_forms: int = MAX_INLINE_FORMS):
        self.forms = forms.select("form", "lemma")
        self.inline_forms = inline_forms

    def words(self, df: DataFrame, word_col: str) -> DataFrame:
        """Replace the single word in ``word_col`` with its lemma, if it has one."""
        return (
            df.join(
                self.forms.toDF("_form", "_lemma"),
                F.col(word_col) == F.col("_form"),
                "left",
            )
            .withColumn(word_col, F.coalesce("_lemma", word_col))
            .drop("_form", "_lemma")
        )

    def texts(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``lemmas`` for the ``tokens`` array; ``id_col`` must be unique and non-null.

        A small dictionary is inlined as a literal to avoid a shuffle. A larger one is joined, and
        each row receives only the entries for its own tokens.
        """
        if self._inlined is not None:
            return df.withColumn("lemmas", F.transform("tokens", self._look_up))
        lemma_maps = (
            df.select(id_col, F.explode(F.array_distinct("tokens")).alias("form"))
            .join(self.forms, "form")
            .groupBy(id_col)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("form", "lemma"))).alias(
                    "_own"
                )
            )
        )
        lemmas = F.transform(
            "tokens", lambda word: F.coalesce(F.col("_own")[word], word)
        )
        return (
            df.join(lemma_maps, id_col, "left")
            .withColumn("lemmas", lemmas)
            .drop("_own")
        )

    @cached_property
    def _inlined(self) -> dict[str, str] | None:
        entries = self.forms.limit(self.inline_forms + 1).collect()
        return dict(entries) if len(entries) <= self.inline_forms else None

    def _look_up(self, word: Column) -> Column:
        # Map lookups are linear scans, so check a hash set first to skip words with no entry.
        lemma_map = F.from_json(F.lit(json.dumps(self._inlined)), "map<string, string>")
        return F.when(word.isin(list(self._inlined)), lemma_map[word]).otherwise(word)
