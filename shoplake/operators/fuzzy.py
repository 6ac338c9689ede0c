"""Fuzzy word matching that uses an equi-join instead of a cross join."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.text import (
    MAX_EDIT_DISTANCE,
    allowed_edit_distance,
    osa_distance,
)
from shoplake.sources.scratch import materialize_lookup

_SIGNATURE_WIDTH = 6


def _deletion_signatures(word_col: str, max_deletions: int) -> Column:
    """Return all variants of the word's prefix with up to ``max_deletions`` characters deleted.

    Words within that edit distance always share a signature, wherever the edits occur: each edit,
    including a transposition, is undone by deleting at most one character from each word.
    """
    positions = range(1, _SIGNATURE_WIDTH + 1)
    variants = []
    for num_deletions in range(max_deletions + 1):
        for deleted in combinations(positions, num_deletions):
            bounds = zip((0, *deleted), (*deleted, _SIGNATURE_WIDTH + 1), strict=True)
            substrings = [
                f"substr({word_col}, {a + 1}, {b - a - 1})"
                for a, b in bounds
                if b - a > 1
            ]
            variants.append(f"concat({', '.join(substrings)})")
    return F.expr(f"array_distinct(array({', '.join(variants)}))")


def _is_match_candidate(term: Column, tokens: DataFrame) -> Column:
    """Build a cheap prefilter that keeps every term that could match one of the ``tokens``.

    An edit changes the length by at most one and adds at most one character that is in no token.
    Word searches therefore skip the IDs, addresses and timestamps that inflate the vocabulary.
    """
    token = F.col("token")
    length = F.length(token)
    max_distance = allowed_edit_distance(token)
    lengths, alphabet = (
        tokens.withColumn(
            "length",
            F.explode(F.sequence(length - max_distance, length + max_distance)),
        )
        .withColumn("character", F.explode(F.split(token, "")))
        .agg(F.collect_set("length"), F.collect_set("character"))
        .first()
    )
    unknown_chars = F.translate(term, "".join(alphabet), "")
    return F.length(term).isin(lengths) & (F.length(unknown_chars) <= MAX_EDIT_DISTANCE)


def fuzzy_join(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each distinct ``token`` to every row of ``terms`` within its allowed edit distance.

    Returns the distinct matching rows of ``terms`` with ``token`` and ``distance`` added. Terms are
    prefiltered by length and characters before signatures are built. Signatures only generate
    candidate pairs; the distance is computed on the full words, and there are no false negatives.
    """
    token, term = F.col("token"), F.col("term")
    max_distance = allowed_edit_distance(token)
    signatures_by_distance = F.array(
        *[
            _deletion_signatures("token", edits)
            for edits in range(MAX_EDIT_DISTANCE + 1)
        ]
    )
    token_signatures = materialize_lookup(
        tokens.select("token")
        .distinct()
        .withColumn(
            "_signature", F.explode(F.get(signatures_by_distance, max_distance))
        )
    )
    return (
        terms.filter(_is_match_candidate(term, token_signatures))
        .withColumn(
            "_signature", F.explode(_deletion_signatures("term", MAX_EDIT_DISTANCE))
        )
        .join(token_signatures, "_signature")
        .filter(F.abs(F.length(token) - F.length(term)) <= max_distance)
        .drop("_signature")
        .distinct()
        .withColumn("distance", once(osa_distance(token, term)))
        .filter(F.col("distance") <= max_distance)
    )
