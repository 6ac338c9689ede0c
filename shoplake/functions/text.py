"""Column expressions for tokenization and edit distance."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.evaluation import let

# Possessive quantifiers stop a very long "1.2.3..." from overflowing the regex engine's stack.
_TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:\.\p{N}++)*+"

MAX_EDIT_DISTANCE = 2


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase tokens, in order. Return an empty array for null.

    ``view_product`` and ``10.0.0.1`` are single tokens, while ``2024-05`` is split into two.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def allowed_edit_distance(token: Column) -> Column:
    """Return a query token's maximum edit distance: 0 up to 2 characters, 1 up to 5, else 2."""
    length = F.length(token)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(MAX_EDIT_DISTANCE)


def osa_distance(left: Column, right: Column) -> Column:
    """Return the optimal string alignment distance if it is at most 2, else some larger value.

    This is the Levenshtein distance, except that transposing adjacent characters costs one edit.
    With at most two edits, a transposition must be at the first or last mismatch, so only those two
    positions need to be checked.
    """

    def distance_with_leading_swap(a: Column, b: Column) -> Column:
        return F.least(
            F.levenshtein(a, b), _transposition_distance(a, b, F.levenshtein)
        )

    return F.least(
        F.levenshtein(left, right),
        _transposition_distance(left, right, distance_with_leading_swap),
        _transposition_distance(F.reverse(left), F.reverse(right), F.levenshtein),
    )


def _transposition_distance(
    a: Column, b: Column, distance_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return 1 plus the suffix distance if a transposition fixes the first mismatch, else null."""
    char_matches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)
    )

    def distance_with_swap_at(pos: Column) -> Column:
        pair = F.substring(a, pos, 2)
        is_transposed = (
            (pos > 0)
            & (F.length(pair) == 2)
            & (pair == F.reverse(F.substring(b, pos, 2)))
        )
        return F.when(
            is_transposed, 1 + distance_fn(F.substr(a, pos + 2), F.substr(b, pos + 2))
        )

    return let(F.array_position(char_matches, False).cast("int"), distance_with_swap_at)
