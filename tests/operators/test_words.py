from random import Random

import pytest

from shoplake.operators.fuzzy import fuzzy_join
from shoplake.operators.lemmas import Lemmatizer
from tests.brute_force import alignment_distance
from tests.support import assert_same_rows, table


def test_fuzzy_join_matches_brute_force(spark):
    rng = Random(5)

    def add_typo(word):
        n = rng.randrange(len(word))
        head = word[:n]
        tail = word[n:]
        letter = rng.choice("abé7𐐨")
        edited_tails = [
            letter + tail,
            tail[1:],
            letter + tail[1:],
            tail[1::-1] + tail[2:],
        ]
        return head + rng.choice(edited_tails) or letter

    tokens = {
        "".join(rng.choices("abcé", k=length)) for length in [*range(1, 13), 40] * 3
    }
    terms = set(tokens)
    for _ in range(3):
        terms |= {add_typo(word) for word in sorted(terms) * 2}

    expected = [
        (token, term, distance)
        for token in tokens
        for term in terms
        if (distance := alignment_distance(token, term))
        <= (len(token) > 2) + (len(token) > 5)
    ]
    join_inputs = table(spark, zip(tokens), token="string"), table(
        spark, zip(terms), term="string"
    )
    matches = fuzzy_join(*join_inputs)
    assert_same_rows(matches.select("token", "term", "distance"), expected)


@pytest.mark.parametrize("inline_forms", [0, 100])
def test_lemmatizes_each_token_once_for_small_and_large_dictionaries(
    spark, inline_forms
):
    forms = table(
        spark,
        [("ratings", "rating"), ("rating", "rate")],
        form="string",
        lemma="string",
    )
    rows = [(1, ["ratings", "of", "rating", "ratings"]), (2, ["none"]), (3, [])]
    texts = table(spark, rows, id="int", tokens="array<string>")
    assert_same_rows(
        Lemmatizer(forms, inline_forms).texts(texts, "id").select("id", "lemmas"),
        [(1, ["rating", "of", "rate", "rating"]), (2, ["none"]), (3, [])],
    )
