from itertools import product

from shoplake.functions.text import tokenize, osa_distance
from tests.brute_force import alignment_distance
from tests.support import evaluate


def test_tokenize(spark):
    cases = {
        '{"Event": "view_product"}': ["event", "view_product"],
        "10.0.0.1 on 2024-05, v1.x.": ["10.0.0.1", "on", "2024", "05", "v1", "x"],
        "CRÈME 립스틱 💄": ["crème", "립스틱"],
        " ,; ": [],
        None: [],
    }
    assert evaluate(spark, tokenize, cases) == list(cases.values())


def test_tokenize_does_not_split_long_token(spark):
    token = ".".join("1" * 50_000)
    assert evaluate(spark, tokenize, [token]) == [[token]]


def test_osa_distance_is_exact_up_to_two_edits_for_short_words(spark):
    words = [
        "".join(letters) for n in range(1, 5) for letters in product("ab𐐨", repeat=n)
    ]
    words += ["".join(letters) for letters in product("ab", repeat=6)]
    pairs = list(product(words, words))
    distances = evaluate(
        spark, lambda pair: osa_distance(pair[0], pair[1]), pairs, "array<string>"
    )
    assert [min(d, 3) for d in distances] == [
        min(alignment_distance(*pair), 3) for pair in pairs
    ]
