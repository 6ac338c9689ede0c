from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import language, queries
from shoplake.llm.arrays import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    edge_cases = [
        (None, generate_text("more"), "en"),
        (1, None, "en"),
        (2, "123", "xx"),
        (3, generate_text(3), None),
    ]
    return language.train(with_conflicting_columns(documents(spark, rows + edge_cases)))


def identify(model, *texts):
    return model.identify(
        pa.array(texts, pa.string()), language.SWITCH_PENALTY
    ).to_pylist()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=5), st.integers(0, 6), st.integers(0, 1_000)
)
def test_viterbi_finds_highest_scoring_path(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-5, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = language.viterbi(scores, lengths_to_offsets(lengths), penalty)

    def score_path(start, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[label, start + i] for i, label in enumerate(path))
            - penalty * switches
        )

    for start, end in pairwise(lengths_to_offsets(lengths)):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == best_score


def test_detects_spans_in_mixed_language_text(model):
    parts = [
        generate_text(90, 30, "en"),
        generate_text(91, 90, "de"),
        generate_text(92, 20, "uk"),
        generate_text(93, 20, "ru"),
    ]
    text = " 😀 ".join(parts)
    (prediction,) = identify(model, text)
    assert [span["lang"] for span in prediction["spans"]] == ["en", "de", "uk", "ru"]
    assert (
        text[prediction["spans"][1]["start"] : prediction["spans"][1]["end"]]
        == parts[1][:-1]
    )
    assert prediction["lang_pred"] == "de" and 0.5 < prediction["score"] < 0.7


def test_single_foreign_word_starts_span_only_if_script_differs(model):
    same_script, other_script = identify(
        model,
        *(
            f"{generate_text(1)} {word} {generate_text(2)}"
            for word in ("schßä", "щоїє")
        ),
    )
    assert [span["lang"] for span in same_script["spans"]] == ["en"]
    assert [span["lang"] for span in other_script["spans"]] == ["en", "uk", "en"]


def test_texts_without_letters_or_in_an_unknown_script_score_zero(model):
    undetermined = {"lang_pred": "und", "score": 0.0, "spans": []}
    assert identify(model, None, "", "\u0301 12 ...") == [undetermined] * 3
    (unknown,) = identify(model, "漢字かな")
    assert (unknown["lang_pred"], unknown["score"]) == ("en", 0.0)
    assert model.languages == ["en", "de", "ru", "uk"]


def test_edge_case_rows_are_labelled_and_filtered_independently(model, odd_docs):
    labelled = (
        language.with_language(odd_docs, model).select("text", "lang_pred").collect()
    )
    assert bag(labelled) == bag(
        [(t, identify(model, t)[0]["lang_pred"]) for _, t in EDGE_CASE_ROWS]
    )
    filtered = language.filter_by_language_score(odd_docs, model)
    assert filtered.columns == odd_docs.columns
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if identify(model, row[1])[0]["score"] >= language.MIN_SCORE
    ]
    assert bag(filtered, "doc_id", "text") == bag(expected) >= bag(EDGE_CASE_ROWS[5:11])


def test_saved_model_predicts_on_unlabelled_corpus(model, folder, odd_docs):
    language.save(model, folder / "model")
    labelled = language.with_language(
        odd_docs.select("text"), language.load(folder / "model")
    )
    expected = [
        (text, identify(model, text)[0]["lang_pred"]) for _, text in EDGE_CASE_ROWS
    ]
    assert bag(labelled, "text", "lang_pred") == bag(expected)


def test_model_without_training_data_predicts_undetermined(no_docs, odd_docs):
    empty_model = language.train(no_docs)
    assert set(
        bag(language.with_language(odd_docs, empty_model), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert language.with_language(no_docs, empty_model).isEmpty()
    assert (
        language.filter_by_language_score(odd_docs, empty_model).count()
        == len(EDGE_CASE_ROWS) - 5
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample):
    true_labels = dict(sample("documents", "doc_id", "lang"))
    rows = queries.language_labels(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
