import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from shoplake.llm import quality, queries
from shoplake.llm.corpus import sample_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def spoiled(seed):
    """Generate low-quality test text using one of three corruption methods."""
    words = generate_text(seed).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 15)),
    )
    return variants[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + n, generate_text(n) if n % 2 else spoiled(n)) for n in range(120)]
    labels = [(100 + n, n % 2) for n in range(120)]
    edge_case_labels = [
        (1, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (6, 1),
        (6, 1),
        (None, 0),
        (999, 1),
    ]
    return quality.train(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts(model):
    assert (
        model.probabilities(pa.array([generate_text(n) for n in range(500, 530)])).min()
        > 0.5
    )
    assert (
        model.probabilities(pa.array([spoiled(n) for n in range(500, 530)])).max() < 0.5
    )


def test_weights_start_and_end_of_long_text_equally(model):
    good = generate_text(1, 20_000)
    bad = " ".join(map(spoiled, range(1_500)))
    good_only, bad_first, bad_last = model.probabilities(
        pa.array([good, f"{bad} {good}", f"{good} {bad}"])
    )
    assert good_only > 0.5 > bad_last == pytest.approx(bad_first, abs=1e-3)


def test_score_is_independent_of_other_rows(model, odd_docs):
    scored_rows = (
        quality.with_quality_score(odd_docs, model)
        .select("doc_id", "text", "score")
        .collect()
    )
    assert bag([row[:2] for row in scored_rows]) == bag(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert (
            0
            <= row.score
            == pytest.approx(model.probabilities(pa.array([row.text or ""]))[0])
        )


def test_saved_model_reproduces_scores_and_rejects_overwrite(model, folder):
    texts = pa.array([generate_text(600), spoiled(601), ""])
    quality.save(model, folder / "model")
    with pytest.raises(AnalysisException, match="already exists"):
        quality.save(
            quality.QualityModel(model.embeddings, -model.output), folder / "model"
        )
    assert (
        quality.load(folder / "model").probabilities(texts)
        == model.probabilities(texts)
    ).all()


def test_empty_training_set_gives_neutral_scores(spark, no_docs, odd_docs):
    untrained_model = quality.train(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert set(bag(quality.with_quality_score(odd_docs, untrained_model), "score")) == {
        (0.5,)
    }
    assert quality.with_quality_score(no_docs, untrained_model).isEmpty()


def test_sampling_respects_row_and_size_limits_per_group(spark):
    rows = [(n, generate_text(n, 3 if n % 2 else 200), str(n % 2)) for n in range(600)]
    examples = documents(spark, rows + [(0, "hot", "1")] * 900).select("lang", "text")
    sampled_rows = sample_texts(examples, 20, 10_000, per="lang").collect()
    assert len({row.text for row in sampled_rows if row.lang == "1"}) == 20
    assert (
        8_000 < sum(len(row.text) for row in sampled_rows if row.lang == "0") <= 10_000
    )


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir, sample):
    labels = dict(sample("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(sample("documents", "doc_id"))
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
