"""A text quality classifier using averaged subword embeddings.

Based on Joulin et al., "Bag of tricks for efficient text classification", 2017. Each word, word
bigram and character n-gram is hashed to a learned embedding. A document is represented by the mean
of its feature embeddings and classified by a softmax layer. Case and punctuation are preserved
because they are strong quality signals.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import to_code_points, parent_indices, iter_slices
from shoplake.llm.corpus import sample_texts, share, text_or_empty
from shoplake.llm.model_files import load_arrays, save_arrays
from shoplake.llm.subwords import hash_to_bucket, mix_hash, split_words
from shoplake.operators.ranking import uniform_sample
from shoplake.sources.files import Folder
from shoplake.sources.scratch import materialize_lookup, materialize, temporary_steps

MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 16 * 1024 * 1024

_BUCKET_BITS = 19
_NGRAM_SIZES = range(1, 5)
_MIN_TRAINING_STEPS = 5_000
# Special features with reserved embedding rows: end of text, line break, and a placeholder for a
# word that repeats the previous word.
_END, _LINE_BREAK, _REPEAT = range(1 << _BUCKET_BITS, (1 << _BUCKET_BITS) + 3)


@dataclass(frozen=True)
class _Features:
    """Sparse features for a batch of texts, stored as three pairs of parallel arrays.

    ``words`` holds (text index, word form) for each word, ``of_forms`` holds (word form, bucket)
    for word-level features, and ``of_texts`` holds (text index, bucket) for all other features.
    """

    words: tuple[np.ndarray, np.ndarray]
    of_forms: tuple[np.ndarray, np.ndarray]
    of_texts: tuple[np.ndarray, np.ndarray]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over each text's features."""
        form_sums = np.bincount(self.of_forms[0], values.take(self.of_forms[1]))
        text_sums = np.bincount(self.of_texts[0], values.take(self.of_texts[1]))
        return text_sums + np.bincount(
            self.words[0], form_sums.take(self.words[1]), len(text_sums)
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of a single text and their relative frequencies."""
        form_counts = np.bincount(self.words[1]).take(self.of_forms[0])
        buckets, inverse = np.unique(
            np.append(self.of_forms[1], self.of_texts[1]), False, True
        )
        counts = np.bincount(
            inverse, np.append(form_counts, np.ones(len(self.of_texts[1])))
        )
        return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _extract_features(texts: pa.Array) -> _Features:
    code_points, offsets = to_code_points(texts)
    words = split_words(code_points, offsets, code_points > ord(" "))
    text_idx = parent_indices(np.diff(words.offsets))
    hashes = words.form_hashes()
    ngram_forms, ngram_hashes = zip(*words.ngram_hashes(_NGRAM_SIZES), strict=True)

    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    left = words.forms.take(bigram_ends - 1)
    right = words.forms.take(bigram_ends)
    bigrams = hash_to_bucket(
        mix_hash(3 * hashes.take(left) + hashes.take(right)), _BUCKET_BITS
    )
    bigrams[left == right] = _REPEAT
    non_repeat_idx = np.delete(np.arange(len(text_idx)), bigram_ends[left == right])

    newline_text_idx = (
        np.searchsorted(offsets, np.flatnonzero(code_points == ord("\n")), side="right")
        - 1
    )
    special_features = np.repeat(
        [_LINE_BREAK, _END], [len(newline_text_idx), len(texts)]
    )
    feature_text_idx = np.concatenate(
        [text_idx.take(bigram_ends), newline_text_idx, np.arange(len(texts))]
    )
    return _Features(
        (text_idx.take(non_repeat_idx), words.forms.take(non_repeat_idx)),
        (
            np.concatenate([np.arange(words.form_count), *ngram_forms]),
            hash_to_bucket(np.concatenate([hashes, *ngram_hashes]), _BUCKET_BITS),
        ),
        (feature_text_idx, np.append(bigrams, special_features)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class QualityModel:
    """A linear classifier with one ``embeddings`` row per bucket and ``output`` row per label."""

    def __init__(self, embeddings: np.ndarray, output: np.ndarray):
        self.embeddings = embeddings
        self.output = output

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Mean pooling and the output layer are linear: projecting first is equivalent and cheaper.
        bucket_logits = self.output @ self.embeddings.T
        ones = np.ones(len(self.embeddings), np.int8)
        batch_probs = []
        for row_slice in iter_slices(texts, 1 << 20):
            features = _extract_features(texts[row_slice])
            logits = np.stack(
                [features.sums(row) for row in bucket_logits]
            ) / features.sums(ones)
            batch_probs.append(_softmax(logits)[1])
        return np.concatenate(batch_probs)


def fit(
    texts: pa.Array,
    targets: np.ndarray,
    dimensions: int = 8,
    epochs: int = 8,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Minimise cross-entropy using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_REPEAT + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    bags = [_extract_features(texts[i : i + 1]).bag() for i in range(len(texts))]
    target_probs = np.stack([1 - targets, targets], axis=1).astype(np.float32)

    epochs = max(epochs, _MIN_TRAINING_STEPS // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        lr = learning_rate * (1 - step / len(order))
        buckets, freqs = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(output @ mean) - target_probs[example_idx]
        # Scale the update so that the change in the mean embedding is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs, lr / (freqs @ freqs) * (error @ output)
        )
        output -= lr / (1 + mean @ mean) * np.outer(error, mean)
    return QualityModel(embeddings, output)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    **options,
) -> QualityModel:
    """Train a model on ``labels`` ``(doc_id, quality)``, passing ``options`` to ``fit``.

    Uses a uniform sample of untruncated texts, capped by ``max_examples`` and ``max_bytes``.
    Labels other than 0 and 1, or with no matching document, are ignored. Multiple labels for one
    id are averaged. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    with temporary_steps():
        targets = materialize(
            valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
        )
        target_sample = materialize_lookup(
            uniform_sample(targets, "doc_id", max_examples)
        )
        labelled = materialize(
            docs.select("doc_id", text_or_empty()).join(target_sample, "doc_id")
        )
        sample = sample_texts(
            labelled.drop("doc_id"), max_examples, max_bytes
        ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("target", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["target"].to_numpy(), **options)


def save(model: QualityModel, folder: Folder) -> None:
    """Save a model to a new folder."""
    save_arrays(folder, embeddings=model.embeddings, output=model.output)


def load(folder: Folder) -> QualityModel:
    return QualityModel(**load_arrays(folder))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    A null or empty text is scored using only the end-of-text feature.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    return docs.withColumn("score", predict_quality(text_or_empty()))
