"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in a single script, and only languages that use that script are
candidates for it. Each word is scored per candidate using character n-gram frequencies. Viterbi
decoding then finds the highest-scoring label sequence, with a penalty for each language switch.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    SLICE_BYTES,
    to_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from shoplake.llm.corpus import sample_texts, share, unique_column_name, text_or_empty
from shoplake.llm.model_files import load_arrays, save_arrays
from shoplake.llm.subwords import Words, hash_to_bucket, split_words
from shoplake.sources.files import Folder

UNDETERMINED = "und"
SWITCH_PENALTY = 16.0
MIN_SCORE = 0.4
MAX_LANGUAGES = 256
TEXTS_PER_LANGUAGE = 2_000
BYTES_PER_LANGUAGE = 4 * 1024 * 1024

# Unicode blocks of widely used scripts. Kana is grouped with Han because a word may mix the two.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = 255
_BUCKET_BITS = 16
_NGRAM_SIZES = range(1, 5)
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Caps how much a single word, such as a name or a hash, can lower a language's score.
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


class Alphabet:
    """Lookup tables from code point to lowercase code point and script id (0 for non-letters)."""

    def __init__(self):
        characters = "".join(map(chr, range(sys.maxunicode + 1)))
        block_scripts = np.full(len(characters), _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in ranges:
                block_scripts[first : last + 1] = script_id
        self.scripts = np.zeros(len(characters), np.uint8)
        for run in regex.finditer(r"(\p{L}+)|\p{M}+", characters):
            self.scripts[slice(*run.span())] = (
                block_scripts[slice(*run.span())] if run[1] else _COMBINING_MARK
            )
        self.lower = np.arange(len(characters), dtype=np.uint32)
        for upper in regex.findall(r"\p{Lu}", characters):
            self.lower[ord(upper)] = ord(upper.lower()[0])

    def words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the lowercased words of the texts and the start offset of each text."""
        code_points, offsets = to_code_points(texts)
        scripts = self.scripts[code_points]
        # A combining mark inherits the script of the preceding base character.
        marks = np.flatnonzero(scripts == _COMBINING_MARK)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(marks, prepend=-2) > 1, marks, 0)
        )
        scripts[marks] = scripts[run_starts - 1]
        return split_words(self.lower[code_points], offsets, scripts), offsets

    def scripts_of_forms(self, words: Words) -> np.ndarray:
        return self.scripts[words.spelling[words.spelling_offsets[:-1]]]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log frequencies and script usage per language, most common language first."""

    alphabet: Alphabet
    languages: list[str]
    log_frequencies: np.ndarray
    uses_script: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words, text_starts = self.alphabet.words(texts)
        form_scores, has_known_script = self._score_forms(words)
        scores = form_scores.take(words.forms, axis=1)
        labels = viterbi(scores, words.offsets, penalty)

        text_idx = parent_indices(np.diff(words.offsets))
        shape = (len(texts), len(self.languages))
        word_lengths = words.ends - words.starts
        scored_lengths = word_lengths * has_known_script.take(words.forms)
        letter_counts = np.bincount(
            text_idx * shape[1] + labels, scored_lengths, shape[0] * shape[1]
        ).reshape(shape)
        predictions = letter_counts.argmax(axis=1)
        total_letters = np.bincount(text_idx, word_lengths, len(texts))
        matches_prediction = labels == predictions.take(text_idx)
        logits = np.stack(
            [
                np.bincount(text_idx, row * matches_prediction, len(texts))
                for row in scores
            ]
        )
        odds = np.exp(logits - logits.max(axis=0))
        confidence = odds[predictions, np.arange(len(texts))] / odds.sum(axis=0)

        first_words = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_idx, prepend=-1)
        )
        last_words = np.append(first_words, len(labels))[1:] - 1
        base_offsets = text_starts[text_idx[first_words]]
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        starts = words.starts[first_words] - base_offsets
        ends = words.ends[last_words] - base_offsets
        spans = pa.StructArray.from_arrays(
            [starts, ends, lang_codes.take(labels[first_words])],
            ["start", "end", "lang"],
        )
        columns = {
            "lang_pred": lang_codes.take(
                np.where(total_letters > 0, predictions, len(self.languages))
            ),
            "score": confidence
            * letter_counts.max(axis=1)
            / np.maximum(total_letters, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_words, words.offsets), spans
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _score_forms(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word form's score per language, and whether any language uses its script."""
        is_candidate = self.uses_script[:, self.alphabet.scripts_of_forms(words)]
        has_known_script = is_candidate.any(axis=0)
        scores = np.zeros(is_candidate.shape)
        for forms, hashes in words.ngram_hashes(_NGRAM_SIZES):
            buckets = hash_to_bucket(hashes, _BUCKET_BITS)
            for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
                log_freqs = self.log_frequencies[lang_idx].take(buckets)
                scores[lang_idx] += np.bincount(forms, log_freqs, words.form_count)
        # Average over n-gram sizes, since every size covers the same letters.
        max_scores = scores.max(
            axis=0, where=is_candidate | ~has_known_script, initial=-np.inf
        )
        scores = np.maximum((scores - max_scores) / len(_NGRAM_SIZES), -_MAX_EVIDENCE)
        return (
            np.where(is_candidate, scores, _EXCLUDED_SCORE) * has_known_script
        ).astype(np.float32), has_known_script


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each word from ``scores`` of shape ``(n_labels, n_words)``.

    All texts are decoded as a batch, one word per step. They are sorted longest first so that the
    active texts form a contiguous slice. Ties favour the lower label and not switching.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    columns = offsets[np.argsort(-lengths)].take(
        concat_ranges(0, batch_sizes)
    ) + parent_indices(batch_sizes)
    bounds = lengths_to_offsets(batch_sizes).tolist()

    def iter_steps(positions: range) -> Iterator[tuple[slice, slice]]:
        """Yield the column slices of the previous and current words at each word position."""
        for pos in positions:
            prev_start, start, end = bounds[pos - 1 : pos + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    path_scores = scores.take(columns, axis=1)
    step_positions = range(1, len(batch_sizes))
    for prev, curr in iter_steps(step_positions):
        prev_scores = path_scores[:, prev]
        path_scores[:, curr] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = path_scores.argmax(axis=0)
    column_idx = np.arange(len(columns))
    keep_label = path_scores - path_scores.max(axis=0) >= -penalty
    for prev, curr in iter_steps(step_positions[::-1]):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], column_idx[prev]]
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[columns] = labels
    return ordered_labels


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def train(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    bytes_per_language: int = BYTES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on a uniform sample of whole texts per non-null ``lang``, capped by count and bytes.

    Languages whose sample has no letters are skipped. If all are skipped, the model labels every
    text undetermined. To bound the model size, more than ``MAX_LANGUAGES`` distinct values raise
    ``ValueError``.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    lang_counts = (
        docs.groupBy(F.col("lang").cast("string"))
        .count()
        .dropna()
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    alphabet = Alphabet()
    alphabet_bc = share(docs.sparkSession, alphabet)

    def build_profile(sample: pa.Table) -> pa.Table:
        words, _ = alphabet_bc.value.words(sample["text"].combine_chunks())
        form_counts = np.bincount(words.forms)
        counts = sum(
            np.bincount(
                hash_to_bucket(hashes, _BUCKET_BITS),
                form_counts.take(forms),
                1 << _BUCKET_BITS,
            )
            for forms, hashes in words.ngram_hashes(_NGRAM_SIZES)
        )
        script_counts = np.bincount(
            alphabet_bc.value.scripts_of_forms(words), form_counts, _OTHER_SCRIPT + 1
        )
        log_freqs = np.log(
            counts / max(counts.sum(), 1) + _SMOOTHING / len(counts)
        ).astype(np.float32)
        uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum()
        return pa.table(
            {"lang": sample["lang"][:1], "logs": [log_freqs], "scripts": [uses_script]}
        )

    examples_df = labelled_df.select(F.col("lang").cast("string"), "text")
    sample_df = sample_texts(
        examples_df, texts_per_language, bytes_per_language, per="lang"
    )
    schema = "lang string, logs array<float>, scripts array<boolean>"
    profiles = sample_df.groupBy("lang").applyInArrow(build_profile, schema).toArrow()
    if not len(profiles):
        return LanguageModel(
            alphabet,
            [UNDETERMINED],
            np.empty((1, 0)),
            np.zeros((1, _OTHER_SCRIPT + 1), bool),
        )
    langs_by_count = pa.array(
        lang for lang, _ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    )
    order = pc.index_in(langs_by_count, profiles["lang"].combine_chunks()).drop_null()
    languages, log_freqs, uses_script = (
        column.to_numpy() for column in profiles.take(order).columns
    )
    return LanguageModel(
        alphabet, languages.tolist(), np.stack(log_freqs), np.stack(uses_script)
    )


def save(model: LanguageModel, folder: Folder) -> None:
    """Save the model to a new folder for later use on unlabelled corpora."""
    save_arrays(
        folder,
        languages=np.array(model.languages),
        log_frequencies=model.log_frequencies,
        uses_script=model.uses_script,
    )


def load(folder: Folder) -> LanguageModel:
    arrays = load_arrays(folder)
    return LanguageModel(
        Alphabet(), **arrays | {"languages": arrays["languages"].tolist()}
    )


def _predict_language(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    model_bc = share(docs.sparkSession, model)
    # Memory use scales with the number of words times the number of languages.
    slice_bytes = min(SLICE_BYTES, 12 * SLICE_BYTES // len(model.languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        batches = iter_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [model_bc.value.identify(texts[batch], penalty) for batch in batches]
        )

    return identify_language(text_or_empty())


def with_language(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (start, end, lang), based only on the full text.

    ``lang_pred`` is the language covering the most letters; ties go to the one more common in
    training. ``score`` is its fraction of the letters times the model's confidence on those words.
    Text that is null or has no letters gets ``und``, score 0 and no spans. Letters in a script that
    no language uses are merged into an adjacent span but count towards no language, so a text with
    only such letters gets the most common language and score 0.
    """
    prediction = _predict_language(docs, model, penalty)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return the rows, unchanged, that match a known language with at least ``min_score``.

    A model with no trained languages cannot score text, so only texts without letters are dropped.
    """
    if not model.uses_script.any():
        return docs.filter(_has_letter())
    col_name = unique_column_name(docs, "language")
    is_accepted = (F.col(col_name).lang_pred != UNDETERMINED) & (
        F.col(col_name).score >= min_score
    )
    return (
        docs.withColumn(col_name, _predict_language(docs, model, penalty))
        .filter(is_accepted)
        .drop(col_name)
    )
