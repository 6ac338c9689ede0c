"""Vectorized word splitting and character n-gram hashing for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shoplake.llm.arrays import (
    HASH_FACTOR,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: their ``starts``, ``ends`` and distinct-form indices (``forms``).

    ``offsets`` delimits the words of each text. ``spelling`` and ``spelling_offsets`` hold the
    code points of the distinct forms, so each is processed once however often it occurs.
    """

    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    offsets: np.ndarray
    spelling: np.ndarray
    spelling_offsets: np.ndarray

    @property
    def form_count(self) -> int:
        return len(self.spelling_offsets) - 1

    def form_hashes(self) -> np.ndarray:
        positions = concat_ranges(0, np.diff(self.spelling_offsets)).astype(np.uint64)
        prefix_sums = np.cumsum(mix_hash(positions << np.uint64(32) | self.spelling))
        return mix_hash(
            np.diff(np.append(np.uint64(0), prefix_sums)[self.spelling_offsets])
        )

    def ngram_hashes(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each n-gram's form index and hash, by size. Forms are space-padded at both ends."""
        lengths = np.diff(self.spelling_offsets)
        form_indices = parent_indices(lengths + 2)
        padded = np.full(len(form_indices), ord(" "), np.uint64)
        padded[np.arange(len(self.spelling)) + 2 * parent_indices(lengths) + 1] = (
            self.spelling
        )
        hashes = np.ones(len(form_indices) + 1, np.uint64)
        for size in range(1, sizes.stop):
            hashes = mix_hash(hashes[:-1] + padded[size - 1 :])
            if size in sizes:
                valid_starts = np.flatnonzero(
                    form_indices[: len(hashes)] == form_indices[size - 1 :]
                )
                yield form_indices.take(valid_starts), hashes.take(valid_starts)


def split_words(
    code_points: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> Words:
    """Split texts into runs of the same nonzero character class. Every text must end in class 0."""
    bounds = np.flatnonzero(np.diff(char_classes, prepend=char_classes.dtype.type(0)))
    word_runs = np.flatnonzero(char_classes.take(bounds))
    starts = bounds.take(word_runs)
    ends = bounds.take(word_runs + 1)
    encoded = to_binary_array(
        code_points[char_classes != 0], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    form_bytes, form_offsets = flatten_bytes(encoded.dictionary)
    return Words(
        starts,
        ends,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        form_bytes.view(code_points.dtype),
        form_offsets // code_points.itemsize,
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that the high bits of the result can serve as a bucket index."""
    values = values * HASH_FACTOR
    values ^= values >> np.uint64(32)
    values *= HASH_FACTOR
    return values


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
