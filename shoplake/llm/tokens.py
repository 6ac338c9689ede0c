"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A tokenizer spends nearly all its time on repeated words. Texts are therefore split into fragments
at boundaries where the tokenizer would also split them, and each distinct fragment is encoded once
per worker. The ids are identical to those from encoding each text whole.
"""

import os
from itertools import pairwise, product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
)

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 * 1024 * 1024

_CALL_BYTES = 8 * 1024

# One character from each class that a pre-tokenizer may distinguish.
_PROBE_CHARACTERS = "s7.' \n\u00e9\u0301\u00a0"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding the tokenizer's special tokens, and appends ``end_id`` to each.

    The file is read at construction, so executors do not need it. A tokenizer that does not split
    on spaces and punctuation is given whole texts. As in the library's default, a special token
    that appears literally in a text gets that token's id. With ``specials_as_text`` it is encoded
    as ordinary text, so that a document cannot inject an end token.
    """

    def __init__(self, path: str, end_id: int, specials_as_text: bool = False):
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Without special tokens the post-processor changes no ids, but may trim token offsets.
        self._tokenizer.post_processor = None
        self.cuts_texts = _supports_fragment_splitting(self._tokenizer)
        self._known = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. A null or empty text has only ``end_id``."""
        data, offsets = flatten_bytes(texts)
        bounds = (
            _find_fragment_bounds(data, offsets)
            if self.cuts_texts
            else np.unique(offsets)
        )
        fragments = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        text_offsets = id_offsets[np.searchsorted(bounds, offsets)] // ID_TYPE.itemsize
        terminated_ids = np.insert(ids.view(ID_TYPE), text_offsets[1:], self.end_id)
        return terminated_ids, text_offsets + np.arange(len(offsets))

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments as bytes, encoding and caching any misses."""
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(fragment_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        uncached = fragments.take(misses)
        encoded = [
            self._tokenize(uncached[chunk])
            for chunk in iter_slices(uncached, _CALL_BYTES)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        # Common fragments tend to appear first, so nothing is evicted once the cache is full.
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._known, self._ids = pa.concat_arrays([self._known, uncached]), ids
        return ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment as bytes.

        The tokenizer's per-input overhead is nearly the cost of encoding a word, so fragments are
        concatenated into phrases, and each token is mapped back to its fragment by offset.
        """
        texts = [
            text.decode(errors="replace")
            for text in fragments.to_numpy(zero_copy_only=False)
        ]
        joined = "".join(texts)
        starts = lengths_to_offsets(list(map(len, texts)))
        phrase_starts = (
            _find_phrase_starts(fragments)
            if self.cuts_texts
            else np.arange(len(texts) + 1)
        )
        phrases = [
            joined[start:stop]
            for start, stop in pairwise(starts[phrase_starts].tolist())
        ]
        # This setting is lost when the tokenizer is serialized to an executor.
        self._tokenizer.encode_special_tokens = self._specials_as_text
        encoding = self._tokenizer.encode(
            phrases, is_pretokenized=True, add_special_tokens=False
        )

        phrase_ids = np.fromiter(encoding.word_ids, np.int64)
        token_starts = starts[phrase_starts[phrase_ids]] + np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64
        )
        fragment_indices = (
            np.minimum(
                starts.searchsorted(token_starts, "right"),
                phrase_starts[phrase_ids + 1],
            )
            - 1
        )
        lengths = np.bincount(fragment_indices, minlength=len(texts))
        return to_binary_array(
            np.fromiter(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
        )


def _find_phrase_starts(fragments: pa.Array) -> np.ndarray:
    """Return indices of fragments that cannot be joined to the previous one, then the total count.

    A word with a leading space can follow any fragment, since texts are always split before one.
    """
    data, offsets = flatten_bytes(fragments)
    first = data[offsets[1:-1]]
    second = data.take(offsets[1:-1] + 1, mode="clip")
    joinable = np.zeros(len(offsets), bool)
    joinable[1:-1] = (
        (first == ord(" "))
        & (np.diff(offsets[1:]) > 1)
        & _is_regular_char_start(second)
    )
    return np.flatnonzero(~joinable)


def _is_regular_char_start(data: np.ndarray) -> np.ndarray:
    """Flag bytes guaranteed to start a character that is neither whitespace nor an added token."""
    # Added tokens start with "<", and non-ASCII whitespace with byte C2, E1, E2 or E3.
    is_plain_ascii = (data > 0x20) & (data < 0x7F) & (data != ord("<"))
    return is_plain_ascii | ((data > 0xC2) & ((data < 0xE1) | (data > 0xE3)))


def _find_fragment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split UTF-8 before a word's leading space, after its last letter and around lone line feeds.

    A byte whose character class is ambiguous never causes a split.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    continues_text = _is_regular_char_start(data)
    continues_text[offsets[offsets < len(data)]] = False
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_lone_line_feed = is_visible[:-2] & (data[1:-1] == ord("\n")) & continues_text[2:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & continues_text[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[1:-2] |= is_lone_line_feed
    is_boundary[2:-1] |= is_lone_line_feed
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_fragment_splitting(tokenizer: Tokenizer) -> bool:
    """Check that splitting preserves added tokens and the pre-tokenization of short probe texts."""

    def split_fragments(texts: list[str]) -> list[list[str]]:
        data, offsets = flatten_bytes(pa.array(texts, pa.string()))
        bounds = _find_fragment_bounds(data, offsets)
        flat = to_binary_array(data, bounds).cast(pa.large_string())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(bounds, offsets), flat
        ).to_pylist()

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    padded_tokens = [f"  {token.content}" for token in added_tokens]
    probes = [
        "".join(characters) for characters in product(_PROBE_CHARACTERS, repeat=3)
    ]
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(len(parts) == 1 for parts in split_fragments(padded_tokens))
        and all(
            pre_tokenize(probe)
            == [word for part in parts for word in pre_tokenize(part)]
            for probe, parts in zip(probes, split_fragments(probes), strict=True)
        )
    )
