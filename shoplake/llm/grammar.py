"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import HASH_FACTOR, parent_indices, concat_ranges

MIN_COUNT = 4

# Each pass replaces the pairs whose count is at least this fraction of the highest pair count.
_PASS_SHARE = 1 / 256


@dataclass(frozen=True)
class Grammar:
    """A sequence of token ids encoded as ``symbols`` and the ``rules`` that expand them.

    A symbol ``s < len(alphabet)`` is a terminal for the id ``alphabet[s]``. Higher symbols are
    nonterminals: each expands to the two earlier symbols in its row of ``rules``, and ``lengths``
    holds its fully expanded length.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap that range."""
        n_terminals = len(self.alphabet)
        symbol_lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        ends = np.cumsum(symbol_lengths.take(self.symbols))
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        symbols = self.symbols[first : last + 1].astype(np.int64)
        offsets = ends[first : last + 1] - symbol_lengths.take(symbols)
        base_offset = offsets[0]

        left_child, right_child = np.pad(
            self.rules.T.astype(np.int64), ((0, 0), (n_terminals, 0))
        )
        expanded = np.empty(ends[last] - base_offset, np.int64)
        offsets -= base_offset
        while len(symbols):
            # A nonterminal is written at its start offset, then overwritten by its left child.
            expanded[offsets] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols.take(nonterminal_idx)
            offsets = offsets.take(nonterminal_idx)
            left = left_child.take(symbols)
            symbols = np.concatenate([left, right_child.take(symbols)])
            offsets = np.concatenate([offsets, offsets + symbol_lengths.take(left)])
        return self.alphabet.take(expanded[start - base_offset : stop - base_offset])


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> Grammar:
    """Replace frequent adjacent pairs with nonterminals until none occurs ``min_count`` times.

    A rule costs as much storage as three symbols, so it saves space at four or more uses. Each
    pass replaces a batch of the most frequent pairs; overlaps resolve to the more frequent pair.
    """
    if min_count < 2:
        raise ValueError("a pair must occur at least twice to be replaced")
    encoded = pa.array(ids).dictionary_encode()
    alphabet = encoded.dictionary.to_numpy()
    symbols = np.array(encoded.indices, np.uint32)
    rules = [np.empty((0, 2), np.uint32)]
    symbol_lengths = np.ones(len(alphabet), np.uint32)

    # Defer compaction until the end: a nonterminal overwrites its left symbol in place.
    merged_into = np.arange(len(symbols))
    is_active = np.ones(len(symbols), bool)
    left_pos = np.arange(len(symbols) - 1)
    right_pos = np.arange(1, len(symbols))
    while len(left_pos):
        # Later merges cannot make an infrequent pair frequent, so it is never counted again.
        frequent, pair_ids, pairs = _find_frequent_pairs(
            symbols.take(left_pos), symbols.take(right_pos), min_count
        )
        if not len(frequent):
            break
        left_pos = left_pos.take(frequent)
        right_pos = right_pos.take(frequent)
        selected, needs_rule = _choose(left_pos, right_pos, pair_ids, pairs, min_count)
        if not len(selected):
            break
        rules.append(pairs[needs_rule].view(np.uint32).reshape(-1, 2))
        replaced = left_pos.take(selected)
        removed = right_pos.take(selected)
        symbols[replaced] = (len(symbol_lengths) - 1 + np.cumsum(needs_rule)).take(
            pair_ids.take(selected)
        )
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1, dtype=np.uint32)
        )

        merged_into[removed], is_active[removed] = replaced, False
        unmerged = np.flatnonzero(is_active.take(right_pos))
        left_pos = merged_into.take(left_pos.take(unmerged))
        right_pos = right_pos.take(unmerged)
    symbols = symbols.take(np.flatnonzero(is_active))
    return Grammar(
        alphabet, np.concatenate(rules), symbol_lengths[len(alphabet) :], symbols
    )


def _find_frequent_pairs(
    left: np.ndarray, right: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrence indices of frequent pairs, their pair ids and the distinct pairs by id.

    Most pairs in a text occur once, so a hash table of them would not fit in the CPU cache.
    Counting by sorting is faster.
    """
    keys = left.astype(np.uint64)
    keys <<= np.uint64(int(right.max()).bit_length())
    keys |= right
    keys, order = _sort_by_key(keys, np.arange(len(keys)))
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    counts = np.diff(bounds)
    frequent = np.flatnonzero(counts >= min_count)
    starts = bounds.take(frequent)
    counts = counts.take(frequent)

    first_idx = order.take(starts)
    pairs = (
        np.stack([left.take(first_idx), right.take(first_idx)], axis=1)
        .ravel()
        .view(np.uint64)
    )
    return (
        *_sort_by_key(
            order.take(concat_ranges(starts, counts)), parent_indices(counts)
        ),
        pairs,
    )


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys and values by key, bit-packing them together when they fit."""
    shift = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        order = keys.argsort()
        return keys.take(order), values.take(order)
    packed = keys.view(np.int64) << shift
    packed |= values
    packed.sort()
    return packed >> shift, packed & ((1 << shift) - 1)


def _choose(
    places: np.ndarray,
    seconds: np.ndarray,
    pair_at: np.ndarray,
    pairs: np.ndarray,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences to replace in one pass and a mask of the pairs that need a rule.

    For each occurrence, ``places`` and ``seconds`` hold the positions of its left and right
    symbols, and ``pair_at`` holds its index into ``pairs``.
    """
    counts = np.bincount(pair_at)

    # In a run of identical symbols, every second occurrence of the pair overlaps the previous one.
    in_run = np.flatnonzero(pair_at[1:] == pair_at[:-1]) + 1
    in_run = in_run[places[in_run] == seconds[in_run - 1]]
    run_start = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-1) > 1, in_run, 0)
    )
    overlapping = in_run[(in_run - run_start) % 2 == 0]
    np.subtract.at(counts, pair_at[overlapping], 1)

    is_candidate = (counts >= max(min_count, counts.max() * _PASS_SHARE)).take(pair_at)
    is_candidate[overlapping] = False
    candidates = np.flatnonzero(is_candidate)
    pair_priority = counts << 32 | (pairs * HASH_FACTOR >> np.uint64(32)).astype(
        np.int64
    )
    selected = [candidates[:0]]
    while len(candidates):
        priority = pair_priority.take(pair_at.take(candidates))
        overlaps_next = seconds.take(candidates[:-1]) == places.take(candidates[1:])
        next_is_higher = priority[:-1] < priority[1:]
        is_selected = np.ones(len(candidates), bool)
        is_selected[:-1] &= ~(overlaps_next & next_is_higher)
        is_selected[1:] &= ~overlaps_next | next_is_higher
        is_pending = ~is_selected
        is_pending[:-1] &= ~(overlaps_next & is_selected[1:])
        is_pending[1:] &= ~(overlaps_next & is_selected[:-1])
        selected.append(candidates.take(np.flatnonzero(is_selected)))
        candidates = candidates.take(np.flatnonzero(is_pending))

    selected = np.concatenate(selected)
    selected_pair_ids = pair_at.take(selected)
    needs_rule = np.bincount(selected_pair_ids, minlength=len(pairs)) >= min_count
    return selected[needs_rule.take(selected_pair_ids)], needs_rule
