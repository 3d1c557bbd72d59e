"""Vectorized suffix array construction and longest common prefix (LCP) computation for one task's batch of texts."""

import numpy as np

from geocensus.llm.words import Ragged

_COMPARISON_BATCH_SIZE = 1 << 20


def append_terminators(texts: Ragged, first_terminator: int) -> Ragged:
    """Append a unique terminator symbol to each text so that matches cannot cross text boundaries."""
    terminators = first_terminator + np.arange(len(texts.lengths))
    return Ragged.of_lengths(
        np.insert(texts.values, texts.offsets[1:], terminators), texts.lengths + 1
    )


def prefix_keys(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Pack the first `63 // bits` symbols of each suffix into an integer key, zero-padding past the last symbol."""
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(63 // bits):
        keys <<= bits
        keys[: len(symbols[shift:])] |= symbols[shift:]
    return keys


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be non-negative, and the last one unique.

    Uses prefix doubling: each round doubles the compared length and sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    n = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits
    keys = prefix_keys(symbols, bits)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    ranks = np.empty(n, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[suffix_array[tied]] * n + ranks[suffix_array[tied] + prefix_length]
        prefix_length *= 2
    return suffix_array


def bounded_common_prefix_lengths(
    a: np.ndarray,
    starts_a: np.ndarray,
    b: np.ndarray,
    starts_b: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at `max_lengths`. Both arrays must end in terminators."""
    lengths = np.zeros(len(starts_a), np.int64)
    active = np.flatnonzero(max_lengths)
    window_size = 1
    while len(active):
        offsets = lengths[active, None] + np.arange(window_size)
        indices_a = starts_a[active, None] + offsets
        indices_b = starts_b[active, None] + offsets
        mismatches = a.take(indices_a, mode="clip") != b.take(indices_b, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        window_size = min(
            2 * window_size, _COMPARISON_BATCH_SIZE // (len(active) + 1) + 1
        )
    return np.minimum(lengths, max_lengths)


def common_prefix_lengths(
    a: np.ndarray, starts_a: np.ndarray, b: np.ndarray, starts_b: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes.

    Pairs with the same relative offset share work: each is compared only up to the start of the next, and reuses
    that pair's end position if it matches that far. A long duplicate span is thus scanned once, not once per suffix.
    """
    lengths = np.zeros(len(starts_a), np.int64)
    matching = np.flatnonzero(a[starts_a] == b[starts_b])
    keys = (starts_b[matching] - starts_a[matching]) * len(a) + starts_a[matching]
    matching = matching[np.argsort(keys)]
    keys = np.sort(keys)
    gap_to_next = np.diff(keys, append=keys[-1:] + len(a))
    bounded_lengths = bounded_common_prefix_lengths(
        a, starts_a[matching], b, starts_b[matching], gap_to_next
    )
    run_ends = np.flatnonzero(bounded_lengths < gap_to_next)
    lengths[matching] = (
        np.repeat(
            (starts_a[matching] + bounded_lengths)[run_ends],
            np.diff(run_ends, prepend=-1),
        )
        - starts_a[matching]
    )
    return lengths
