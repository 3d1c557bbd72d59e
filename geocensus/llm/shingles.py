"""Build sets of hashed word shingles, and signatures that are guaranteed to overlap for similar sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from geocensus.llm.words import Ragged, ragged_indices

# Add one extra signature per this many, to distinguish similar sets from those that only share a passage.
_SIGNATURES_PER_SPARE = 8


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_words(texts: pa.Array) -> Ragged:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return Ragged(
        hashes[encoded.indices.to_numpy()], word_offsets[token_lists.offsets.to_numpy()]
    )


def build_shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return each text's distinct shingles of `n_words` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `n_words` words produces
    one shingle, or none if it has no words.
    """
    words = _hash_words(texts)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n_words - 1), 0)
    n_windows = len(padded) - n_words + 1
    hashes = padded[:n_windows]
    for shift in range(1, n_words):
        hashes = _splitmix64(hashes) + padded[shift : shift + n_windows]
    hashes = _splitmix64(hashes)

    starts = words.offsets[:-1] + (n_words - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - n_words + 1, words.lengths > 0)
    shingle_sets = []
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count])
        shingle_sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return Ragged.of_lengths(np.concatenate(shingle_sets), list(map(len, shingle_sets)))


def compute_partition_signatures(
    shingle_sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures, each signature's set index, and the minimum number each set shares with a similar set.

    Two similar sets differ in at most d shingles. When shingles are hash-partitioned, the sets are identical
    in all but d partitions, and therefore in s + 1 of each set's d + s + 1 largest partitions (Deng, Li, Wen
    and Feng, "An efficient partition based method for exact set similarity joins", 2015).
    """

    def compute_max_differences(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def count_signatures(differences: np.ndarray) -> np.ndarray:
        return differences + differences // _SIGNATURES_PER_SPARE + 1

    # A pair uses the partitioning of its smaller set's size class. Classes are wide enough that a set needs at most two.
    sizes = shingle_sets.lengths
    bits_per_class = max(1, int(np.ceil(np.log2(float(1 / threshold)))))
    min_match_size = -(-sizes * threshold.numerator // threshold.denominator)
    own_class, lower_class = (
        (np.frexp(size)[1].astype(np.int64) + bits_per_class - 1) // bits_per_class
        for size in (sizes, min_match_size)
    )
    probe_sets = [np.flatnonzero(sizes), np.flatnonzero(own_class != lower_class)]
    set_idx = np.concatenate(probe_sets)
    size_class = np.concatenate([own_class[probe_sets[0]], lower_class[probe_sets[1]]])
    max_class_size = (1 << size_class * bits_per_class) - 1
    n_partitions = count_signatures(compute_max_differences(max_class_size)) * 6 // 5
    n_selected = count_signatures(
        compute_max_differences(np.minimum(sizes[set_idx], max_class_size))
    )

    probe_idx, position = ragged_indices(sizes[set_idx])
    shingles = shingle_sets.values[shingle_sets.offsets[set_idx][probe_idx] + position]
    partition = (shingles >> 33).astype(np.int64) * n_partitions[probe_idx] >> 31
    partition_sizes = np.bincount(
        (np.cumsum(n_partitions) - n_partitions)[probe_idx] + partition,
        minlength=n_partitions.sum(),
    )
    # Shingles are sorted, so each partition is a contiguous range.
    partition_sums = np.diff(
        np.append(np.uint64(0), np.cumsum(shingles))[
            np.append(0, np.cumsum(partition_sizes))
        ]
    )

    probe_idx, partition = ragged_indices(n_partitions)
    largest_first = np.argsort(
        probe_idx * (partition_sizes.max(initial=0) + 1) - partition_sizes,
        kind="stable",
    )
    selected = largest_first[partition < n_selected[probe_idx]]
    signatures = partition_sums[selected] + _splitmix64(
        (size_class[probe_idx[selected]] << 32 | partition[selected]).astype(np.uint64)
    )
    return (
        signatures,
        set_idx[probe_idx[selected]],
        compute_max_differences(min_match_size) // _SIGNATURES_PER_SPARE + 1,
    )
