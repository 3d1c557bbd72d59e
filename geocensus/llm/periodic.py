"""Find periodic runs (consecutively repeated word sequences), such as those from looping generators and broken scrapers.

Within a run of period q, words q positions apart match over a long range. For each q it is therefore enough to probe
a grid whose step grows with q, for O(n log n) probes in total, and to extend each probe both ways with a longest common
extension (LCE) query. A difference cover answers these queries from a small sample of suffixes (Bille, Gørtz, Sach and
Vildhøj, "Time-space trade-offs for longest common extensions", 2014).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.llm.suffixes import (
    common_prefix_lengths,
    bounded_common_prefix_lengths,
    build_suffix_array,
    append_terminators,
)
from geocensus.llm.text import null_to_empty
from geocensus.llm.words import (
    WHITE_SPACE,
    Ragged,
    interval_mask,
    group_values_by_row,
    dictionary_encode_words,
    ragged_indices,
    rebatch_by_bytes,
)

MIN_WORDS = 24
MIN_REPEATS = 3

# A perfect difference set: every residue modulo 57 is the difference of two of these eight values.
_COVER_MODULUS = 57
_DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)
_PROBE_BATCH_SIZE = 1 << 18


class LongestCommonExtensionIndex:
    """Index for LCE queries on pairs of distinct positions. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.pad(symbols, (0, _COVER_MODULUS))
        self._meeting = np.empty(_COVER_MODULUS, np.int64)
        for residue in _DIFFERENCE_COVER:
            self._meeting[np.subtract(_DIFFERENCE_COVER, residue) % _COVER_MODULUS] = (
                residue
            )

        # A sampled suffix is a sequence of blocks that all start at sampled positions, so block ranks suffice to sort it.
        samples = np.concatenate(
            [
                np.arange(residue, len(symbols), _COVER_MODULUS)
                for residue in _DIFFERENCE_COVER
            ]
        )
        blocks = sliding_window_view(self._symbols, _COVER_MODULUS)[samples].view(
            f"S{_COVER_MODULUS * symbols.itemsize}"
        )
        suffix_array = samples[
            build_suffix_array(np.unique(blocks.ravel(), return_inverse=True)[1])
        ]
        self._ranks = np.empty(
            len(_DIFFERENCE_COVER) * (len(symbols) // _COVER_MODULUS + 1), np.int64
        )
        self._ranks[self._slots(suffix_array)] = np.arange(len(suffix_array))

        # Level k of the sparse table holds the minimum of 2**k consecutive longest common prefix (LCP) values.
        self._minima = np.zeros(
            (len(suffix_array).bit_length(), len(suffix_array) - 1), np.int32
        )
        self._minima[0] = common_prefix_lengths(
            self._symbols, suffix_array[:-1], self._symbols, suffix_array[1:]
        )
        for level, (previous, current) in enumerate(
            zip(self._minima, self._minima[1:])
        ):
            np.minimum(
                previous[: -(1 << level)],
                previous[1 << level :],
                out=current[: -(1 << level)],
            )

    @staticmethod
    def _slots(samples: np.ndarray) -> np.ndarray:
        return samples // _COVER_MODULUS * len(_DIFFERENCE_COVER) + np.searchsorted(
            _DIFFERENCE_COVER, samples % _COVER_MODULUS
        )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each pair's LCE length by comparing symbols until both positions are sampled, then using the sparse table."""
        steps_to_sample = (
            self._meeting[(second - first) % _COVER_MODULUS] - first
        ) % _COVER_MODULUS
        lengths = bounded_common_prefix_lengths(
            self._symbols, first, self._symbols, second, steps_to_sample
        )
        matched = np.flatnonzero(lengths == steps_to_sample)
        low, high = np.sort(
            [
                self._ranks[self._slots(pos[matched] + lengths[matched])]
                for pos in (first, second)
            ],
            axis=0,
        )
        level = np.frexp(high - low)[1] - 1
        lengths[matched] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths


def _generate_probes(
    texts: Ragged, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, periods) probes in bounded batches, ordered by the period's power-of-two magnitude.

    Every run contains a probe before its last period.
    """
    n_words = texts.lengths - 1
    text_idx, periods = ragged_indices(
        np.where(n_words < min_words, 0, n_words // min_repeats)
    )
    magnitudes = np.frexp(periods + 1)[1].astype(np.int8)
    order = np.argsort(magnitudes, kind="stable")
    text_idx, periods = text_idx[order], periods[order] + 1
    steps = np.maximum(min_words, min_repeats * periods) - periods
    n_probes = (n_words[text_idx] - periods) // steps
    starts = texts.offsets[text_idx] + steps - 1
    splits = (
        np.flatnonzero(
            np.diff(n_probes.cumsum() // _PROBE_BATCH_SIZE + magnitudes[order])
        )
        + 1
    )
    for start, step, period, count in zip(
        *(np.split(values, splits) for values in (starts, steps, periods, n_probes))
    ):
        grid_idx, probe_idx = ragged_indices(count)
        yield start[grid_idx] + probe_idx * step[grid_idx], period[grid_idx]


def _runs(texts: Ragged, min_words: int, min_repeats: int) -> np.ndarray:
    """Return runs as (start, end, period) rows sorted by start and period. Each text must end in a terminator."""
    symbols = texts.values
    runs = np.empty((0, 3), np.int64)
    # Rotate the reversed symbols so that they also end in the last terminator.
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(np.roll(symbols[::-1], -1))
    for positions, periods in _generate_probes(texts, min_words, min_repeats):
        is_match = symbols[positions] == symbols[positions + periods]
        positions, periods = _drop_redundant_probes(
            runs, positions[is_match], periods[is_match]
        )
        reversed_positions = len(symbols) - 2 - positions
        starts = (
            positions
            + 1
            - backward_lce.lengths(reversed_positions, reversed_positions - periods)
        )
        ends = positions + periods + forward_lce.lengths(positions, positions + periods)
        is_long_enough = ends - starts >= np.maximum(min_words, min_repeats * periods)
        runs = _keep_minimal_periods(
            np.concatenate(
                [runs, np.column_stack([starts, ends, periods])[is_long_enough]]
            )
        )
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _drop_redundant_probes(
    runs: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop probes inside one of the sorted `runs` at a multiple of its period, as they would find the same run again."""
    if not len(runs):
        return positions, periods
    starts, ends, run_periods = runs[runs[:, 1] == np.maximum.accumulate(runs[:, 1])].T
    run_idx = starts.searchsorted(positions, "right") - 1
    is_new = (
        (run_idx < 0)
        | (positions + periods >= ends[run_idx])
        | (periods % run_periods[run_idx] > 0)
    )
    return positions[is_new], periods[is_new]


def _keep_minimal_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, end), since multiples of a run's period find the same span.

    Periods arrive in ascending order, so the first occurrence has the smallest period.
    """
    return runs[np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1]]


def _scan(
    min_words: int, min_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words, vocabulary = dictionary_encode_words(Ragged.of_bytes(batch["text"]))
        symbols, doc_starts = texts = append_terminators(words, len(vocabulary))
        starts, ends, periods = _runs(texts, min_words, min_repeats).T.copy()
        doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
        fields = {
            "start": starts - doc_starts[doc_idx],
            "length": ends - starts,
            "period": periods,
        }
        kept_idx = np.flatnonzero(
            ~interval_mask(starts + periods, ends, len(symbols))
            & (symbols < len(vocabulary))
        )
        kept_words = pa.LargeListArray.from_arrays(
            np.searchsorted(kept_idx, doc_starts), vocabulary.take(symbols[kept_idx])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "runs": group_values_by_row(
                    doc_idx, batch.num_rows, pa.record_batch(fields).to_struct_array()
                ),
                "collapsed": pc.binary_join(
                    kept_words, pa.scalar(b" ", pa.large_binary())
                ).cast(pa.binary()),
            }
        )


def _remove_repeats(texts: Ragged, min_words: int, min_repeats: int) -> Ragged:
    """Remove the bytes from the end of each run's first period to the end of its last word."""
    words, vocabulary = dictionary_encode_words(texts)
    terminated = append_terminators(words, len(vocabulary))
    starts, ends, periods = _runs(terminated, min_words, min_repeats).T
    is_boundary = np.append(WHITE_SPACE[texts.values], True)
    is_boundary[texts.offsets] = True
    word_ends = np.insert(
        np.flatnonzero(~WHITE_SPACE[texts.values] & is_boundary[1:]) + 1,
        words.offsets[1:],
        0,
    )
    drop_idx = np.flatnonzero(
        interval_mask(
            word_ends[starts + periods - 1], word_ends[ends - 1], len(texts.values)
        )
    )
    return Ragged(
        np.delete(texts.values, drop_idx),
        texts.offsets - drop_idx.searchsorted(texts.offsets),
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `runs` and `collapsed` text, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run (`start`, `length`, `period`)
    is a maximal span of at least `min_words` words and `min_repeats` periods, reported with its smallest period.
    Runs may overlap or nest, and are sorted by start, then period. `collapsed` drops the words after each
    run's first period and joins the rest with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Texts and periods may have any length. Rows
    are processed independently, so duplicate rows and null ids are preserved, and empty input yields empty output.
    Other columns are ignored, regardless of name.
    """
    _validate_min_repeats(min_repeats)
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    scanned = texts.mapInArrow(partial(_scan, min_words, min_repeats), schema)
    return scanned.withColumn("collapsed", F.col("collapsed").cast("string"))


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return `docs` with each `text` reduced to the words that `find_periodic_runs` keeps.

    Only the whitespace preceding a dropped word is removed with it, so other line breaks and indentation are preserved.
    Texts without runs, including null and empty ones, are unchanged. Texts may have any length, duplicate rows are
    preserved, and empty input yields empty output. Other columns pass through, regardless of name.
    """
    _validate_min_repeats(min_repeats)

    @F.arrow_udf("binary")
    def collapse_runs(texts: pa.Array) -> pa.Array:
        chunks = (
            Ragged.of_bytes(batch["text"])
            for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
        )
        collapsed = [
            _remove_repeats(chunk, min_words, min_repeats).to_binary()
            for chunk in chunks
        ]
        return (
            pa.chunked_array(collapsed, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    return docs.withColumn(
        "text",
        F.when(
            F.isnotnull("text"), collapse_runs(null_to_empty("text")).cast("string")
        ),
    )
