"""Split Arrow batches of text into words, so that Python processes each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 130


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build from flat values and the length of each row."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self, dtype: type) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the values as `dtype`."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(dtype)
        )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row of each element, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold about `target_bytes` of `text` each. A single longer text is never split."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = Ragged.of_bytes(batch["text"]).offsets[:-1] // target_bytes
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
            )


def split_words(texts: Ragged, split_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Split texts before each byte flagged in `split_mask`. Return the words and each text's offset into them."""
    is_start = np.append(split_mask, True)
    is_start[texts.offsets] = True
    word_offsets = np.flatnonzero(is_start)
    return Ragged(texts.values, word_offsets), np.searchsorted(
        word_offsets, texts.offsets
    )


class WordCache:
    """A memory-bounded cache of the token ids of recently seen words."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        """`encode_words` must return each word's token ids as `TOKEN_ID_DTYPE` bytes."""
        self._encode_words = encode_words
        self._ids: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Return the token ids of each text, assuming no token spans a boundary in `split_mask`."""
        words, text_offsets = split_words(texts, split_mask)
        encoded = words.to_binary().dictionary_encode()
        vocabulary_ids = self._look_up(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.of_bytes(
            pa.array(vocabulary_ids, pa.large_binary()).take(encoded.indices)
        )
        return Ragged(
            ids.values.view(TOKEN_ID_DTYPE),
            ids.offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._n_bytes > _CACHE_BYTES:
            self._ids, self._n_bytes = {}, 0
        results = list(map(self._ids.get, words))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        new_words = [words[index] for index in cache_misses]
        new_ids = list(
            self._encode_words([word.decode(errors="replace") for word in new_words])
        )
        for index, ids in zip(cache_misses, new_ids):
            results[index] = ids
        self._ids.update(zip(new_words, new_ids))
        self._n_bytes += sum(
            map(len, new_words + new_ids)
        ) + _BYTES_PER_CACHE_ENTRY * len(cache_misses)
        return results


def append_end_id(ids: Ragged, end_id: int) -> Ragged:
    """Append `end_id` to each row."""
    return Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


def dictionary_encode_words(
    texts: Ragged, separators: np.ndarray = WHITE_SPACE
) -> tuple[Ragged, pa.Array]:
    """Split texts on `separators` into non-empty words. Return each text's vocabulary indices and the vocabulary."""
    in_word = ~separators[texts.values]
    after_boundary = np.append(True, ~in_word)
    after_boundary[texts.offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    words = Ragged(
        texts.values[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    encoded = words.to_binary().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), texts.offsets),
        ),
        encoded.dictionary,
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any [start, end) interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return deltas.cumsum()[:-1] > 0


def group_values_by_row(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.Array:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32()),
        values,
    )
