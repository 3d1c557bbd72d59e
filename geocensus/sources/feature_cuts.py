"""Find split points between the features of a large GeoJSON file, regardless of its formatting.

The meaning of a bracket depends on all preceding bytes, so each block first computes its state transition
for every possible initial parser state. Chaining these small summaries gives each block its actual state,
which it uses to locate its first feature (see Ge et al., "Speculative distributed CSV data parsing", 2019).
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.grouping import broadcast_if_small
from geocensus.sources.blocks import FileBlocks

# Matches the delimiter between features in a sequence. It cannot occur inside a JSON value.
FEATURE_SEPARATOR_PATTERN = r"\}[ \t\r]*+[\n\x1e][ \t\r\n\x1e]*+(?=\{)"

# Any character of a JSON key may be written as a Unicode escape.
_FEATURES_KEY_PATTERN = re.compile(
    b'"%s"' % b"".join(rb"(?:%c|\\u%04x)" % (letter, letter) for letter in b"features")
)
_QUOTE, _BRACE = ord('"'), ord("{")
_DEPTH_DELTAS = np.array(
    [(chr(byte) in "[{") - (chr(byte) in "]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = ((_DEPTH_DELTAS != 0) | (np.arange(256) == _QUOTE)).tobytes()


def compute_feature_ranges(blocks: FileBlocks, is_sequence: Column) -> DataFrame:
    """Split each file into byte ranges (`path`, `start`, `end`, `is_last`). All but the first start at a feature."""
    sequence_blocks = blocks.read(lambda df: df.filter(is_sequence))
    split_points = (
        map_rows(
            sequence_blocks,
            _find_first_separators,
            "path string, file_bytes long, start long",
        )
        .unionByName(_find_collection_splits(blocks, ~is_sequence))
        .distinct()
        .withColumn(
            "next", F.lead("start").over(Window.partitionBy("path").orderBy("start"))
        )
    )
    return split_points.selectExpr(
        "path", "start", "coalesce(next, file_bytes) AS end", "next IS NULL AS is_last"
    )


def _find_first_separators(blocks: Iterator[tuple]) -> Iterator[tuple]:
    for path, file_bytes, offset, content in blocks:
        if not offset:
            yield path, file_bytes, 0
        if match := re.search(FEATURE_SEPARATOR_PATTERN.encode(), content):
            yield path, file_bytes, offset + match.end()


def _find_collection_splits(blocks: FileBlocks, is_collection: Column) -> DataFrame:
    """Return the offsets of each file's start and of the first feature in each block.

    Only one summary row per block is shuffled to the task that propagates a file's parser state.
    """
    schema = "path string, offset long, effects array<array<long>>"
    transitions = map_rows(
        blocks.read(lambda df: df.filter(is_collection)),
        partial(_compute_block_transitions, blocks.size),
        schema,
    )
    sorted_transitions = transitions.repartition("path").sortWithinPartitions(
        "path", "offset"
    )
    states = map_rows(
        sorted_transitions,
        _propagate_parser_state,
        "path string, offset long, is_escaped long, is_quoted long, depth long",
    )
    states = broadcast_if_small(states)
    candidates = map_rows(
        blocks.read(lambda df: df.join(states, ["path", "offset"])),
        partial(_find_first_objects, blocks.size),
        "path string, offset long, file_bytes long, start long, in_features boolean, ends_in_features boolean",
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_features = F.coalesce(
        "in_features",
        F.last("ends_in_features", ignorenulls=True).over(preceding_window),
    )
    split_points = F.array_compact(
        F.array(F.when(F.col("offset") == 0, 0), F.when(in_features, F.col("start")))
    )
    return candidates.withColumn("cuts", split_points).selectExpr(
        "path", "file_bytes", "explode(cuts) AS start"
    )


def _find_structural_bytes(
    block: bytes, is_escaped: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the positions and values of brackets and unescaped quotes, and whether the next block starts escaped."""
    masked = (
        (b" " + block[1:] if is_escaped else block)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    positions = np.flatnonzero(
        np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool)
    )
    return positions, np.frombuffer(masked, np.uint8)[positions], masked.endswith(b"\\")


def _compute_state_transition(block: bytes, is_escaped: bool) -> list[int]:
    """Return [ends escaped, quote count, depth delta if starting outside a string, depth delta if starting inside one]."""
    _, tokens, ends_escaped = _find_structural_bytes(block, is_escaped)
    is_quote = tokens == _QUOTE
    depth_deltas = _DEPTH_DELTAS[tokens]
    quote_parity = np.logical_xor.accumulate(is_quote)
    return [
        int(ends_escaped),
        int(is_quote.sum()),
        int(depth_deltas[~quote_parity].sum()),
        int(depth_deltas[quote_parity].sum()),
    ]


def _compute_block_transitions(size: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
    for path, _, offset, content in blocks:
        unescaped = _compute_state_transition(content[:size], is_escaped=False)
        yield path, offset, [
            unescaped,
            (
                _compute_state_transition(content[:size], is_escaped=True)
                if content[:1] in b'\\"'
                else unescaped
            ),
        ]


def _propagate_parser_state(blocks: Iterator[tuple]) -> Iterator[tuple]:
    for path, file_blocks in groupby(blocks, key=itemgetter(0)):
        is_escaped = is_quoted = depth = 0
        for _, offset, transitions in file_blocks:
            yield path, offset, is_escaped, is_quoted, depth
            is_escaped, n_quotes, *depth_deltas = transitions[is_escaped]
            is_quoted, depth = (is_quoted + n_quotes) % 2, depth + depth_deltas[
                is_quoted
            ]


def _find_first_objects(size: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the offset of each block's first object nested in a top-level member.

    Two flags follow: whether that member is "features", and whether the block's last top-level member is.
    Each is None if the member's key is not in this block.
    """
    for path, offset, file_bytes, is_escaped, is_quoted, depth, content in blocks:
        positions, tokens, _ = _find_structural_bytes(content[:size], is_escaped)
        in_string = np.logical_xor.accumulate(tokens == _QUOTE) != is_quoted
        depths = depth + (_DEPTH_DELTAS[tokens] * ~in_string).cumsum()
        key_starts = positions[(tokens == _QUOTE) & in_string & (depths == 1)]
        object_starts = positions[(tokens == _BRACE) & ~in_string & (depths == 3)][
            :1
        ].tolist()
        preceding_keys = (
            key_starts[key_starts < position][-1:].tolist()
            for position in (min(object_starts, default=0), size)
        )
        in_features_flags = (
            (
                bool(_FEATURES_KEY_PATTERN.match(content, *key_start))
                if key_start
                else None
            )
            for key_start in preceding_keys
        )
        yield path, offset, file_bytes, (
            offset + object_starts[0] if object_starts else None
        ), *in_features_flags
