"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing.

If N(g) open sequences have a gap of g tokens, each piece is placed to minimize the sum of all N(g)²
(Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing", 2006).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.llm.byte_pairs import ByteLevelEncoder, read_tokenizer_json
from geocensus.llm.text import null_to_empty
from geocensus.llm.words import Ragged, append_end_id, ragged_indices, rebatch_by_bytes
from geocensus.storage import materialize

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 32_768

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_NO_GAP_SENTINEL = 1 << 30


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    `tokenizer_path` is a byte-level `tokenizers` file on the driver. Only a document's first piece
    may be shorter than `capacity`. Returns `doc_id`, `piece` (zero-based), its `start` and `length` in
    the document, `ids` as little-endian unsigned 32-bit integers, and their checksum `ids_crc32`.

    Null or empty text yields only `end_id`. Rows are processed independently, even with null or
    duplicate ids, and empty input yields empty output. Other columns are ignored, regardless of name.
    """
    tokenizer_config = read_tokenizer_json(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_bytes(batches):
            encoder = encoder or ByteLevelEncoder(tokenizer_config)
            ids = append_end_id(encoder.encode(batch["text"]), end_id)
            n_full, remainder = np.divmod(ids.lengths - 1, capacity)
            doc_idx, piece_idx = ragged_indices(n_full + 1)
            pieces = Ragged.of_lengths(
                ids.values, np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": pieces.offsets[:-1] - ids.offsets[doc_idx],
                    "length": pieces.lengths,
                    "ids": pieces.to_binary().cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_sum_of_squares(lengths: list[int], capacity: int) -> list[int]:
    """Pack items in the given order and return each item's zero-based bin index. Ties go to the tightest fit."""
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a bin is removed from or added to each gap size. Full and unused bins are excluded.
    removal_delta = np.full(capacity + 1, _NO_GAP_SENTINEL, np.int32)
    insertion_delta = np.ones(capacity + 1, np.int32)
    removal_delta[capacity] = insertion_delta[0] = 0

    def update_deltas(gap: int) -> None:
        count = len(bins_by_gap[gap])
        removal_delta[gap], insertion_delta[gap] = (
            1 - 2 * count if count else _NO_GAP_SENTINEL
        ), 1 + 2 * count

    bins, n_bins = [], 0
    for length in lengths:
        new_gap = int(
            (removal_delta[length:] + insertion_delta[: capacity + 1 - length]).argmin()
        )
        if (gap := new_gap + length) == capacity:
            bins.append(n_bins)
            n_bins += 1
        else:
            bins.append(bins_by_gap[gap].pop())
            update_deltas(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bins[-1])
            update_deltas(new_gap)
    return bins


def _pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the items, then repack those in partially filled bins until the bin count stops decreasing."""
    bins = np.arange(len(lengths))
    n_open = len(lengths) + 1
    pending = np.arange(len(lengths))
    while len(pending):
        assignments = np.array(pack_sum_of_squares(lengths[pending].tolist(), capacity))
        is_open = np.bincount(assignments, lengths[pending]) < capacity
        if len(is_open) >= n_open:
            break
        bins[pending] = bins.max() + 1 + assignments
        pending = pending[is_open[assignments]]
        n_open = is_open.sum()
    return np.unique(bins, return_inverse=True)[1]


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and a contiguous `offset`, dropping `ids`.

    Pieces are hash-partitioned into groups of about `pieces_per_group`, which share the corpus's length
    distribution and are packed independently, longest piece first. Ties are broken by id, so the result
    does not depend on input partitioning. Duplicate pieces are all assigned and are spread evenly across the groups,
    regardless of their count. The columns in `keep` are passed through.
    """
    columns = [*_PIECE_COLUMNS, *keep]
    piece_counts = materialize(
        pieces.groupBy(*columns).agg(F.count("*").alias("n_copies"))
    )
    n_groups = (
        piece_counts.agg(F.sum("n_copies")).first()[0] or 0
    ) // pieces_per_group + 1

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.take(
            np.repeat(np.arange(group.num_rows), group["n_copies"].to_numpy())
        )
        group = group.select(columns).sort_by(
            [("length", "descending"), *((name, "ascending") for name in columns)]
        )
        bins = _pack_bins(group["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        group, bins = group.take(order), bins[order]
        starts = np.cumsum(lengths := group["length"].to_numpy()) - lengths
        group = group.append_column(
            "sequence_id", pa.array(bins * n_groups + key[0].as_py())
        )
        return group.append_column(
            "offset", pa.array(starts - starts[np.searchsorted(bins, bins)])
        )

    schema = (
        f"{piece_counts.select(*columns).schema.toDDL()}, sequence_id long, offset long"
    )
    return (
        _distribute_to_groups(piece_counts, n_groups)
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def _distribute_to_groups(piece_counts: DataFrame, n_groups: int) -> DataFrame:
    """Distribute each piece's `n_copies` round-robin across groups, starting at the `group` selected by its hash."""
    shares = piece_counts.withColumn(
        "share",
        F.explode(F.sequence(F.lit(0), F.least("n_copies", F.lit(n_groups)) - 1)),
    )
    group = (
        F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_groups)) + F.col("share")
    ) % n_groups
    n_copies = F.expr(f"(n_copies - share - 1) DIV {n_groups} + 1")
    return shares.withColumns({"group": group, "n_copies": n_copies}).drop("share")


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` (encoded as in `tokenize_into_pieces`) and ordered `pieces`.

    Every row's tokens appear exactly once, even with duplicate rows or null ids. Empty input yields empty output.
    """
    tokenized = tokenize_into_pieces(docs, tokenizer_path, capacity, end_id)
    # Materialize so the generated keys are stable and each piece joins only to its own assignment.
    pieces = materialize(
        tokenized.withColumn("piece_key", F.monotonically_increasing_id())
    )
    assigned = assign_pieces_to_sequences(pieces, capacity, keep=["piece_key"]).join(
        pieces.select("piece_key", "ids"), "piece_key"
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = assigned.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
