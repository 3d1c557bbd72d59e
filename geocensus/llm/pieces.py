"""Encode and decode texts with a SentencePiece BPE model, matching the library's output exactly.

A sequence of pieces is a text's encoding if and only if every adjacent pair is the encoding of its
own concatenation (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So instead of
merging whole words, the encoder tries the longest piece at each position and backtracks on an incompatible pair.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geocensus.llm.text import null_to_empty
from geocensus.llm.words import Ragged, WordCache, append_end_id, rebatch_by_bytes

_SPACE_MARKER = "▁"
# Larger batches have a higher share of duplicate words.
_BATCH_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 400_000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
_NO_MERGE = float("-inf")


@dataclass(frozen=True)
class PieceModel:
    """The contents of a SentencePiece model file, with space markers replaced by spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and identity normalization. Raise ValueError for any other model."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ids, surfaces = {}, []
        for piece_id in range(model.get_piece_size()):
            if model.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                ids[
                    piece := model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
                ] = piece_id
                surfaces.append(piece.encode())
        # This text detects any normalization other than adding a leading space.
        probe = " A  ａ\t"
        has_identity_normalization = (
            model.normalize(probe).replace(_SPACE_MARKER, " ") == " " + probe
        )
        if not has_identity_normalization or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} must have byte fallback and identity normalisation"
            )
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        if not all(score.is_integer() for score in scores.values()):
            raise ValueError(
                f"{path} scores its pieces by probability, not by the order of merges"
            )
        return cls(ids, scores, byte_ids, surfaces, model.eos_id())

    def merge(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the highest-scoring adjacent pair, choosing the leftmost on a tie."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == _NO_MERGE:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols


class Encoder:
    """Backtracking BPE encoder, instantiated once per task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._packed = {
            piece: struct.pack("<I", piece_id) for piece, piece_id in model.ids.items()
        }
        # Matching in reverse finds the longest piece that starts, rather than ends, at each position.
        self._backwards = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for piece in model.ids:
            if len(piece) > 1:
                self._backwards.add_word(piece[::-1], piece)
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in model.ids), piece[0]
                )
        self._backwards.make_automaton()
        # Split text into words at each character boundary whose two bytes are never adjacent within a piece.
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._separates[pair] = False
        self._compatible: dict[tuple[str, str], bool] = {}
        self._cache = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without an end id."""
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        data = Ragged.of_bytes(
            pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_join_element_wise("", normalized, " "),
            )
        )
        return self._cache.encode(
            data, self._separates[np.roll(data.values, 1), data.values]
        )

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece."""
        end = len(word)
        # Keyed by distance from the last character. Matches at each position are returned longest first.
        longest_matches = dict(reversed(list(self._backwards.iter(word[::-1]))))
        compatible = self._compatible
        next_shorter = self._next_shorter
        # Only one sequence of pieces can reach a position, so a failed position never needs to be retried.
        failed_bitset = bytearray(end // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches.get(end - 1) or word[0]
        while True:
            next_pos = position + len(piece)
            if (is_compatible := compatible.get((pieces[-1], piece))) is None:
                is_compatible = self._remerge(pieces[-1], piece)
            if is_compatible and not failed_bitset[next_pos >> 3] & 1 << (next_pos & 7):
                pieces.append(piece)
                if next_pos == end:
                    return pieces[1:]
                position = next_pos
                piece = longest_matches.get(end - 1 - next_pos) or word[next_pos]
                continue
            while len(piece) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            piece = next_shorter[piece]

    def _remerge(self, left: str, right: str) -> bool:
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left, right] = self._model.merge(
            left + right
        ) == ([left, right] if left else [right])
        return is_compatible

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [
                self._packed.get(piece) or self._spell_in_bytes(piece)
                for piece in self.split(word)
            ]
        )

    def _spell_in_bytes(self, character: str) -> bytes:
        return b"".join(
            struct.pack("<I", self._model.byte_ids[byte]) for byte in character.encode()
        )


class Decoder:
    """Token id decoder, instantiated once per task."""

    def __init__(self, model: PieceModel):
        self._n_ids = len(model.surfaces)
        # A second copy of the surface forms, used at the start of a text, strips the leading space added by encoding.
        initial_surfaces = list(model.surfaces)
        for piece_id in model.ids.values():
            initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self._shows = np.array([bool(surface) for surface in model.surfaces])
        self._continuation_ids = model.byte_ids[0x80:0xC0]
        self._invalid_id = model.byte_ids[0xFF]

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        surface_idx = ids.values.astype(np.int64)
        if (
            len(surface_idx)
            and not 0 <= surface_idx.min() <= surface_idx.max() < self._n_ids
        ):
            raise ValueError(f"Piece ids must be from 0 to {self._n_ids - 1}")
        is_visible = self._shows[surface_idx]
        # A multi-byte character cannot span a control id.
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        surface_idx[
            after_control[np.isin(surface_idx[after_control], self._continuation_ids)]
        ] = self._invalid_id
        visible_positions = np.append(np.flatnonzero(is_visible), len(surface_idx))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, ids.offsets[:-1])
        ]
        surface_idx[first_visible[first_visible < ids.offsets[1:]]] += self._n_ids
        surfaces = Ragged.of_bytes(self._surfaces.take(surface_idx))
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )


def encode_documents(
    docs: DataFrame, model: PieceModel, add_end: bool = True, read_back: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, plus the round-tripped `decoded` text if `read_back` is set.

    Null or empty text yields no ids other than the end id. Rows are encoded independently and without a
    shuffle, even with null or duplicate ids. Runtime is linear in text length, even for text without spaces.
    Empty input yields empty output. Other columns are ignored, regardless of name.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            ids = append_end_id(ids, model.end_id) if add_end else ids
            decoded = {"decoded": decoder.decode(ids)} if read_back else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.to_lists(np.int32), **decoded}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if read_back else ""),
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids. Null arrays, null ids and control ids produce no text; invalid bytes become U+FFFD."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        return (decoder.decode(Ragged.of_lists(batch)) for batch in batches)

    return decode(F.array_compact(ids))
