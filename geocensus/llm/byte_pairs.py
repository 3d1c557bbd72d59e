"""Tokenize Arrow batches using a byte-level BPE tokenizer file from the `tokenizers` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from geocensus.llm.words import TOKEN_ID_DTYPE, Ragged

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that the vocabulary maps to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_LONG_WORD_BYTES = 4_096


def read_tokenizer_json(path: str) -> str:
    """Return the contents of a tokenizer file. Raise ValueError unless it defines a plain byte-level BPE tokenizer."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_token_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        config["model"].get("type") != "BPE"
        or not is_byte_level
        or modifies_text
        or has_token_flags
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ByteLevelEncoder:
    """BPE encoder that matches `tokenizers` ids, several times faster, by running the same merges in `tiktoken`."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
            enumerate(unprintable_bytes, 0x100)
        )
        tokens = [
            *map(chr, byte_decoder),
            *("".join(merge).replace(" ", "") for merge in config["model"]["merges"]),
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._id_of_rank = np.array(
            [*map(config["model"]["vocab"].get, tokens), *added_tokens.values()],
            TOKEN_ID_DTYPE,
        )
        self._ranks = tiktoken.Encoding(
            "byte_level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                token.translate(byte_decoder).encode("latin-1"): rank
                for rank, token in enumerate(tokens)
            },
            special_tokens={
                content: rank for rank, content in enumerate(added_tokens, len(tokens))
            },
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. `texts` must contain at least one element."""
        token_ids = [
            # Fall back to `tokenizers` for long words, as tiktoken's merge time is quadratic in word length.
            (
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
                if has_long_word
                else self._id_of_rank[
                    self._ranks.encode_to_numpy(text, allowed_special="all")
                ]
            )
            for text, has_long_word in zip(
                texts.to_pylist(), _has_long_word(Ragged.of_bytes(texts))
            )
        ]
        return Ragged.of_lengths(np.concatenate(token_ids), list(map(len, token_ids)))


def _has_long_word(texts: Ragged) -> np.ndarray:
    candidate_starts = (
        np.flatnonzero(
            (texts.values[:-1] == ord(" ")) | (texts.values[:-1] == ord("\n"))
        )
        + 1
    )
    first_bytes = texts.values[candidate_starts]
    word_starts = candidate_starts[
        (first_bytes > ord(" ")) & ~np.isin(first_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
    ]
    boundaries = np.sort(np.concatenate([word_starts, texts.offsets]), kind="stable")
    long_word_starts = boundaries[:-1][np.diff(boundaries) > _LONG_WORD_BYTES]
    return np.diff(np.searchsorted(long_word_starts, texts.offsets)) > 0
