"""Load a pair of tokenizers, build their token lookup tables, and encode text with both."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from funnelscope.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    sum_segments,
    split_by_size,
)
from funnelscope.llm.common.tokens import encode_without_special_tokens
from funnelscope.llm.common.word_cache import ID_LIST_TYPE, WordCache

_SPACE = ord(" ")
_MAX_CACHED_WORDS = 1 << 19
_BLOCK_BYTES = 1 << 20
# UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to tokenizer A (a byte-level BPE `tokenizers` file) and B (a SentencePiece model).

    B adds a prefix space automatically, so one is prepended to A's input to match.
    """

    a_path: str
    b_path: str


def load_tokenizer_pair(folder: str | None = None) -> TokenizerPair:
    """Return the 50k byte-level and 32k SentencePiece pair in `folder` (default: TOKENIZER_DIR)."""
    tokenizer_dir = Path(folder or os.environ["TOKENIZER_DIR"])
    return TokenizerPair(
        str(tokenizer_dir / "byte_bpe_50k.json"),
        str(tokenizer_dir / "piece_bpe_32k.model"),
    )


class TokenTables(NamedTuple):
    """Token sizes in bytes, and a map from each A id to the B id with the same bytes (or -1)."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray
    identity: np.ndarray

    @property
    def id_type(self) -> str:
        """The little-endian dtype for token ids: uint16 if every id fits, otherwise uint32."""
        return "<u2" if max(len(self.a_sizes), len(self.b_sizes)) <= 1 << 16 else "<u4"


class PairEncoder(WordCache):
    """Encodes word by word, which matches whole-text encoding because no token spans words.

    Each word is cached as one list: its A ids, then its B ids offset by A's vocabulary size.
    A word that fails to round-trip on either side is cached as a sentinel id above both ranges.
    """

    def __init__(self, pair: TokenizerPair, capacity: int = _MAX_CACHED_WORDS) -> None:
        super().__init__(capacity, ids_per_word=10)
        self._a = Tokenizer.from_file(pair.a_path)
        self._b = SentencePieceProcessor(pair.b_path)
        self._a.no_truncation()
        self._a.no_padding()
        pre_tokenizer = self._a.pre_tokenizer
        if self._a.normalizer or not (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        ):
            raise ValueError(
                f"{pair.a_path} is no byte-level tokenizer that splits at words"
            )
        a_bytes = _get_byte_level_tokens(self._a)
        b_bytes = _get_sentencepiece_tokens(self._b)
        if any(re.search(b"[^ ] ", piece) for piece in b_bytes):
            raise ValueError(f"{pair.b_path} has pieces that span words")

        # B prefers a regular piece over a byte-fallback token with the same bytes, so sort it last.
        sorted_b_ids = sorted(
            range(len(b_bytes)), key=lambda b_id: not self._b.is_byte(b_id)
        )
        bytes_to_b_id = {b_bytes[b_id]: b_id for b_id in sorted_b_ids}
        a_to_b = np.array([bytes_to_b_id.get(token, -1) for token in a_bytes], np.int32)
        self._spellings = [
            pa.array(tokens, pa.binary()) for tokens in (a_bytes, b_bytes)
        ]
        token_sizes = (
            pc.binary_length(tokens).to_numpy() for tokens in self._spellings
        )
        self.tables = TokenTables(*token_sizes, a_to_b)
        self._first_b = len(a_bytes)
        self._misspelt = len(a_bytes) + len(b_bytes)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's A ids and B ids as binary arrays of packed `tables.id_type` values.

        A text has no ids if it is null or empty, or if it fails to round-trip on either side.
        """
        words, word_offsets = _split_words(texts)
        blocks = zip(*self._sides(words), strict=True)
        a_ids, a_counts, b_ids, b_counts, is_invalid_word = map(np.concatenate, blocks)
        is_valid = sum_segments(is_invalid_word, word_offsets) == 0
        return [
            pc.if_else(
                is_valid,
                to_binary_array(ids, sizes_to_offsets(counts)[word_offsets]),
                b"",
            )
            for ids, counts in ((a_ids, a_counts), (b_ids, b_counts))
        ]

    def tokenize(self, words: pa.Array) -> pa.Array:
        # This setting is lost when the tokenizer is serialized and sent to an executor.
        self._a.encode_special_tokens = True
        unprefixed_words = pc.utf8_slice_codeunits(words, 1).to_pylist()
        a_ids = encode_without_special_tokens(self._a, words)
        b_ids = pa.array(self._b.encode(unprefixed_words, num_threads=1), ID_LIST_TYPE)
        is_valid = pc.and_(
            *map(_tokens_match_words, (a_ids, b_ids), self._spellings, (words, words))
        )

        sizes = np.stack(
            [a_ids.value_lengths().to_numpy(), b_ids.value_lengths().to_numpy()], axis=1
        )
        merged_ids = interleave(
            a_ids.values.to_numpy(), b_ids.values.to_numpy() + self._first_b, sizes
        )
        id_lists = to_list_array(merged_ids, sizes_to_offsets(sizes.sum(axis=1)))
        return pc.if_else(is_valid, id_lists, pa.scalar([self._misspelt], ID_LIST_TYPE))

    def _sides(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per block, each side's ids and per-word counts, and a round-trip failure mask."""
        id_dtype = self.tables.id_type
        word_sizes = pc.binary_length(words).to_numpy()
        for start, stop in (
            split_by_size(word_sizes, _BLOCK_BYTES) if len(words) else [(0, 0)]
        ):
            id_lists = self.ids_of(words[start:stop])
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
            is_a = ids < self._first_b
            a_counts = sum_segments(is_a, offsets).astype(np.int32)
            a_ids = ids[is_a].astype(id_dtype)
            b_ids = (ids[~is_a] - self._first_b).astype(id_dtype)
            is_invalid_word = ids[offsets[:-1]] == self._misspelt
            yield a_ids, a_counts, b_ids, np.diff(offsets) - a_counts, is_invalid_word


def interleave(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Interleave runs from two arrays, with each row of `sizes` giving a pair of run lengths."""
    is_second = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
    merged = np.empty(len(is_second), first.dtype)
    merged[~is_second], merged[is_second] = first, second
    return merged


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into space-prefixed words, and return them with each text's word offsets.

    Splits only at a single space not followed by whitespace, where both tokenizers also split.
    """
    data, offsets = to_bytes_and_offsets(texts)
    has_text = np.diff(offsets) > 0
    prefixed = np.insert(data, offsets[:-1][has_text], _SPACE)
    offsets = offsets + sizes_to_offsets(has_text)
    space_idx = np.flatnonzero(prefixed[1:-1] == _SPACE) + 1
    is_boundary = np.zeros(len(prefixed) + 1, bool)
    is_boundary[space_idx] = (
        prefixed[space_idx - 1] != _SPACE
    ) & ~_IS_WHITESPACE_LEAD_BYTE[prefixed[space_idx + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(prefixed, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _tokens_match_words(
    lists: pa.Array, spellings: pa.Array, words: pa.Array
) -> pa.Array:
    """Check whether each list of token ids decodes back to its original word."""
    data, offsets = to_bytes_and_offsets(spellings.take(lists.values))
    return pc.equal(to_binary_array(data, offsets[lists.offsets.to_numpy()]), words)


def _get_byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes by inverting the byte-level BPE byte-to-Unicode mapping.

    Visible Latin-1 characters represent their own byte; other bytes are numbered from U+0100.
    """
    extra_code_points = count(0x100)
    is_visible = [chr(byte).isprintable() and byte != _SPACE for byte in range(256)]
    char_to_byte = {
        chr(byte if is_visible[byte] else next(extra_code_points)): bytes([byte])
        for byte in range(256)
    }
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    tokens = (tokenizer.id_to_token(a_id) or "" for a_id in range(vocab_size))
    return [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]


def _get_sentencepiece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Return each piece's raw bytes, decoding byte fallbacks like `<0x0A>` and U+2581 (space)."""
    pieces = (model.id_to_piece(b_id).replace("▁", " ") for b_id in range(len(model)))
    return [
        bytes.fromhex(piece[3:5]) if model.is_byte(b_id) else piece.encode()
        for b_id, piece in enumerate(pieces)
    ]
