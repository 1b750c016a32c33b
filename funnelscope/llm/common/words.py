"""Shared word-splitting rules, implemented as a Spark expression and as word hashes within a task.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased. A
null text has no words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike
from funnelscope.llm.common.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_bytes_and_offsets,
    hash_spans,
    mix64,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else _SPACE for n in range(256)
).lower()
_BLOCK_SIZE = 1 << 17

# Unicode blocks of scripts written without spaces: Thai, Lao, Tibetan and Myanmar; Khmer; kana, CJK
# ideographs and their punctuation; compatibility ideographs; halfwidth and fullwidth forms; and the
# two supplementary ideographic planes.
UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3000, 0xA000),
    range(0xF900, 0xFB00),
    range(0xFF00, 0xFFF0),
    range(0x20000, 0x40000),
)
# UTF-8 preserves code point order, so the four bytes at a character's start locate it in these bounds.
_UNSPACED_SCRIPT_BOUNDS = np.frombuffer(
    b"".join(
        chr(n).encode().ljust(4, b"\0")
        for block in UNSPACED_SCRIPT_RANGES
        for n in (block.start, block.stop)
    ),
    ">u4",
)


def split_words(text: ColumnLike) -> Column:
    """Split a text column into an array of words."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of normalized, space-delimited texts, each prefixed by a space, and their offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = (
        np.insert(data, offsets, _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
    )
    return normalized + b" " * 8, offsets + np.arange(len(offsets))


class WordBatch:
    """The words of a batch of texts, stored in one contiguous buffer.

    Word `i` is `folded[starts[i]:ends[i]]`, and text `t` has words `bounds[t]` to `bounds[t + 1]`.
    With `split_unspaced`, each character of a script written without spaces counts as a word.
    """

    def __init__(self, texts: pa.Array, *, split_unspaced: bool = False) -> None:
        self.folded, text_offsets = normalize_texts(texts)
        data = np.frombuffer(self.folded, np.uint8)
        in_word = data != _SPACE
        is_boundary = in_word[1:] != in_word[:-1]
        if split_unspaced:
            _mark_unspaced_boundaries(data, is_boundary)
        self.starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each full word in the index range [`start`, `stop`)."""
        word_starts = self.starts[start:stop]
        return hash_spans(self.folded, word_starts, self.ends[start:stop] - word_starts)

    def shingles(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams (shingles) and each text's offsets into them.

        `sizes` gives n, either globally or per text. A text with fewer than n words has no shingles.
        """
        sizes = np.broadcast_to(np.maximum(sizes, 1), self.counts.shape)
        offsets = sizes_to_offsets(np.maximum(self.counts - sizes + 1, 0))
        shingles = np.empty(offsets[-1], np.uint64)
        for start in range(0, len(shingles), _BLOCK_SIZE):
            block = shingles[start : start + _BLOCK_SIZE]
            block_counts = np.diff(np.clip(offsets, start, start + _BLOCK_SIZE))
            first_words = (
                np.repeat((self.bounds - offsets)[:-1], block_counts)
                + start
                + np.arange(len(block))
            )
            shingle_sizes = np.repeat(sizes, block_counts)
            rolling_hashes = word_hashes = self.hashes(
                first_words[0], first_words[-1] + shingle_sizes[-1]
            )
            for size in range(1, shingle_sizes.max() + 1):
                if size in sizes:
                    is_complete = shingle_sizes == size
                    block[is_complete] = mix64(
                        rolling_hashes[first_words[is_complete] - first_words[0]]
                    )
                rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + word_hashes[size:]
        return shingles, offsets

    def passage(self, start: int, stop: int) -> bytes:
        """Return the normalized text of words [`start`, `stop`), separated by one or more spaces."""
        return self.folded[self.starts[start] : self.ends[stop - 1]]


def _mark_unspaced_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark a word boundary, in place, before and after each character in `UNSPACED_SCRIPT_RANGES`."""
    byte_windows = np.ndarray(len(data) - 3, ">u4", data, strides=1)
    for start in range(0, len(data), 8 * _BLOCK_SIZE):
        lead_positions = start + np.flatnonzero(
            data[start : start + 8 * _BLOCK_SIZE] >= 0xE0
        )
        char_starts = lead_positions[
            np.searchsorted(
                _UNSPACED_SCRIPT_BOUNDS, byte_windows[lead_positions], "right"
            )
            % 2
            == 1
        ]
        is_boundary[char_starts - 1] = is_boundary[
            char_starts + 2 + (data[char_starts] >= 0xF0)
        ] = True
