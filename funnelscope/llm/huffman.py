"""Canonical, length-limited Huffman coding for arrays of ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from funnelscope.llm.common.arrays import sizes_to_offsets, find_run_starts

MAX_CODE_LENGTH = 24
_IDS_PER_BATCH = 1 << 16


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return the optimal code length per id, at most `max_length` bits, and 0 for unused ids.

    Uses the package-merge algorithm: Larmore and Hirschberg, "A fast algorithm for optimal
    length-limited Huffman codes" (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits here"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    items = np.zeros(0, np.int64)
    leaf_masks = []
    for _ in range(max_length):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_items])
        lengths[used_ids[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths.

    Codes are assigned in order of length, then id, and are written most significant bit first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self._width - lengths[self._ordered].astype(np.int64)
        self._n_entries = 1 << padding_bits
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ordered] = (
            sizes_to_offsets(self._n_entries)[:-1] >> padding_bits
        )

    def encode(self, ids: np.ndarray, ids_per_block: int) -> tuple[bytes, np.ndarray]:
        """Encode the ids and return the bitstream and the starting bit offset of each block."""
        words = np.zeros(len(ids) * self._width // 32 + 2, np.uint32)
        block_offsets, n_bits = [np.zeros(0, np.int64)], 0
        batch_size = ids_per_block * max(_IDS_PER_BATCH // ids_per_block, 1)
        for batch_start in range(0, len(ids), batch_size):
            batch = ids[batch_start : batch_start + batch_size]
            code_lengths = self.lengths[batch]
            if not code_lengths.all():
                raise ValueError("an id has no code, since it was not counted")
            bit_offsets = sizes_to_offsets(code_lengths) + n_bits
            starts = bit_offsets[:-1]
            n_bits = int(bit_offsets[-1])
            block_offsets.append(starts[::ids_per_block].copy())
            shifted = self._codes[batch] << (64 - (starts & 31) - code_lengths).view(
                np.uint64
            )
            run_starts = find_run_starts(starts >> 5)
            word_pairs = np.bitwise_or.reduceat(shifted, run_starts)
            word_indices = starts[run_starts] >> 5
            words[word_indices] |= (word_pairs >> 32).astype(np.uint32)
            words[word_indices + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes()[: -(-n_bits // 8)], np.concatenate(
            block_offsets
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, ids_per_block: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets into one row of ids per block.

        The row for a partial block ends in arbitrary values. Blocks are independent, so each step
        decodes one id from every block with a single vectorized table lookup.
        """
        padded = b"".join([bitstream, bytes(4 * ids_per_block + 4)])
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((ids_per_block, len(bit_offsets)), np.uint32)
        for step_ids in ids:
            next_bits = lookahead[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            entries = self._table.take(next_bits >> (32 - self._width))
            np.right_shift(entries, 5, out=step_ids)
            bit_offsets += entries & 31
        return ids.T

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next `_width` bits to `id << 5 | code_length`."""
        table = np.zeros(1 << self._width, np.uint32)
        entries = np.repeat(
            self._ordered << 5 | self.lengths[self._ordered], self._n_entries
        )
        table[: len(entries)] = entries
        return table
