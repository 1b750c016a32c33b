"""Executor-side computation of alignment groups and links for texts encoded by two tokenizers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelscope.llm.common.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    split_batches,
    sum_segments,
    tally,
)
from funnelscope.llm.tokenizer_pair import TokenTables, interleave

_BLOCK_BYTES = 1 << 20
# Delimiters in the groups string: between ids, after a group's A ids, after its B ids, at the end.
_DELIMITERS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """The distinct (link key, row) pairs of a chunk, with their occurrence counts."""

    keys: np.ndarray
    rows: np.ndarray
    n_links: np.ndarray


class TokenBatch:
    """The A and B token ids of a chunk of tokenized rows, flattened into one array per side."""

    def __init__(self, chunk: pa.RecordBatch, tables: TokenTables) -> None:
        self.tables, self.n_rows = tables, len(chunk)
        self._ids, self._bounds, self._ends = [], [], []
        for column, token_sizes in (
            ("a_ids", tables.a_sizes),
            ("b_ids", tables.b_sizes),
        ):
            data, offsets = to_bytes_and_offsets(chunk[column])
            ids = data.view(tables.id_type)
            self._ids.append(ids)
            self._bounds.append(offsets // ids.itemsize)
            self._ends.append(sizes_to_offsets(token_sizes[ids]))

    def links(self) -> tuple[TokenLinks, TokenLinks]:
        """Return the identity links and the non-identity links.

        Identity links are keyed by `a_id`, and non-identity links by `a_id * b_vocab_size + b_id`.
        """
        row_byte_offsets = self._ends[0][self._bounds[0]]
        b_vocab_size = len(self.tables.b_sizes)
        identity_counts, non_identity_counts = [], []
        for block_start, first_tokens, end_masks in self._blocks():
            # A link ends at the last byte of any token, and pairs the two tokens covering that byte.
            link_ends = np.flatnonzero(end_masks[0] | end_masks[1])
            a_ids, b_ids = (
                ids[first_token + sizes_to_offsets(end_mask[link_ends])[:-1]].astype(
                    np.int64
                )
                for ids, first_token, end_mask in zip(
                    self._ids, first_tokens, end_masks, strict=True
                )
            )
            links_per_row = np.diff(
                np.searchsorted(link_ends, row_byte_offsets - block_start)
            )
            rows = np.repeat(np.arange(self.n_rows), links_per_row)
            is_identity = self.tables.identity[a_ids] == b_ids
            identity_counts.append(tally((a_ids * self.n_rows + rows)[is_identity]))
            non_identity_counts.append(
                tally(
                    ((a_ids * b_vocab_size + b_ids) * self.n_rows + rows)[~is_identity]
                )
            )
        return self._merged(identity_counts), self._merged(non_identity_counts)

    def describe(self, labels: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each row's token, group and link counts, and its groups as a string.

        `labels` is the output of `build_group_labels`.
        """
        group_ends = [np.zeros(len(ids), bool) for ids in self._ids]
        for _, first_tokens, end_masks in self._blocks():
            for is_group_end, first_token, end_mask, other_mask in zip(
                group_ends, first_tokens, end_masks, end_masks[::-1], strict=True
            ):
                is_group_end[first_token : first_token + np.count_nonzero(end_mask)] = (
                    other_mask[end_mask]
                )
        label_idx = [ids.astype(np.int32) * len(_DELIMITERS) for ids in self._ids]
        label_idx[0][group_ends[0]] += _DELIMITERS.index("|")
        label_idx[1][group_ends[1]] += _DELIMITERS.index(";")
        n_a, n_b = map(np.diff, self._bounds)
        label_idx[1][self._bounds[1][1:][n_b > 0] - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")

        group_sizes = (
            np.diff(np.flatnonzero(mask).astype(np.int32), prepend=-1)
            for mask in group_ends
        )
        label_idx = interleave(
            *label_idx, np.stack(list(group_sizes), axis=1, dtype=np.int32)
        )
        block_starts = range(0, max(len(label_idx), 1), _BLOCK_BYTES)
        text = np.concatenate(
            [
                to_bytes_and_offsets(labels.take(label_idx[i:][:_BLOCK_BYTES]))[0]
                for i in block_starts
            ]
        )
        label_sizes = pc.binary_length(labels).to_numpy().astype(np.uint8)
        n_bytes = sum_segments(label_sizes[label_idx], sum(self._bounds))
        n_groups = sum_segments(group_ends[0], self._bounds[0])
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
        }
        return counts | {
            "groups": to_binary_array(text, sizes_to_offsets(n_bytes)).view(pa.string())
        }

    def _blocks(self) -> Iterator[tuple[int, list[int], np.ndarray]]:
        """Yield each block's byte offset and, per side, its first token index and token-end mask."""
        n_bytes = self._ends[0][-1]
        for block_start in range(0, n_bytes, _BLOCK_BYTES):
            first_tokens = []
            end_masks = np.zeros((2, min(_BLOCK_BYTES, n_bytes - block_start)), bool)
            for side, token_ends in enumerate(self._ends):
                start, stop = np.searchsorted(
                    token_ends, [block_start, block_start + _BLOCK_BYTES], "right"
                )
                end_masks[side][token_ends[start:stop] - (block_start + 1)] = True
                first_tokens.append(start - 1)
            yield block_start, first_tokens, end_masks

    def _merged(self, block_counts: list[tuple[np.ndarray, np.ndarray]]) -> TokenLinks:
        if len(block_counts) == 1:
            keys, n_links = block_counts[0]
        else:
            empty = np.zeros(0, np.int64)
            keys, n_links = tally(
                *map(np.concatenate, zip((empty, empty), *block_counts, strict=True))
            )
        return TokenLinks(*np.divmod(keys, self.n_rows), n_links)


def iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split tokenized rows into chunks that fit in one block, unless a text is very long."""
    return split_batches(batches, "a_ids", _BLOCK_BYTES // 8)


def build_group_labels(tables: TokenTables) -> pa.Array:
    """Build the label string for every (token id, delimiter) combination, ordered by id."""
    vocab_size = max(len(tables.a_sizes), len(tables.b_sizes))
    return pa.array(
        f"{token_id}{delimiter}"
        for token_id in range(vocab_size)
        for delimiter in _DELIMITERS
    )
