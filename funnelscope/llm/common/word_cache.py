"""Cache of token ids by word, so that each worker tokenizes a frequent word only once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelscope.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    to_bytes_and_offsets,
    hash_spans,
)

ID_LIST_TYPE = pa.list_(pa.uint32())

_SLOTS_PER_WORD = 4
_BYTES_PER_WORD = 14
_WORDS_PER_BLOCK = 1 << 17


class WordCache(ABC):
    """A fixed-size cache mapping words to their token ids.

    The hash only selects a slot; the cached word is compared before use, so collisions are safe.
    When the cache is full, the most recently added half, mostly rare words, is evicted.
    """

    def __init__(self, capacity: int, ids_per_word: int) -> None:
        self._capacity = capacity
        self._ids_per_word = ids_per_word

    @abstractmethod
    def tokenize(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word. Called for cache misses."""

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word. An empty word maps to an empty list."""
        starts = range(0, max(len(words), 1), _WORDS_PER_BLOCK)
        return pa.concat_arrays(
            [self._look_up(words.slice(start, _WORDS_PER_BLOCK)) for start in starts]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        hash_table, word_buffer, id_buffer = self._memory
        dict_encoded = words.dictionary_encode()
        data, offsets = to_bytes_and_offsets(dict_encoded.dictionary)
        slots = hash_spans(
            data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets)
        ) % len(hash_table)
        entry_indices = np.minimum(hash_table[slots], id_buffer.n_runs - 1)
        cached_words = to_binary_array(*word_buffer.runs()).take(entry_indices)
        is_miss = pc.not_equal(cached_words, dict_encoded.dictionary).to_numpy(
            zero_copy_only=False
        )

        new_words = dict_encoded.dictionary.filter(is_miss)
        new_ids = self.tokenize(new_words)
        combined_ids = pa.concat_arrays(
            [to_list_array(*id_buffer.runs()).take(entry_indices), new_ids]
        )
        positions = np.where(
            is_miss, len(is_miss) + np.cumsum(is_miss) - 1, np.arange(len(is_miss))
        )
        self._learn(slots[is_miss], new_words, new_ids)
        return combined_ids.take(positions[dict_encoded.indices.to_numpy()])

    @cached_property
    def _memory(self) -> tuple[np.ndarray, _RaggedBuffer, _RaggedBuffer]:
        hash_table = np.zeros(_SLOTS_PER_WORD * self._capacity, np.int32)
        word_buffer = _RaggedBuffer(self._capacity, _BYTES_PER_WORD, np.uint8)
        return (
            hash_table,
            word_buffer,
            _RaggedBuffer(self._capacity, self._ids_per_word, np.uint32),
        )

    def _learn(self, slots: np.ndarray, words: pa.Array, id_lists: pa.Array) -> None:
        hash_table, word_buffer, id_buffer = self._memory
        word_data = to_bytes_and_offsets(words)
        id_data = (id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
        if word_buffer.has_room(*word_data) and id_buffer.has_room(*id_data):
            hash_table[slots] = id_buffer.n_runs + np.arange(len(words))
            word_buffer.add(*word_data)
            id_buffer.add(*id_data)
        else:
            word_buffer.n_runs = id_buffer.n_runs = -(-id_buffer.n_runs // 2)


class _RaggedBuffer:
    """Variable-length sequences (runs) stored contiguously in preallocated arrays. Run 0 is empty."""

    def __init__(self, max_runs: int, mean_size: int, kind: type) -> None:
        self._values = np.empty(max_runs * mean_size, kind)
        self._bounds = np.zeros(max_runs + 1, np.int32)
        self.n_runs = 1

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        return self._values, self._bounds[: self.n_runs + 1]

    def has_room(self, values: np.ndarray, offsets: np.ndarray) -> bool:
        remaining_capacity = len(self._values) - self._bounds[self.n_runs]
        return (
            self.n_runs + len(offsets) <= len(self._bounds)
            and len(values) <= remaining_capacity
        )

    def add(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = self._bounds[self.n_runs]
        self._values[end : end + len(values)] = values
        self._bounds[self.n_runs : self.n_runs + len(offsets)] = end + offsets
        self.n_runs += len(offsets) - 1
