"""Encode whole documents as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from funnelscope.llm.common.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    split_batches,
    split_by_size,
)
from funnelscope.llm.common.shipping import PortableBroadcast, use_small_batches
from funnelscope.llm.common.word_cache import ID_LIST_TYPE, WordCache

_CHUNK_BYTES = 1 << 19
_BYTES_PER_CALL = 1 << 14
_MAX_CACHED_WORDS = 1 << 19
_LATIN_CODEPOINT_END = 0x250
_CLOSING_PUNCTUATION = '!"#$%&)*,-./:;?'
_PROBE_TEXT = "It's  one\tCaFé\ntext of 12 Wörter " + "".join(
    f"so{mark}" for mark in _CLOSING_PUNCTUATION
)
_IS_LETTER = bytes(chr(byte) in ascii_letters for byte in range(256))
_IS_CLOSING_PUNCTUATION = bytes(
    chr(byte) in _CLOSING_PUNCTUATION for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path and the end-of-document token id.

    Set `word_by_word` if the tokenizer drops whitespace and pre-tokenizes each run of letters as one
    piece, independently of adjacent words and trailing punctuation. Each distinct word is then
    tokenized once rather than at every occurrence, producing the same ids.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the 49k end-of-word BPE vocabulary in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return Vocabulary(str(path), end_id=1, word_by_word=True)


class Encoder:
    """Document encoder created once per job and used in tasks. Executors do not need the tokenizer file."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_file(vocabulary.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if vocabulary.word_by_word:
            probe = pa.array([_PROBE_TEXT])
            ids_by_word = _CachedWordEncoder(tokenizer, capacity=1).ids_of(
                _split_words(probe).flatten()
            )
            if (
                ids_by_word.flatten()
                != encode_without_special_tokens(tokenizer, probe).flatten()
            ):
                raise ValueError(
                    f"{vocabulary.path} keeps white space or splits words otherwise"
                )
        self.vocabulary = vocabulary
        self.n_ids = max(*tokenizer.get_vocab().values(), vocabulary.end_id) + 1
        self._known = PortableBroadcast(spark, _CachedWordEncoder(tokenizer))
        use_small_batches(spark)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the `text` column, yielding (chunk of rows, flat token ids, row offsets) tuples."""
        word_encoder = self._known.value
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            texts = chunk["text"].fill_null("")
            if self.vocabulary.word_by_word:
                words = _split_words(texts)
                id_lists = word_encoder.ids_of(words.flatten())
                offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
            else:
                id_lists = encode_without_special_tokens(word_encoder.tokenizer, texts)
                offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.flatten().to_numpy(), offsets[1:], self.vocabulary.end_id
            )
            yield chunk, ids, offsets + np.arange(len(offsets))


class _CachedWordEncoder(WordCache):
    """Tokenizes individual words and caches their token ids."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = _MAX_CACHED_WORDS) -> None:
        super().__init__(capacity, ids_per_word=5)
        self.tokenizer = tokenizer

    @cached_property
    def _letters(self) -> dict[int, str]:
        """Map each Latin letter that stays a single piece to its normalized, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_CODEPOINT_END))):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            pieces = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            if len(pieces) == 1:
                translation_table[ord(letter)] = pieces[0][0]
        return translation_table

    def tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words, passing all-Latin ones directly to the tokenizer's model as a fast path."""
        latin_matches = pc.match_substring_regex(
            words, f"^[{''.join(map(chr, self._letters))}]+$"
        )
        is_latin = latin_matches.to_numpy(zero_copy_only=False)
        model = self.tokenizer.model
        latin_words = words.filter(is_latin).to_numpy(zero_copy_only=False)
        tokens = (model.tokenize(word.translate(self._letters)) for word in latin_words)
        latin_ids = pa.array(
            [[token.id for token in word_tokens] for word_tokens in tokens],
            ID_LIST_TYPE,
        )
        combined_ids = pa.concat_arrays(
            [
                encode_without_special_tokens(self.tokenizer, words.filter(~is_latin)),
                latin_ids,
            ]
        )
        return combined_ids.take(np.argsort(np.argsort(is_latin, kind="stable")))


def _split_words(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace and between a letter and closing punctuation."""
    data, offsets = to_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()
    is_letter = np.frombuffer(raw_bytes.translate(_IS_LETTER), bool)
    is_punctuation = np.frombuffer(raw_bytes.translate(_IS_CLOSING_PUNCTUATION), bool)
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    spaced_texts = to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
    return pc.ascii_split_whitespace(spaced_texts.view(pa.string()))


def encode_without_special_tokens(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode each text with the full tokenizer pipeline, without adding special tokens."""
    # Disable tokenizer threads by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_chunks = [pa.array([], ID_LIST_TYPE)]
    for start, stop in split_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[start:stop].to_pylist(), add_special_tokens=False
        )
        id_chunks.append(
            pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        )
    return pa.concat_arrays(id_chunks)
