"""Weighted word shingle sets and their exact pairwise Jaccard similarity within one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from funnelscope.llm.common.arrays import (
    derive_hashes,
    find_run_starts,
    expand_segments,
)
from funnelscope.llm.common.words import WordBatch
from funnelscope.llm.darts import WeightedSets

_COLUMNS_PER_BLOCK = 2_048


def shingle_sets(
    texts: pa.Array, shingle_words: int, count_repeats: bool
) -> WeightedSets:
    """Return each text's distinct shingles, weighted by frequency if `count_repeats`, else by 1.

    A text shorter than `shingle_words` yields one shingle, and a text with no words yields the
    empty set. In scripts without spaces, such as Chinese and Thai, each character counts as a word.
    """
    words = WordBatch(texts, split_unspaced=True)
    shingles, offsets = words.shingles(np.minimum(words.counts, shingle_words))
    del words
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.zeros(len(shingles) + 1, bool)
    is_run_start[find_run_starts(shingles)] = is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    weights = (
        np.diff(run_offsets)
        if count_repeats
        else np.ones(len(run_offsets) - 1, np.int64)
    )
    return WeightedSets(
        shingles[run_offsets[:-1]],
        weights,
        np.diff(np.searchsorted(run_offsets, offsets)),
    )


def pairwise_weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Return weighted Jaccard similarities as a strictly upper triangular matrix.

    Weights must be integers. An element of weight w is expanded into w tokens, which turns the sum
    of minimum weights into a plain intersection size. That is computed as a matrix product over the
    tokens that appear in at least two sets.
    """
    element_indices, occurrences = expand_segments(sets.weights)
    tokens = derive_hashes(sets.elements[element_indices], occurrences)
    order = np.argsort(tokens)
    doc_freqs = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    rows = expand_segments(sets.sizes)[0][
        element_indices[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    ]
    columns = expand_segments(doc_freqs[doc_freqs > 1])[0]

    n_sets = len(sets.sizes)
    n_columns = np.count_nonzero(doc_freqs > 1)
    intersections = np.zeros((n_sets, n_sets))
    for start in range(0, n_columns, _COLUMNS_PER_BLOCK):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BLOCK]))
        incidence = np.zeros(
            (n_sets, min(_COLUMNS_PER_BLOCK, n_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    totals = sets.totals()
    return np.triu(intersections, 1) / np.maximum(
        totals[:, None] + totals - intersections, 1
    )
