"""Language identification with bit-sliced Bloom filters of n-grams.

Each language is modelled as the set of its characteristic byte n-grams. A single lookup returns a
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for expected false positives, and the language with the highest coverage is predicted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import lookup, alias_columns
from funnelscope.llm.common.arrays import read_uint64_at, split_batches, mix64
from funnelscope.llm.common.bloom import BitSlicedBloomFilter
from funnelscope.llm.common.rows import row_to_struct
from funnelscope.llm.common.shipping import PortableBroadcast, use_small_batches
from funnelscope.llm.common.words import normalize_texts
from funnelscope.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (3, 5)
_BLOCK_BYTES = 1 << 18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of label frequency, with one Bloom filter slice each."""

    languages: tuple[str, ...]
    filters: BitSlicedBloomFilter
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.filters.planes), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for rows, hashes in _iter_ngram_hashes(texts):
            for plane in range(len(self.filters.planes)):
                bins = rows * 256 + self.filters.masks(hashes, plane)
                mask_counts = np.bincount(bins, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                hits[:, plane] += mask_counts @ _BYTE_TO_BITS
            ngram_counts += mask_counts.sum(axis=1, keepdims=True)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text, breaking ties by label frequency."""
        labels = np.array([*self.languages, UNDETERMINED])
        scores = np.hstack([self.coverage(texts), np.zeros((len(texts), 1))])
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores[~has_letter.to_numpy(zero_copy_only=False), :-1] = -1
        columns = pa.array(labels[scores.argmax(axis=1)]), pa.array(scores.max(axis=1))
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame, *, texts_per_language: int = 4_000, min_ratio: float = 0.3
) -> LanguageModel:
    """Train a model on `text` and `lang`, dropping duplicates and rows where either is null.

    Texts are sampled by hash, at a rate expected to yield at most `texts_per_language` distinct
    texts; languages with fewer use all of theirs. An n-gram is assigned to a language if its
    relative frequency there is at least `min_ratio` times its highest in any language, which
    filters out quoted foreign passages and label noise. Other columns are ignored. With no labelled
    text, the model has no languages.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    count_cols = alias_columns(
        n_rows=F.count("*"), n_texts=F.approx_count_distinct(F.xxhash64("text"))
    )
    lang_stats = rows.groupBy("lang").agg(*count_cols).orderBy(F.desc("n_rows"), "lang")
    text_counts = {
        row.lang: max(row.n_texts, 1) for row in lang_stats.take(MAX_LANGUAGES + 1)
    }
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are over {MAX_LANGUAGES} different labels")
    if not text_counts:
        return LanguageModel(
            (), BitSlicedBloomFilter(np.zeros((1, 8), np.uint8), 0), np.zeros(0)
        )

    is_sampled = (
        F.pmod(F.xxhash64("text"), lookup(text_counts, "lang")) < texts_per_language
    )
    lang_index = lookup({lang: index for index, lang in enumerate(text_counts)}, "lang")
    sample = rows.filter(is_sampled).select(lang_index.alias("set"), "text").distinct()
    use_small_batches(labelled.sparkSession)
    partial_counts = sample.mapInArrow(_count_ngrams, "set int, key long, n long")
    ngram_counts = materialize(
        partial_counts.groupBy("set", "key").agg(F.sum("n").alias("n"))
    )

    totals = ngram_counts.groupBy("set").agg(F.sum("n").alias("total"))
    relative_freq = F.col("n") / F.col("total")
    is_typical = relative_freq >= min_ratio * F.max(relative_freq).over(
        Window.partitionBy("key")
    )
    flagged = ngram_counts.join(F.broadcast(totals), "set").withColumn(
        "is_typical", is_typical
    )
    members = flagged.filter("is_typical").select("set", "key")
    filters = BitSlicedBloomFilter.of(materialize(members), len(text_counts))
    return LanguageModel(tuple(text_counts), filters, filters.false_positive_rates())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite `lang_pred` and `score`, classifying each row by its full `text` only.

    The score is the fraction of the text's n-grams that belong to the predicted language. Text that
    is null or has no letters gets `und` with score 0, as does all text if the model has no
    languages. Ties go to the language with the most labelled rows, then to the first by name.
    Duplicate rows and other columns are preserved, and empty input returns no rows. Each text is
    processed in blocks and needs about three times its size in additional memory.
    """
    predictions = docs.select(
        row_to_struct(docs),
        _predict_language(docs.sparkSession, model).alias("verdict"),
    )
    row = F.col("row")
    for name in ("lang_pred", "score"):
        row = row.withField(name, F.col("verdict")[name])
    return predictions.select(row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` for a known language.

    A model with no languages cannot score anything, so in that case all rows are returned.
    """
    if not model.languages:
        _log.warning("no text is labelled with a language, so no document is rejected")
        return docs
    predictions = docs.select(
        row_to_struct(docs),
        _predict_language(docs.sparkSession, model).alias("verdict"),
    )
    is_known = F.col("verdict.lang_pred") != UNDETERMINED
    return predictions.filter(is_known & (F.col("verdict.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = PortableBroadcast(spark, model)
    use_small_batches(spark)

    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], "text", 1 << 17)
        return pa.concat_arrays(
            [broadcast_model.value.predict(chunk["text"]) for chunk in chunks]
        )

    return F.arrow_udf(predict_batch, "lang_pred string, score double")(
        F.col("text").cast("string")
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the n-grams of every word, padded with a space each side.

    Results are yielded in blocks to bound memory, since a text has more n-grams than bytes.
    """
    normalized, text_offsets = normalize_texts(texts)
    for start in range(0, text_offsets[-1], _BLOCK_BYTES):
        in_word = np.frombuffer(
            normalized[start : start + _BLOCK_BYTES + 8], np.uint8
        ) != ord(" ")
        for size in _NGRAM_SIZES:
            is_ngram_start = np.all(
                [in_word[shift : shift - 8] for shift in range(1, size - 1)], axis=0
            )
            positions = start + np.flatnonzero(is_ngram_start)
            rows = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(positions, text_offsets))
            )
            yield rows, mix64(read_uint64_at(normalized, positions, size))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", 1 << 22):
        for lang_index in chunk["set"].unique():
            for _, hashes in _iter_ngram_hashes(
                chunk["text"].filter(pc.equal(chunk["set"], lang_index))
            ):
                keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"set": pa.repeat(lang_index, len(keys)), "key": keys, "n": counts}
                )
