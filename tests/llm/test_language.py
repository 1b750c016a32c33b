"""Tests for language identification on held-out texts in synthetic languages."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from funnelscope.llm.common.bloom import BitSlicedBloomFilter
from funnelscope.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from funnelscope.llm.stages import filter_languages
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, table, words
from tests.support.compare import assert_same_rows, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
N_LANGUAGES = 11


def generate_language_text(language: int, rng: Random, n_words: int = 30) -> str:
    """Generate synthetic text. Languages share an alphabet but use different syllable sets."""
    syllables = Random(language).sample(
        [a + b for a in "bdgklmnprstñ" for b in "aeiouä"], 9
    )
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (f"l{n % N_LANGUAGES}", generate_language_text(n % N_LANGUAGES, rng))
        for n in range(660)
    ]
    mislabelled = [("l0", generate_language_text(1, rng))] * 300
    edge_cases = [(None, generate_language_text(2, rng)), ("l3", None), ("l3", "")]
    return train_language_model(
        table(spark, rows + mislabelled + edge_cases, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(2)
    rows = [
        (n, generate_language_text(n % N_LANGUAGES, rng, 8).title()) for n in range(220)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    actual = collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert all(
        lang == f"l{n % N_LANGUAGES}" and 0.5 < score <= 1 for n, lang, score in actual
    )


def test_prediction_does_not_truncate_long_text(model):
    text = f"{generate_language_text(4, Random(3), 20_000)} {generate_language_text(9, Random(3), 30_000)}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "l9"


def test_coverage_corrects_for_bloom_filter_false_positives(model):
    noise = np.random.default_rng(1).random(model.filters.planes.shape) < 0.85
    saturated = BitSlicedBloomFilter(
        model.filters.planes | noise.astype(np.uint8), N_LANGUAGES
    )
    noisy_model = replace(
        model, filters=saturated, false_positive_rates=saturated.false_positive_rates()
    )
    unseen_texts = pa.array([" ".join(f"{n:x}q" for n in range(20_000))])
    assert (
        noisy_model.false_positive_rates[0] > 0.5
        and noisy_model.coverage(unseen_texts).max() < 0.1
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "123 ½ — ٣ 🙂"), (2, "q"), (3, "漢")]
    actual = collect_sorted_tuples(
        identify_languages(documents(spark, rows), model), "text", "lang_pred", "score"
    )
    assert len(actual) == len(rows)
    for text, lang, score in actual:
        if any(character.isalpha() for character in text or ""):
            assert lang in model.languages and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0.0)


def test_filter_drops_low_scoring_rows_and_preserves_the_rest(spark, model):
    valid_rows = [(1, generate_language_text(5, Random(4)))] * 2 + [
        (None, generate_language_text(6, Random(4), 1))
    ]
    docs = documents(
        spark, [*valid_rows, (2, None), (3, "404"), (4, "совсем другой язык")]
    )
    assert_same_rows(
        filter_by_language_score(docs, model), documents(spark, valid_rows)
    )


def test_small_training_set_passes_its_own_filter(spark):
    docs = table(
        spark,
        [("en", "The quick brown fox"), ("de", "Zwölf Boxkämpfer jagen")],
        LABELLED_SCHEMA,
    )
    assert_same_rows(filter_by_language_score(docs, train_language_model(docs)), docs)


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(table(spark, [(None, "text")], LABELLED_SCHEMA))
    predictions_df = identify_languages(documents(spark, [(1, "text")]), empty_model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def extract_char_ngrams(text):
    padded_words = [f" {word} ".encode() for word in words(text)]
    return [
        w[n : n + size]
        for w in padded_words
        for size in (3, 5)
        for n in range(len(w) - size + 1)
    ]


def test_predictions_match_exact_ngram_sets(spark):
    rng = Random(5)
    rows = [(f"l{n % 4}", generate_language_text(n % 4, rng, 10)) for n in range(80)]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    corpora = (
        " ".join(text for label, text in rows if label == lang)
        for lang in model.languages
    )
    counts = [Counter(extract_char_ngrams(text)) for text in corpora]
    frequencies = [
        Counter({gram: n / counter.total() for gram, n in counter.items()})
        for counter in counts
    ]
    profiles = [
        {g for g in freqs if freqs[g] >= 0.3 * max(f[g] for f in frequencies)}
        for freqs in frequencies
    ]

    texts = [
        f"{generate_language_text(n % 4, rng, 20)} {generate_language_text(n % 7, rng, 9)}"
        for n in range(100)
    ]
    expected = np.array(
        [
            [
                np.mean([g in profile for g in extract_char_ngrams(t)])
                for profile in profiles
            ]
            for t in texts
        ]
    )
    assert model.coverage(pa.array(texts)) == pytest.approx(expected, abs=0.01)
    predicted = model.predict(pa.array(texts)).field("lang_pred").to_pylist()
    assert predicted == [model.languages[best] for best in expected.argmax(axis=1)]


def test_breaks_ties_by_row_count_then_language_name(spark):
    rows = [("a", "tie"), *[("c", "tie"), ("b", "tie")] * 2]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert model.predict(pa.array(["tie"])).to_pylist() == [
        {"lang_pred": "b", "score": 1.0}
    ]


def test_learns_language_dominated_by_duplicates(spark):
    rng = Random(6)
    duplicates = [("l1", generate_language_text(1, rng)) for _ in range(5)] * 4_000
    docs = table(
        spark,
        duplicates + [("l2", generate_language_text(2, rng)) for _ in range(200)],
        LABELLED_SCHEMA,
    )
    assert (
        filter_by_language_score(
            docs, train_language_model(docs, texts_per_language=20)
        ).count()
        == 20_200
    )


def test_unlabelled_corpus_is_not_filtered(spark, caplog):
    docs = table(
        spark, [(None, "some text"), (None, "404"), ("en", None)], LABELLED_SCHEMA
    )
    assert_same_rows(filter_languages(spark, docs, "unused"), docs)
    assert "no document is rejected" in caplog.text
