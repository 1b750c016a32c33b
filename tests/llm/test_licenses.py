"""Tests for license detection, using a naive phrase search and edited license notices."""

from random import Random

import pytest

from funnelscope.llm.license_texts import LICENSE_TEMPLATES, LicenseTemplate
from funnelscope.llm.licenses import Scan, find_licenses, summarize_licenses
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, words
from tests.support.compare import assert_same_rows, collect_sorted_tuples

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_NOTICE_WORDS = words(
    next(template.text for template in LICENSE_TEMPLATES if template.label == "bsd")
)


def reference_phrase_matches(doc_id, text):
    doc_words = words(text)
    matches = [
        (pos, label)
        for pos in range(len(doc_words))
        for phrase, label in LICENSE_PHRASES.items()
        if doc_words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    bounds = min(positions, default=None), max(positions, default=None)
    return doc_id, len(doc_words), len(matches), *bounds, ",".join(labels)


def test_finds_all_phrase_occurrences(large_scale):
    rng = Random(1)
    fragments = (
        "MIT mit MİT Apache License license licenses general Public - \n é _ x".split(
            " "
        )
    )
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(200)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *rows[:5],
        (3, "mit license"),
        (None, "GNU General_Public\nLicense"),
    ]
    rows += [
        (300, "mit license " * 2_000),
        (301, random_text(rng, 50_000) + " Apache License"),
    ]
    actual = summarize_licenses(find_licenses(documents(large_scale, rows))).collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_phrase_matches(*row) for row in rows]
    )
    for row in actual:
        assert (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    n = len(BSD_NOTICE_WORDS)
    variants = {
        "intact": (BSD_NOTICE_WORDS, [(2, n, 1.0)]),
        "twice": (BSD_NOTICE_WORDS * 2, [(2, n, 1.0), (2 + n, n, 1.0)]),
        "words put in": (
            [*BSD_NOTICE_WORDS[:8], "kindly", "also", *BSD_NOTICE_WORDS[8:]],
            [(2, n + 2, 1 - 2 / n)],
        ),
        "word left out": (
            BSD_NOTICE_WORDS[:10] + BSD_NOTICE_WORDS[11:],
            [(2, n - 1, 1 - 1 / n)],
        ),
        "close edits": (
            [
                *BSD_NOTICE_WORDS[:5],
                "x",
                BSD_NOTICE_WORDS[6],
                "y",
                *BSD_NOTICE_WORDS[8:],
            ],
            [(2, n, 1 - 2 / n)],
        ),
        "stutter before": (
            BSD_NOTICE_WORDS[9:12] * 50 + BSD_NOTICE_WORDS,
            [(152, n, 1.0)],
        ),
        "half": (BSD_NOTICE_WORDS[: n // 2], []),
        "halves swapped": (BSD_NOTICE_WORDS[n // 2 :] + BSD_NOTICE_WORDS[: n // 2], []),
        "torn apart": (
            [*BSD_NOTICE_WORDS[:10], *["filler"] * 30, *BSD_NOTICE_WORDS[10:]],
            [],
        ),
    }
    rows = list(
        enumerate(
            " ".join(["See", "here:", *notice_words, "end"])
            for notice_words, _ in variants.values()
        )
    )
    actual = sorted(find_licenses(documents(spark, rows)).collect())
    for row, (name, (_, expected)) in zip(actual, variants.items(), strict=True):
        spans = [(span.first_word, span.n_words, span.similarity) for span in row.spans]
        assert spans == expected and all(
            span.label == "bsd" for span in row.spans
        ), name


def min_span_edit_distance(template_words, text_words):
    """Return the minimum word-level edit distance between a template and any span of a text."""
    costs = [0] * (len(text_words) + 1)
    for i, template_word in enumerate(template_words, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[j] + (template_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def test_single_edit_similarity_matches_exhaustive_search(spark):
    texts = []
    for notice_words in (
        words(template.text) for template in LICENSE_TEMPLATES if not template.is_phrase
    ):
        for pos, word in enumerate(notice_words):
            for replacement in (["other"], [], ["more", word]):
                texts.append(
                    [
                        "see",
                        "here",
                        *notice_words[:pos],
                        *replacement,
                        *notice_words[pos + 1 :],
                        "end",
                    ]
                )
    matches_df = find_licenses(documents(spark, list(enumerate(map(" ".join, texts)))))
    for row, text in zip(sorted(matches_df.collect()), texts, strict=True):
        expected = set()
        for label, notice, is_phrase, required_phrases in LICENSE_TEMPLATES:
            similarity = 1 - min_span_edit_distance(words(notice), text) / len(
                words(notice)
            )
            has_required = not any(
                min_span_edit_distance(words(phrase), text)
                for phrase in required_phrases
            )
            if has_required and similarity >= (1 if is_phrase else 0.82):
                expected.add((label, similarity))
        assert {(span.label, span.similarity) for span in row.spans} == expected, text


def test_different_license_name_or_version_is_not_mislabelled(spark):
    notice = (
        "This Source Code Form is subject to the terms of the {} Public License, v. {}."
    )
    expected_labels = {
        notice.format("Mozilla", "2.0"): "mpl-2.0",
        notice.format("Mozilla", "1.1"): "",
        notice.format("Eclipse", "2.0"): "epl",
        "Licensed under the Apache License, Version 1.0": "apache",
        "GNU Lesser General Public License version 2.1": "gpl,lgpl",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
        "CC BY-ND 4.0": "cc-by-nd-4.0",
        "CC BY-NC-ND 3.0": "",
    }
    summary_df = summarize_licenses(
        find_licenses(documents(spark, list(enumerate(expected_labels))))
    )
    assert collect_sorted_tuples(summary_df, "doc_id", "labels") == list(
        enumerate(expected_labels.values())
    )


def test_notice_labels_extend_base_phrase_labels(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. All rights reserved."),
        (2, "Shared under CC BY-NC 4.0."),
        (3, "Nothing of the kind."),
    ]
    summary_df = summarize_licenses(find_licenses(documents(spark, rows)))
    assert collect_sorted_tuples(
        summary_df, "doc_id", "base_labels", "labels", "score"
    ) == [
        (1, "apache", "all-rights-reserved,apache,apache-2.0", 1.0),
        (2, "", "cc-by-nc-4.0", 1.0),
        (3, "", "", 0.0),
    ]


def test_handles_custom_templates_and_empty_input(spark):
    scan = Scan(
        [
            LicenseTemplate("one", "COPYLEFT", True),
            LicenseTemplate("echo", "la la la la", True),
        ]
    )
    (row,) = find_licenses(
        documents(spark, [(1, "la la la la la COPYLEFT")]), scan
    ).collect()
    assert [(s.first_word, s.label) for s in row.spans] == [
        (0, "echo"),
        (1, "echo"),
        (5, "one"),
    ]
    assert summarize_licenses(find_licenses(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="templates"):
        Scan([LicenseTemplate("none", "...")])
