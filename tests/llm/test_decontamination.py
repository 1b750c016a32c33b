"""Compare the prefix-filtered join with a brute-force window scan. Benchmark items are synthetic."""

import math
from random import Random

import pytest

from funnelscope.llm import decontamination
from funnelscope.llm.decontamination import (
    DEFAULT_CONTAMINATION_RULE,
    ContaminationRule,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, table, words
from tests.support.compare import assert_same_rows, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def occurrences(text, items, rule=DEFAULT_CONTAMINATION_RULE):
    doc_words, matches = words(text), set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        vocabulary = set(item_words)
        for doc_start in range(len(doc_words) - window_size + 1):
            window = doc_words[doc_start : doc_start + window_size]
            for item_start in range(
                0
                if vocabulary.isdisjoint(window)
                else len(item_words) - window_size + 1
            ):
                n_matching = sum(
                    window[n : n + shingle_size]
                    == item_words[item_start + n : item_start + n + shingle_size]
                    for n in offsets
                )
                if n_matching >= math.ceil(rule.containment * len(offsets)):
                    matches.add((item_id, doc_start, window_size))
    return matches


def reference_contamination_report(rows, items):
    for doc_id, text in rows:
        matches, n_words = occurrences(text, items), len(words(text))
        n_matched_words = len(
            {start + n for _, start, length in matches for n in range(length)}
        )
        item_ids = [
            item_id
            for (item_id,) in collect_sorted_tuples([*{row[:1] for row in matches}])
        ]
        yield doc_id, n_words, n_matched_words, item_ids, n_matched_words > 0 and 20 * n_matched_words >= n_words


@pytest.fixture(scope="module")
def case():
    rng = Random(1)
    boilerplate = random_text(rng, 14)
    texts = [random_text(rng, n) for n in (1, 3, 5, 12, 13, 14, 40)] + [
        "ho " * 20,
        "",
        None,
    ]
    texts += [f"{boilerplate} {random_text(rng, 9)}" for _ in range(3)]
    items = [
        *enumerate(texts),
        (6, texts[6]),
        (6, random_text(rng, 15)),
        (None, random_text(rng, 13)),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (500, f"{random_text(rng, 30_000)} {texts[6]}"),
        (501, boilerplate),
    ]
    rows += [
        (502, f"{texts[4]} {random_text(rng, 247)}"),
        (503, f"{texts[4]} {random_text(rng, 248)}"),
    ]
    for doc_id in range(90):
        leaked_words = words(items[doc_id % len(items)][1])[rng.randrange(3) :]
        parts = (
            random_text(rng, rng.randrange(3)),
            ", ".join(leaked_words).upper(),
            random_text(rng, doc_id),
        )
        rows.append((doc_id // 2, " ".join(parts * rng.randint(1, 2))))
    rows += [(doc_id, texts[3]) for doc_id in range(1_000, 1_100)]
    return [*rows, *rows[-5:], (None, texts[5])], items


def test_report_matches_brute_force(spark, case):
    rows, items = case
    report_df = decontamination.build_contamination_report(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(report_df, list(reference_contamination_report(rows, items)))
    assert collect_sorted_tuples(
        report_df.filter("doc_id IN (502, 503)"), "n_words", "contaminated"
    ) == [
        (260, True),
        (261, False),
    ]


def test_drops_only_contaminated_rows(large_scale, case):
    rows, items = case
    docs_df = documents(large_scale, rows)
    clean_df = decontamination.drop_contaminated(
        docs_df, table(large_scale, items, ITEMS_SCHEMA)
    )
    expected = [
        row
        for row, report_row in zip(
            rows, reference_contamination_report(rows, items), strict=True
        )
        if not report_row[-1]
    ]
    assert_same_rows(clean_df, documents(large_scale, expected))


def test_longer_prefix_finds_all_partially_contained_windows(spark):
    rng = Random(2)
    rule = ContaminationRule(window_words=9, shingle_words=2, containment=0.75)
    rows, items = (
        [(n, " ".join(rng.choices("abc", k=2 * n))) for n in range(count)]
        for count in (40, 9)
    )
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    matches_df = decontamination.find_occurrences(
        documents(spark, rows), benchmark_df, rule
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in occurrences(text, items, rule)
    ]
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_inputs(spark, rows, items):
    report_df = decontamination.build_contamination_report(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(report_df, list(reference_contamination_report(rows, items)))
