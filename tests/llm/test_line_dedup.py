"""Tests for line deduplication against a pure-Python reference. All texts are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import duckdb
import pytest

from funnelscope.llm.line_dedup import LineDedupRule, drop_repeated_lines
from funnelscope.llm.queries import (
    WITHOUT_REPEATED_LINES_SQL,
    documents_without_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_query_plan,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import read_rows

FOOTER = "Subscribe to our newsletter"
COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def reference_line_dedup(rows, min_chars=20, min_documents=3, keep_one=True):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_drop(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < min_chars or len(doc_ids) < min_documents:
            return False
        return not (keep_one and doc_id == max(doc_ids - {None}))

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [line for line in lines if not should_drop(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return result


def test_keeps_repeated_footer_only_in_highest_id_document(spark):
    rare_line = "This line stands in two documents"
    rows = [
        (1, f"first\n  {FOOTER.upper()}\r\n{rare_line}\n{rare_line}\nHome"),
        (2, FOOTER),
        (3, f"{FOOTER}\nHome\n{FOOTER}\n"),
        (4, f"Home\n{rare_line}"),
    ]
    assert collect_sorted_tuples(
        drop_repeated_lines(documents(spark, rows)), *COLUMNS
    ) == [
        (1, f"first\n{rare_line}\n{rare_line}\nHome", 5, 1),
        (2, "", 1, 1),
        (*rows[2], 4, 0),
        (*rows[3], 2, 0),
    ]


@pytest.mark.parametrize(
    "rule", [{}, {"min_chars": 1, "min_documents": 2, "keep_one": False}]
)
def test_random_and_edge_case_documents_match_reference(large_scale, rule):
    rng = Random(1)
    lines = [random_text(rng, rng.randrange(7)) for _ in range(150)]
    lines += ["É" * 20, "é" * 20, "𝒜" * 19, "𝒜" * 20]
    lines += [prefix + "x" * 19 for prefix in ("", "\xa0", "\x1c")]

    def randomize_case_and_padding(line):
        padding = rng.choices(["", "", " ", "\t\r", "\v\f"], k=2)
        return rng.choice([line, line.title()]).join(padding)

    rows = [
        (n, "\n".join(map(randomize_case_and_padding, rng.choices(lines, k=n % 9))))
        for n in range(-9, 120)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, *rows[:20], (None, rows[17][1]), (5, rows[26][1])]
    rows += [(200 + n, f"{n}\n{FOOTER}") for n in range(100)]
    result = drop_repeated_lines(documents(large_scale, rows), LineDedupRule(**rule))
    assert_same_rows(result.select(*COLUMNS), reference_line_dedup(rows, **rule))


def test_drops_repeated_lines_from_very_long_document(spark):
    rows = [
        (1, "".join(f"{FOOTER}\n{n}\n" for n in range(100_000))),
        (2, FOOTER),
        (3, FOOTER),
    ]
    result = drop_repeated_lines(documents(spark, rows))
    assert_same_rows(result.select(*COLUMNS), reference_line_dedup(rows))


def test_preserves_extra_columns_and_uses_no_python_udfs(spark, capsys):
    docs = documents(spark, [(n, FOOTER) for n in range(3)]).selectExpr(
        "*", "'old' AS n_lines"
    )
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert (
        collect_sorted_tuples(result, "n_lines", "key", "row", "lines")
        == [(1, "extra", "extra", "extra")] * 3
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(result, capsys))


def test_handles_empty_input_and_rejects_invalid_rule(large_scale):
    assert drop_repeated_lines(documents(large_scale, [])).isEmpty()
    with pytest.raises(ValueError):
        LineDedupRule(min_documents=1)


def test_sample_documents_match_reference_and_duckdb(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [
        (doc_id, *counts, sha256((text or "").encode()).hexdigest())
        for doc_id, text, *counts in reference_line_dedup(rows)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    actual = collect_sorted_tuples(documents_without_repeated_lines(spark, sample))
    assert_same_rows(actual, expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_same_rows(actual, conn.sql(WITHOUT_REPEATED_LINES_SQL).fetchall())
