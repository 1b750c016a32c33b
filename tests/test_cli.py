"""Tests for the command-line interface."""

import inspect
import json
from datetime import date

import pytest

from funnelscope import cli
from funnelscope.catalog import jobs


@pytest.fixture(scope="module")
def parse():
    return lambda *argv: cli.build_parser().parse_args(argv)


@pytest.mark.parametrize(
    "words",
    [
        ["rate_table_for_range", "w", "--from-months-ago", "1.5"],
        ["rate_table_from_csv", "w", "--clean-csv", "c", "--today", "today"],
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(parse, words):
    with pytest.raises(SystemExit):
        parse(*words)


def test_every_job_has_a_docstring():
    assert [name for name, job in jobs().items() if not inspect.getdoc(job)] == []
