"""Fault injection: fail a job after it writes data but before it writes the commit marker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from funnelscope.sinks.markers import MarkerStore


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at the `number`-th commit (1-based) and assert that the block raises it."""
    original_add = MarkerStore.add
    commit_counter = count(1)

    def add_or_fail(markers: MarkerStore, name: str) -> None:
        if next(commit_counter) == number:
            raise RuntimeError("stopped by the test")
        original_add(markers, name)

    with patch.object(MarkerStore, "add", add_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield
