"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each expression with its keyword."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnLike) -> Column:
    """Build a struct with the keywords as field names."""
    return F.struct(*alias_columns(**fields))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so that they are evaluated once per row.

    Spark pushes a filter below a projection by inlining the projected expression everywhere the
    filter references it. A generator acts as a barrier to this predicate pushdown.
    """
    return F.inline(F.array(record(**columns)))


def lookup(mapping: Mapping, key: ColumnLike) -> Column:
    """Look up a column in a small literal map, returning null for missing keys."""
    return F.try_element_at(
        F.create_map(*map(_cached_literal, chain(*mapping.items()))), key
    )


def is_in(value: ColumnLike, choices: Iterable) -> Column:
    return as_column(value).isin(*map(_cached_literal, choices))


def null_if_empty(text: ColumnLike) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null if no row contributes."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


@lru_cache(maxsize=4_096, typed=True)
def _cached_literal(value: str | int) -> Column:
    """Return a cached literal. Creating one takes several JVM calls, and values repeat often."""
    return F.lit(value)
