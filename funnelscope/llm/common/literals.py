"""Embed nested config values as query plan literals, without running Python on the executors."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a literal of type `schema`. The optimizer parses it once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
