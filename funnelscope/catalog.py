"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from itertools import groupby

from pyspark.sql import DataFrame

from funnelscope import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return the functions in `plans` and `streaming` that take `(spark, source, ...)`, by name."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "source"]:
                    registry[name] = member
    return registry


def get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def format_job_catalog() -> str:
    """Format a listing of all jobs and their summaries, grouped by module."""
    lines = []
    for module, module_jobs in groupby(jobs().values(), inspect.getmodule):
        lines += [
            "",
            get_doc_summary(module),
            *(f"  {job.__name__:<29}{get_doc_summary(job)}" for job in module_jobs),
        ]
    return "\n".join(lines)
