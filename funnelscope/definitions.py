"""Reference implementations of the jobs in plain DuckDB SQL.

The `.sql` file next to a job expresses the same logic as its Spark code as directly as possible,
without regard for scalability. It serves as the job's specification, and the tests compare the job
against it. The files expect the warehouse tables as views and share the CTEs in `definitions.sql`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_defined_jobs() -> list[str]:
    return sorted(_find_sql_files())


def get_job_sql(job_name: str) -> str:
    """Return a self-contained query that computes a job's result with its default settings."""
    return with_shared_ctes(_find_sql_files()[job_name].read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    shared_ctes = (_PACKAGE_DIR / "definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/**/*.sql")}
