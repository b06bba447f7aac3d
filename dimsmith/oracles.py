"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside a job's module computes, in DuckDB over the
source tables registered as views under their names, what that job returns.
Tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted((_HERE / "plans").glob("*.sql"))}


def all_sql() -> dict[str, str]:
    return {name: p.read_text(encoding="utf-8") for name, p in sql_files().items()}
