"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
over the input tables registered as views under their table names.  Tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL for job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
