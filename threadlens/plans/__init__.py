"""Jobs over a folder of forum tables: each function takes ``(spark, tables_dir)``
and returns the job's result as a DataFrame. Jobs that must write tables or run
streams keep their files under the session's checkpoint folder.

Many jobs have a plain SQL statement of the same result beside them, in
``<job>.sql``, written for DuckDB over the tables registered as views under their
names. The SQL is a cross-check of the job, not how the job runs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result."""
    return (_HERE / f"{name}.sql").read_text()
