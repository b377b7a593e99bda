"""The jobs bound to the input tables of one folder.

Each public function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns its result as a DataFrame. Reference SQL for many of the
jobs sits in ``sql/``, one file per job, written for DuckDB over the same tables;
the test suite compares both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text of a job."""
    return (SQL_DIR / f"{name}.sql").read_text()
