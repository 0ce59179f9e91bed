"""SQL statements of the result tables, one ``sql/<name>.sql`` file per result.

Each file states in plain DuckDB SQL what a job returns, over views named after
the input tables. The test suite runs it next to the Spark job and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
