"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file beside this module restates, in portable SQL over
the tables registered as views under their names, what the query of the same
name returns at the default clock (2024-12-31 23:59:59). Tests run it on an
independent engine and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
