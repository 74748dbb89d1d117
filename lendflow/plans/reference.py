"""Reference SQL of the queries whose result plain SQL states exactly.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name, over the input tables registered as views under their table names
(app_messages, loan_applications, model_snapshots, batch_metrics, orders, ...).
It is written for DuckDB and used to test the Spark implementations.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
