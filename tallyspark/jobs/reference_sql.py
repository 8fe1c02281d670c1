"""Reference SQL of the relational jobs, one ``sql/<job>.sql`` file per job.

Each file states in plain (DuckDB-dialect) SQL what its job returns, written
in the literal form -- self-joins, repeated distinct counts, correlated
EXISTS -- against tables registered under their raw names.  Tests run the
job on Spark and the SQL on DuckDB and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
