"""Oracle SQL of the named queries, for DuckDB over the same tables.

Each ``sql/<query>.sql`` states what its query returns in plain SQL; the
tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
