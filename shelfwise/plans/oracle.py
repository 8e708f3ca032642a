"""Reference SQL of the queries, for checking them against an independent
engine (DuckDB) over the same raw tables registered as views by name.

Each query's SQL lives in ``sql/<query>.sql`` and is evaluated below the
shared cleansed-table definitions of ``sql/cleansed_tables.sql``.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from shelfwise.defaults import DEFAULT_AS_OF

SQL_DIR = Path(__file__).with_name("sql")
TRIM_SQL = "(chr(32) || chr(9) || chr(13) || chr(10))"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "cleansed_tables")


def reference_sql(name: str, as_of: date | None = None) -> str:
    """Full DuckDB SQL of query ``name`` for ``as_of``."""
    as_of = as_of or DEFAULT_AS_OF
    base = (SQL_DIR / "cleansed_tables.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in base.splitlines() if not ln.startswith("--")]
    text = "WITH " + "\n".join(lines) + "\nSELECT * FROM (\n" + body.strip().rstrip(";") + "\n)"
    return text.replace("{T}", TRIM_SQL).replace("{AS_OF}", f"DATE '{as_of.isoformat()}'")
