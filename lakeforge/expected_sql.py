"""Expected-result SQL (DuckDB dialect) that states what some queries return, used to test them.

Each query's SQL is the file named after it in ``plans/sql``; the telemetry
queries share the Bronze/Silver prelude in ``telemetry_prelude.sql`` and the
listing queries the unwrapped elements of ``listed_prelude.sql``.  The
SQL reads the input tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PRELUDES = ("telemetry_prelude", "listed_prelude")


def _load(path: Path) -> str:
    text = path.read_text()
    for prelude in PRELUDES:
        if text.startswith(f"-- uses {prelude}"):
            return "WITH " + (SQL_DIR / f"{prelude}.sql").read_text() + text.split("\n", 1)[1]
    return text


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: _load(p) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in PRELUDES}
