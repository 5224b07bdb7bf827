"""DuckDB SQL that states what a job returns, one ``<name>.sql`` per job
beside this module.  Used by the tests to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def duckdb_statements() -> dict[str, str]:
    if not _HERE.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
