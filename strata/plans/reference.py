"""DuckDB reference SQL stating what a job returns, one file per job in sql/, run over
the same tables registered as views under their names. Used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
