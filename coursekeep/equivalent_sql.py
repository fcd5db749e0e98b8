"""Reference DuckDB queries used to validate the output of some jobs."""

from __future__ import annotations

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by job name. They query views named after the input tables."""
    sql_dirs = (
        files(package) / "sql"
        for package in ("coursekeep.plans", "coursekeep.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }
