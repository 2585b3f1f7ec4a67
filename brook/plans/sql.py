"""Helpers for the reference SQL (DuckDB dialect) kept beside the jobs."""

from __future__ import annotations


def utc_naive(sql: str, columns: list[str]) -> str:
    """Return ``sql`` with the given TIMESTAMPTZ columns as plain UTC timestamps,
    the form Spark returns with a UTC session."""
    repl = ", ".join(f"timezone('UTC', \"{c}\") AS \"{c}\"" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM ({sql})"
