"""Equivalent DuckDB SQL for some of the queries, run over the input tables as a reference in tests."""

from pathlib import Path


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL for the named query."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
