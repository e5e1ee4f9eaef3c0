"""What the named queries compute, stated in plain DuckDB SQL. The tests compare the two.

A statement expects the input tables as views. `{{name}}` stands for the file `shared/name.sql`.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def get_query_sql(query: str) -> str:
    """The complete SQL of a named query."""
    return expand_sql_fragments(
        files(__name__).joinpath(f"{query}.sql").read_text(encoding="utf-8")
    )


def expand_sql_fragments(sql: str) -> str:
    """Fill in the shared parts of a statement."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda part: get_query_sql(f"shared/{part[1]}"), sql
    )
