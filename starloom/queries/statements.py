"""Independent DuckDB SQL reference implementations of the queries, used to verify results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_TABLES = Path(__file__).with_name("common_tables.sql")


def read_query_sql(query: Callable) -> str:
    """Read the ``.sql`` file named after ``query`` from its directory and add the common tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_common_tables(sql_path.read_text(encoding="utf-8"))


def with_common_tables(statement: str) -> str:
    """Wrap a statement so it can use the typed feeds and other tables in ``common_tables.sql``."""
    return f"{_COMMON_TABLES.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
