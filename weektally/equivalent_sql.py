"""Load the DuckDB reference SQL that defines a query's result independently of the Spark code."""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(query: Callable) -> str | None:
    """Read ``<function name>.sql`` from the query module's directory, or return None if missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
