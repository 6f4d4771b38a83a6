"""Reference DuckDB queries that define each report's or job's output independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(query: Callable) -> str:
    """Read the reference SQL from ``sql/<function name>.sql`` next to the function's module.

    The SQL refers to the input tables by name and assumes the function's default parameters.
    """
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8")
