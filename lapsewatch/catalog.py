"""Look up built-in queries and their reference SQL by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_DIRS = [
    *sorted(path.parent for path in _PACKAGE.glob("plans/*/queries.py")),
    _PACKAGE / "streaming",
]
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the retention ``queries`` modules, keyed by name."""
    queries = {}
    for query_dir in _QUERY_DIRS:
        module = importlib.import_module(
            ".".join([*query_dir.relative_to(_PACKAGE.parent).parts, "queries"])
        )
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def load_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent.

    Reads ``sql/NAME.sql`` in the query's directory and recursively expands ``{{other}}`` includes as subqueries.
    """
    path = next(
        (
            path
            for query_dir in _QUERY_DIRS
            for path in query_dir.glob(f"sql/{name}.sql")
        ),
        None,
    )
    if path is None:
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_reference_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
