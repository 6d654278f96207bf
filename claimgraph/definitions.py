"""Query discovery, and reference SQL definitions for queries whose result can be specified exactly.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. Its SQL definition lives in that
package's ``sql`` folder, written for DuckDB over the tables of a data folder. Tests compare the query against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "profiling",
    "runs",
    "graph",
    "spending",
    "screens",
    "search",
    "models",
    "streaming",
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries on the claims tables, keyed by name."""
    return discover_queries(
        *(import_module(f"claimgraph.{package}.queries") for package in _QUERY_PACKAGES)
    )


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
