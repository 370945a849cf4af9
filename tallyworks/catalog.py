"""Registry of the reports and jobs that can be run by name."""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tallyworks.jobs import (
    analyses,
    dashboards,
    feed,
    loads,
    orders,
    packs,
    payments,
    predictions,
    refresh,
    reviews,
)
from tallyworks.plans import fulfilment, quality, retention, sales
from tallyworks.streaming import replay

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Find the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in the modules."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


REPORTS = discover_queries(sales, retention, fulfilment, quality)
JOBS = discover_queries(
    *(loads, orders, payments, feed, analyses, dashboards, refresh),
    *(reviews, packs, predictions, replay),
)


def get_query_summary(query: Query) -> str:
    """Return the first line of a report's or job's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def get_sql_definition(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a report or job, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
