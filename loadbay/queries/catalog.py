"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.queries import (
    assortment,
    audits,
    dispatch,
    estimates,
    file_steps,
    inspection,
    loading,
    logistics,
    manifest_steps,
    note_steps,
    pick_steps,
    recipients,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    dispatch,
    loading,
    inspection,
    audits,
    logistics,
    assortment,
    recipients,
    estimates,
    stored,
    streams,
    file_steps,
    pick_steps,
    manifest_steps,
    note_steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
