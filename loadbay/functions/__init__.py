"""Column expressions built from native Spark functions, with no Python UDFs."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, from_json, lit


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return f"`{name.replace('`', '``')}`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into every filter."""
    return explode_outer(array(expr))
