"""Detect a file's layout and column positions from its header, given as an array of fields."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    size,
    transform,
    when,
)

from loadbay.functions import as_column, string_array_literal
from loadbay.layouts import EXPORT_HEADERS, Layout


def match_layout_exact(header: Column | str, layouts: Sequence[Layout]) -> Column:
    """Return the name of the layout with exactly these headers in this order; null if none matches."""
    return coalesce(
        *(
            when(
                as_column(header) == string_array_literal(layout.headers.values()),
                layout.name,
            )
            for layout in layouts
        )
    )


def match_layout_by_names(header: Column | str, layouts: Sequence[Layout]) -> Column:
    """Return the name of the first layout with all headers present; null if none matches or a column is ambiguous."""
    matched = coalesce(
        *(
            when(size(missing_headers(header, layout)) == 0, layout.name)
            for layout in layouts
        )
    )
    return when(size(duplicate_headers(header)) == 0, matched)


def missing_headers(header: Column | str, layout: Layout) -> Column:
    """Return the ``layout`` headers missing from ``header`` (all if it is null). Case- and whitespace-sensitive."""
    return array_except(
        string_array_literal(layout.headers.values()), coalesce(header, array())
    )


def duplicate_headers(header: Column | str) -> Column:
    """Return the export headers that appear more than once. Other headers may repeat, since they are not read."""
    return F.filter(
        string_array_literal(EXPORT_HEADERS.values()),
        lambda name: size(header) - size(array_remove(header, name)) > 1,
    )


def column_indices(header: Column | str, names: Iterable[str]) -> Column:
    """Return the zero-based index in ``header`` of each of the ``names``, or -1 if it is missing."""
    return transform(
        string_array_literal(names),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )
