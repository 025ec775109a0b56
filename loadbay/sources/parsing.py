"""Parse CSV records into typed order lines, with a rejection reason for each file or record that cannot be loaded.

Columns are resolved by header name, using a column mapping computed once per file.
A file's ``layout`` determines whether it is an order export; see ``Exports.by_header_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, when

from loadbay.functions import evaluate_once
from loadbay.functions.csv_text import select_fields, split_fields
from loadbay.functions.headers import column_indices, missing_headers, duplicate_headers
from loadbay.layouts import (
    COLUMN_TYPES,
    COMMON36,
    COMMON37,
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    MONEY_TYPE,
    ORDER_LAYOUTS,
    INTEGER_TYPE,
    Layout,
)
from loadbay.sources.records import UNREADABLE, Exports

BAD_HEADER = "bad_header"
OTHER_LAYOUT = "other_layout"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

REJECTION_COLUMNS = (
    "source_file",
    "record_no",
    "reason",
    "n_fields",
    "bad_column",
    "bad_value",
)
REJECTION_DETAILS = ("part_no", "content", "missing_headers", "repeated_headers")

# Patterns that non-empty numeric fields must match.
NUMBER_FORMATS = {
    INTEGER_TYPE: "-?[0-9]{1,16}",
    MONEY_TYPE: "-?[0-9]{1,16}([.][0-9]{1,2})?",
}


def split_record_fields(
    exports: Exports, is_used: Column, **header_exprs: Column
) -> DataFrame:
    """Split record 0 of every file, and all records of files matching ``is_used``, a header or layout predicate.

    Adds ``fields`` (still escaped) and ``fits_header``, which is true if the field count matches the header.
    """
    return (
        exports.entries(is_used=is_used, width=array_size("header"), **header_exprs)
        .filter("is_used OR record_no = 0")
        .withColumn("fields", evaluate_once(split_fields("text")))
        .withColumn("n_fields", coalesce("n_fields", array_size("fields")))
        .withColumn("fits_header", expr("n_fields = width"))
    )


def get_records_with_fields(
    exports: Exports, layouts: Sequence[Layout] = ORDER_LAYOUTS
) -> DataFrame:
    """Return the data records of files in ``layouts``, with their ``fields`` and the ``fits_header`` flag."""
    return split_record_fields(exports, _is_in_layouts(layouts)).filter("record_no > 0")


def parse_records(
    exports: Exports, layouts: Sequence[Layout] = ORDER_LAYOUTS, by_name: bool = False
) -> DataFrame:
    """Cast and validate the records of files in ``layouts`` in one pass. Every file also appears as record 0.

    ``reason`` is null for accepted rows and for non-CSV files. With ``by_name``, any file containing the 13
    warehouse columns is parsed, regardless of column order or extra columns.
    """
    if by_name:
        exports = exports.by_header_name()
        layouts = ORDER_LAYOUTS
    number_checks = " ".join(
        rf"WHEN cells[{i}] NOT RLIKE r'\A{NUMBER_FORMATS[data_type]}\z' THEN {i}"
        for i, data_type in enumerate(COLUMN_TYPES.values())
        if data_type in NUMBER_FORMATS
    )
    narrowest_layout = min(layouts, key=lambda layout: len(layout.columns))
    is_used = _is_in_layouts(layouts)
    validated = (
        split_record_fields(
            exports,
            is_used,
            places=column_indices("header", EXPORT_HEADERS.values()),
            missing_headers=when(~is_used, missing_headers("header", narrowest_layout)),
            repeated_headers=when(~is_used, duplicate_headers("header")),
        )
        .withColumn(
            "cells",
            evaluate_once(
                when(col("record_no") > 0, select_fields("fields", "places"))
            ),
        )
        .withColumn(
            "fault", expr(f"CASE WHEN NOT fits_header THEN NULL {number_checks} END")
        )
    )
    return validated.selectExpr(
        "source_file",
        "record_no",
        "layout",
        *(
            f"try_cast(cells[{i}] AS {COLUMN_TYPES[name]}) AS {name}"
            for i, name in enumerate(EXPORT_COLUMNS)
        ),
        f"""CASE WHEN layout IS NULL THEN NULL
                 WHEN layout = '{UNREADABLE}' THEN layout
                 WHEN NOT is_used THEN
                     if(layout IN {tuple(layout.name for layout in ORDER_LAYOUTS)}, '{OTHER_LAYOUT}', '{BAD_HEADER}')
                 WHEN NOT fits_header THEN '{FIELD_COUNT}'
                 WHEN fault IS NOT NULL THEN '{BAD_NUMBER}' END AS reason""",
        "if(record_no > 0, n_fields, NULL) AS n_fields",
        f"get(array{EXPORT_COLUMNS}, fault) AS bad_column",
        "get(cells, fault) AS bad_value",
        "part_no",
        "if(record_no = 0 OR fits_header AND fault IS NULL, NULL, text) AS content",
        "missing_headers",
        "repeated_headers",
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted records as order lines, using the record number as ``line_seq``."""
    return parsed.filter("reason IS NULL AND record_no > 0").selectExpr(
        "source_file", "record_no AS line_seq", "layout", *EXPORT_COLUMNS
    )


def filter_shippable_lines(lines: DataFrame) -> DataFrame:
    """Keep the accepted lines whose layout includes the courier columns."""
    return lines.filter(_is_in_layouts([COMMON37, COMMON36]))


def get_listed_files(parsed: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``layout`` for every file, including those that produced no lines."""
    return parsed.filter("record_no = 0").select("source_file", "layout")


def get_rejections(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their ``content``, plus a record 0 for each rejected CSV file.

    Rejected files report ``missing_headers`` and ``repeated_headers``; if both are empty, the columns were out of
    order or included extras. Each rejection has a row with ``part_no`` 0. Very long content continues in further rows.
    """
    return parsed.filter("reason IS NOT NULL").select(
        *REJECTION_COLUMNS, *REJECTION_DETAILS
    )


def _is_in_layouts(layouts: Sequence[Layout]) -> Column:
    return col("layout").isin([layout.name for layout in layouts])
