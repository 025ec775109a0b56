"""Infer a merged schema from CSV files with arbitrary layouts and conform their records to it.

Each file's columns are profiled, and the profiles are merged by exact header match. A column is numeric if nearly all
its values are numbers and none has a leading zero, which indicates a code. A single non-numeric quantity therefore
does not turn the column into text, and postal codes and phone numbers keep their leading zeros.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, posexplode, transform

from loadbay.functions import evaluate_once, string_array_literal
from loadbay.functions.csv_text import unescape
from loadbay.functions.headers import column_indices
from loadbay.layouts import MONEY_TYPE, STRING_TYPE, INTEGER_TYPE
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.sources.parsing import (
    BAD_HEADER,
    FIELD_COUNT,
    NUMBER_FORMATS,
    split_record_fields,
)
from loadbay.sources.records import UNREADABLE, Exports

LINEAGE_COLUMNS = ("source_file", "record_no")
SQL_TYPES = {"integer": INTEGER_TYPE, "decimal": MONEY_TYPE, "text": STRING_TYPE}

_NUMBER_PATTERN = rf"r'\A{NUMBER_FORMATS[MONEY_TYPE]}\z'"


@dataclass(frozen=True)
class InferredColumn:
    """A column of the merged schema. ``n_files`` counts the files that have both the column and data records.

    ``name`` equals ``header``, with a numeric suffix only on a collision. Names are case-insensitive, as in Spark.
    """

    header: str
    name: str
    column_type: str
    n_files: int


def parse_csv_entries(exports: Exports) -> DataFrame:
    """Parse each CSV file's header (record 0) and records into ``fields``, or set a rejection ``reason``.

    A valid header has at least two fields, none empty or duplicated. Repeated header rows are dropped.
    """
    has_valid_header = expr(
        "size(header) >= 2 AND size(array_except(header, array(''))) = size(header)"
    ).eqNullSafe(True)
    entries = split_record_fields(
        exports, has_valid_header, header=col("header")
    ).filter("layout IS NOT NULL")
    reason_sql = f"""CASE WHEN layout = '{UNREADABLE}' THEN layout WHEN NOT is_used THEN '{BAD_HEADER}'
                      WHEN NOT fits_header THEN '{FIELD_COUNT}' END"""
    return (
        entries.withColumn("cells", evaluate_once(transform("fields", unescape)))
        .filter("record_no = 0 OR cells != header")
        .withColumn("reason", expr(reason_sql))
        .withColumns(
            {
                "fields": expr("nvl2(reason, NULL, cells)"),
                "content": expr("nvl2(reason, text, NULL)"),
            }
        )
        .select(*LINEAGE_COLUMNS, "fields", "reason", "part_no", "content")
    )


def infer_columns(
    entries: DataFrame, min_numeric_ratio: float = 0.95, max_columns: int = 2000
) -> list[InferredColumn]:
    """Infer the merged schema from ``parse_csv_entries`` output, roughly preserving the files' column order.

    Only one row per column header is collected to the driver. Raises ``ValueError`` if there are more than
    ``max_columns``, which indicates that the files do not belong to the same dataset.
    """
    values_df = entries.filter("reason IS NULL").select(
        *LINEAGE_COLUMNS, posexplode("fields").alias("place", "value")
    )
    file_profiles_df = (
        values_df.filter("record_no > 0")
        .withColumn("is_number", expr(f"value != '' AND value RLIKE {_NUMBER_PATTERN}"))
        .groupBy("source_file", "place")
        .agg(
            expr("count_if(value != '') AS n_values"),
            expr("count_if(is_number) AS n_numbers"),
            expr("bool_or(is_number AND contains(value, '.')) AS has_point"),
            expr("bool_or(is_number AND value RLIKE '^0[0-9]') AS has_code"),
        )
    )
    ratio = Fraction(min_numeric_ratio).limit_denominator()
    column_type_sql = f"""CASE WHEN sum(n_numbers) = 0 OR bool_or(has_code)
                             OR sum(n_numbers) * {ratio.denominator} < sum(n_values) * {ratio.numerator} THEN 'text'
                           WHEN bool_or(has_point) THEN 'decimal' ELSE 'integer' END AS column_type"""
    merged_profiles = (
        file_profiles_df.join(
            values_df.filter("record_no = 0"), ["source_file", "place"]
        )
        .groupBy(col("value").alias("header"))
        .agg(
            expr(column_type_sql),
            F.count("*").alias("n_files"),
            F.max("place").alias("place"),
        )
        .orderBy("place", "header")
        .take(max_columns + 1)
    )
    if len(merged_profiles) > max_columns:
        raise ValueError(f"The files have more than {max_columns} different headers.")
    names = _deduplicate_column_names([row.header for row in merged_profiles])
    return [
        InferredColumn(row.header, name, row.column_type, row.n_files)
        for row, name in zip(merged_profiles, names)
    ]


def align_records(entries: DataFrame, columns: Sequence[InferredColumn]) -> DataFrame:
    """Return the valid records with ``cells`` ordered to match ``columns``, using a per-file column mapping.

    A cell is null if its field is empty or its file lacks the column.
    """
    valid_df = entries.filter("reason IS NULL")
    indices = column_indices("fields", (column.header for column in columns))
    mappings_df = prepare_lookup_table(
        valid_df.filter("record_no = 0").select("source_file", indices.alias("places"))
    )
    cells = expr("transform(places, place -> nullif(get(fields, place), ''))")
    return (
        valid_df.filter("record_no > 0")
        .join(mappings_df, "source_file")
        .select(*LINEAGE_COLUMNS, evaluate_once(cells).alias("cells"))
    )


def cast_records(aligned_df: DataFrame, columns: Sequence[InferredColumn]) -> DataFrame:
    """Cast each column to its inferred type, keeping its header as metadata. Invalid numeric values become null."""
    typed_cols = []
    for index, column in enumerate(columns):
        cell_sql = f"cells[{index}]"
        if column.column_type != "text":
            cell_sql = f"cast(if({cell_sql} RLIKE {_NUMBER_PATTERN}, {cell_sql}, NULL) AS {SQL_TYPES[column.column_type]})"
        typed_cols.append(
            expr(cell_sql).alias(column.name, metadata={"header": column.header})
        )
    return aligned_df.select(*LINEAGE_COLUMNS, *typed_cols)


def rejected_values(
    aligned_df: DataFrame, columns: Sequence[InferredColumn]
) -> DataFrame:
    """Return each ``value`` that ``cast_records`` replaces with null, with its file, record number and ``header``."""
    numeric_indices = ", ".join(
        str(index)
        for index, column in enumerate(columns)
        if column.column_type != "text"
    )
    invalid_indices = expr(
        f"filter(cast(array({numeric_indices}) AS array<int>), place -> cells[place] NOT RLIKE {_NUMBER_PATTERN})"
    )
    header = string_array_literal(column.header for column in columns)[col("place")]
    return aligned_df.withColumn("place", explode(invalid_indices)).select(
        *LINEAGE_COLUMNS, header.alias("header"), expr("cells[place] AS value")
    )


def _deduplicate_column_names(headers: Sequence[str]) -> list[str]:
    used_names, names = set(LINEAGE_COLUMNS), []
    for header in headers:
        candidates = (
            header if suffix == 1 else f"{header}_{suffix}" for suffix in count(1)
        )
        names.append(
            next(name for name in candidates if name.upper().lower() not in used_names)
        )
        used_names.add(names[-1].upper().lower())
    return names
