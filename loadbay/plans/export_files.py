"""Profile the delivered export files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when

from loadbay.functions.file_names import file_name, parse_name_timestamp
from loadbay.layouts import KNOWN_LAYOUTS, ORDER_LAYOUTS
from loadbay.sources.parsing import get_records_with_fields
from loadbay.sources.records import Exports

# Ordered from narrowest to widest: each type can represent the values of those before it.
INFERRED_TYPES = ("empty", "integer", "float", "text")


def build_file_inventory(exports: Exports, file_sizes: DataFrame) -> DataFrame:
    """List each CSV file with its layout, record count, size from ``file_sizes`` and file name timestamp."""
    record_counts_df = exports.records.groupBy("source_file").agg(
        F.max("record_no").alias("n_records")
    )
    files = (
        exports.files.filter("layout IS NOT NULL")
        .join(file_sizes, "source_file", "left")
        .join(record_counts_df, "source_file", "left")
    )
    is_known_layout = col("layout").isin([layout.name for layout in KNOWN_LAYOUTS])
    return files.withColumn("file_name", file_name("source_file")).select(
        "source_file",
        "file_name",
        parse_name_timestamp("file_name").alias("named_at"),
        expr("bigint(coalesce(n_bytes, 0)) AS n_bytes"),
        "layout",
        when(is_known_layout, coalesce("n_records", lit(0))).alias("n_records"),
    )


def infer_column_types(exports: Exports) -> DataFrame:
    """Infer the type a spreadsheet would assign to each column of each order export.

    ``n_leading_zeros`` counts values, such as postal codes, that would lose leading zeros if read as numbers.
    """
    type_index_sql = r"""CASE WHEN value = '' THEN 0
                    WHEN value RLIKE r'\A *[+-]?[0-9]+ *\z' THEN 1
                    WHEN value RLIKE r'\A *[+-]?[0-9]+[.][0-9]+ *\z' THEN 2
                    ELSE 3 END"""
    column_stats_df = (
        get_records_with_fields(exports)
        .filter("fits_header")
        .select("source_file", posexplode("fields").alias("place", "value"))
        .filter("value != ''")
        .groupBy("source_file", "place")
        .agg(
            expr(f"max({type_index_sql}) AS kind"),
            expr("count(*) AS n_values"),
            expr(r"count_if(value RLIKE r'\A *0[0-9]+ *\z') AS n_leading_zeros"),
        )
    )
    layout_cases_sql = " ".join(
        f"WHEN '{layout.name}' THEN array{layout.columns}" for layout in ORDER_LAYOUTS
    )
    columns_df = exports.files.selectExpr(
        "source_file",
        f"posexplode(CASE layout {layout_cases_sql} END) AS (place, name)",
    )
    return columns_df.join(
        column_stats_df, ["source_file", "place"], "left"
    ).selectExpr(
        "source_file",
        "name AS column_name",
        f"array{INFERRED_TYPES}[coalesce(kind, 0)] AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_leading_zeros, 0) AS n_leading_zeros",
    )
