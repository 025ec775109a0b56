"""Readers for the tables in a data folder, each stored at ``<data_dir>/<name>.parquet``.

Schemas are explicit, so reading a table triggers no schema inference job and streaming reads can reuse them.
"""

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import literal
from loadbay.layouts import AWB30, COMMON37, WAREHOUSE13, schema_of

_LINE_METADATA_SCHEMA = (
    "source_file string, line_seq bigint, exported_at timestamp, arrived_at timestamp"
)

SCHEMAS = {
    "order_lines": f"{_LINE_METADATA_SCHEMA}, {schema_of(COMMON37.columns)}",
    "warehouse_lines": f"{_LINE_METADATA_SCHEMA}, {schema_of(WAREHOUSE13.columns)}",
    "courier_lines": f"{_LINE_METADATA_SCHEMA}, {schema_of(AWB30.columns)}",
    "drop_files": "source_file string, arrived_at timestamp, content string",
    "backlog_files": "source_file string, arrived_at timestamp, content string",
    "processed_files": "source_file string, processed_at timestamp, run_id string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(literal(table_path(data_dir, name)))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines in the current 37-column export layout. ``line_seq`` orders the lines within a ``source_file``."""
    return _read(spark, data_dir, "order_lines")


def warehouse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines in the legacy 13-column export layout."""
    return _read(spark, data_dir, "warehouse_lines")


def read_lines_by_layout(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both order line tables, keyed by layout name."""
    return {
        COMMON37.name: order_lines(spark, data_dir),
        WAREHOUSE13.name: warehouse_lines(spark, data_dir),
    }


def courier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines exported directly in the courier layout, which has no order ID or product."""
    return _read(spark, data_dir, "courier_lines")


def drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop folder archive: one row per file with its full content."""
    return _read(spark, data_dir, "drop_files")


def backlog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of a second drop folder, with one very large backfill export and arbitrarily named files."""
    return _read(spark, data_dir, "backlog_files")


def processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of exports processed by previous runs."""
    return _read(spark, data_dir, "processed_files")
