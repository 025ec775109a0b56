"""Read null statistics from Parquet footers without scanning any rows."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import literal
from loadbay.operators.columns import ValueCounts, drop_incomplete_columns

# Aggregate pushdown requires the DataSource V2 Parquet reader, which is not the default.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def read_with_aggregate_pushdown(spark: SparkSession, path: str) -> DataFrame:
    """Read the table in a separate session that computes unfiltered count, min and max from the footers."""
    session = spark.newSession()
    fs_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("fs.")
    }
    for name, value in (fs_settings | _AGGREGATE_PUSHDOWN_SETTINGS).items():
        session.conf.set(name, value)
    return session.read.parquet(literal(path))


def read_value_counts(spark: SparkSession, path: str) -> ValueCounts:
    """Return a table's value counts, falling back to a full scan if a file lacks statistics or a column."""
    try:
        return ValueCounts.of(read_with_aggregate_pushdown(spark, path))
    except (PySparkException, Py4JJavaError):
        # Errors unrelated to pushdown are raised again by the fallback scan.
        return ValueCounts.of(spark.read.parquet(literal(path)))


def read_complete_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read only the columns that contain no nulls. The others are pruned from the scan."""
    return drop_incomplete_columns(
        spark.read.parquet(literal(path)), read_value_counts(spark, path)
    )
