"""Versioned Parquet tables that are fully refreshed on each job run.

A run writes a new version to ``tables/<name>/v<n>``, and readers use the latest complete one. A table is therefore
replaced atomically, and a failed run leaves the previous version readable. Nothing is ever deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import Location, literal

# Partition folder names for a bucketed table's bucket count and bucket id. Neither is part of the table's schema.
N_BUCKETS, BUCKET = "_buckets", "_bucket"

_COMPLETE_MARKER = "_COMPLETE"


def save_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``rows`` as a new version that replaces the named table, and read them back."""
    with new_version(rows.sparkSession, output_dir, name) as path:
        return write_parquet(rows, path)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder, and read them back."""
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


@contextmanager
def new_version(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield the path for a table's next version, which is marked complete only if the block succeeds."""
    folder = f"{output_dir}/tables/{name}"
    path = f"{folder}/v{max(_list_versions(spark, folder), default=0) + 1}"
    yield path
    Location(spark, f"{path}/{_COMPLETE_MARKER}").touch()


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest complete version of the table."""
    return spark.read.parquet(
        literal(get_current_version_path(spark, output_dir, name))
    ).drop(N_BUCKETS, BUCKET)


def get_current_version_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the latest complete version, which is the one ``read_table`` reads."""
    if not (path := _find_latest_complete_path(spark, output_dir, name)):
        raise FileNotFoundError(
            f"No run has finished the table {name} in {output_dir}."
        )
    return path


def has_table(spark: SparkSession, output_dir: str, name: str) -> bool:
    return _find_latest_complete_path(spark, output_dir, name) is not None


def _find_latest_complete_path(
    spark: SparkSession, output_dir: str, name: str
) -> str | None:
    folder = f"{output_dir}/tables/{name}"
    paths = (
        f"{folder}/v{version}"
        for version in sorted(_list_versions(spark, folder), reverse=True)
    )
    return next(
        (
            path
            for path in paths
            if Location(spark, f"{path}/{_COMPLETE_MARKER}").exists()
        ),
        None,
    )


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name[1:])
        for name in Location(spark, folder).names()
        if name[0] == "v" and name[1:].isdecimal()
    ]
