"""Shared helpers for queries that run a folder job."""

from pyspark.sql import SparkSession

from loadbay.sources import tables
from loadbay.sources.archive import restore_folder
from loadbay.workspace import new_folder_path

DEFAULT_RUN_ID = "1722470400"


def restore_shared_drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived drop folder into the shared folder and return its path."""
    drop_dir = new_folder_path(spark, "drop")
    restore_folder(tables.drop_files(spark, data_dir), drop_dir)
    return drop_dir
