"""Backfill a streaming job from historical data.

Rows are replayed unchanged in batches. After each batch is delivered, the job starts, processes the available
data and stops, exactly as it does under a scheduler.
"""

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.jobs.backfill import split_into_batches
from loadbay.sinks.store import Store
from loadbay.sources.archive import restore_folder
from loadbay.workspace import new_folder_path

# Replay input is read once in full, so dictionary encoding and statistics (half the write cost) have no benefit.
_INBOX_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def replay_tables(job: Callable[..., StreamingQuery], **tables: DataFrame) -> Store:
    """Run ``job(*streams, store_dir)`` against a new store. Each keyword names its table's timestamp column."""
    spark = next(iter(tables.values())).sparkSession
    folder = new_folder_path(spark, "replay")
    input_dirs = [f"{folder}/by_{time_column}" for time_column in tables]
    for batches in zip_longest(
        *(split_into_batches(df, time_column) for time_column, df in tables.items())
    ):
        for input_dir, batch in zip(input_dirs, batches):
            if batch is not None:
                batch.write.mode("append").options(**_INBOX_OPTIONS).parquet(input_dir)
        streams = (
            spark.readStream.schema(df.schema).parquet(path)
            for path, df in zip(input_dirs, tables.values())
        )
        job(*streams, f"{folder}/store").awaitTermination()
    return Store(spark, f"{folder}/store")


def replay_archive(job: Callable[..., StreamingQuery], archive: DataFrame) -> Store:
    """Run ``job(spark, input_dir, store_dir)`` against a new store, restoring the archived files in batches."""
    spark = archive.sparkSession
    folder = new_folder_path(spark, "replay")
    for batch in split_into_batches(archive, "arrived_at"):
        restore_folder(batch, f"{folder}/drop")
        job(spark, f"{folder}/drop", f"{folder}/store").awaitTermination()
    return Store(spark, f"{folder}/store")
