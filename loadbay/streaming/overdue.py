"""Detect overdue exports by combining the file arrival and ledger streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.clock import HOUR_MICROS
from loadbay.functions.file_names import is_export
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.sinks.store import KeyFilter, Load, Table
from loadbay.streaming.runner import start_load_query

FILE_EVENTS = Table(
    "file_events",
    "source_file string, arrived_at timestamp, processed_at timestamp",
    key=("source_file", "arrived_at", "processed_at"),
)
FILE_STATUS = Table(
    "file_status", f"{FILE_EVENTS.schema}, status string", key=("source_file",)
)


def track_overdue_files(
    arrivals: DataFrame,
    ledger: DataFrame,
    store_dir: str,
    interval: str | None = None,
    due_hours: int = 1,
) -> StreamingQuery:
    """Track each export's status: ``on_time``, ``late`` or ``unprocessed``.

    Either stream may report a file first. Ledger entries dated before the file's arrival are ignored.
    """
    events = (
        arrivals.filter(is_export("source_file"))
        .select("source_file", "arrived_at")
        .unionByName(
            ledger.select("source_file", "processed_at"), allowMissingColumns=True
        )
    )
    return start_load_query(
        events, store_dir, partial(_update_status, due_hours=due_hours), interval
    )


def _update_status(batch: DataFrame, load: Load, due_hours: int) -> None:
    new_events = load.upsert(FILE_EVENTS, batch.distinct())
    events = load.after.current(FILE_EVENTS, KeyFilter(new_events, "source_file"))
    arrivals = prepare_lookup_table(
        events.groupBy("source_file")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .dropna()
    )
    files = (
        events.drop("arrived_at")
        .join(arrivals, "source_file")
        .groupBy("source_file", "arrived_at")
        .agg(
            expr(
                "min(if(processed_at >= arrived_at, processed_at, NULL)) AS processed_at"
            )
        )
    )
    status = f"""CASE WHEN processed_at IS NULL THEN 'unprocessed'
                      WHEN unix_micros(processed_at) - unix_micros(arrived_at) > {due_hours * HOUR_MICROS}
                      THEN 'late' ELSE 'on_time' END"""
    load.upsert(FILE_STATUS, files.withColumn("status", expr(status)))
