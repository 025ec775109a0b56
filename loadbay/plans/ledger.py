"""Reconcile available files with the ledger of processed files. Paths must match exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct


def find_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each ``source_file`` in ``files`` that has no ledger entry."""
    return (
        files.select("source_file").distinct().exceptAll(ledger.select("source_file"))
    )


def get_ledger_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each file's status (``pending``, ``done``, ``repeated`` or ``gone``) and delay until first processed."""
    arrivals_df = files.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    runs_df = ledger.groupBy("source_file").agg(
        F.min("processed_at").alias("first_processed_at"),
        countDistinct("processed_at").alias("n_runs"),
    )
    return arrivals_df.join(runs_df, "source_file", "full").selectExpr(
        "source_file",
        """CASE WHEN arrived_at IS NULL THEN 'gone'
                WHEN n_runs IS NULL THEN 'pending'
                WHEN n_runs = 1 THEN 'done'
                ELSE 'repeated' END AS status""",
        "arrived_at",
        "first_processed_at",
        "coalesce(n_runs, 0) AS n_runs",
        "unix_seconds(first_processed_at) - unix_seconds(arrived_at) AS wait_seconds",
    )
