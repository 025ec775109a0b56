"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exports compress about 20x, so base broadcast joins on runtime statistics rather than file size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # For the same reason, a shuffle partition with a small compressed size still warrants its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use sort aggregation on rows already sorted by a window, to avoid hashing and re-sorting them.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads and micro-batches repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and a projection of all export columns can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds classes to a session. Isolated sessions query the driver for every class used in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after each stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in a task allocates its own initial memory page, up to 64 MiB by default.
    "spark.buffer.pageSize": "4m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "loadbay", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource sizing come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
