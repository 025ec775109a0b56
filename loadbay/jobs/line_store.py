"""Store order lines bucketed by order key, so the shuffle happens once on write instead of in every downstream job."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import Location, literal
from loadbay.layouts import ORDER_KEY
from loadbay.operators.repeats import get_short_group_limit
from loadbay.operators.sizing import split_by_group_size
from loadbay.plans.orders import filter_order_lines
from loadbay.plans.stored_lines import StoredLines
from loadbay.sinks.buckets import read_bucketed_table, write_bucketed_table
from loadbay.sinks.tables import get_current_version_path, new_version

LINES = "lines_by_order"


def store_lines(lines: DataFrame, output_dir: str) -> StoredLines:
    """Save all ``lines``, replacing the previous version.

    Large orders are stored separately to avoid bucket skew. Lines without an order id are also stored separately.
    """
    spark = lines.sparkSession
    small_orders, large_orders = split_by_group_size(
        filter_order_lines(lines), ORDER_KEY, get_short_group_limit(spark)
    )
    with new_version(spark, output_dir, LINES) as path:
        write_bucketed_table(small_orders, f"{path}/short", ORDER_KEY, lines.count())
        lines.filter("order_id IS NULL").write.parquet(f"{path}/loose")
        if large_orders is not None:
            large_orders.write.parquet(f"{path}/long")
    return open_lines(spark, output_dir)


def open_lines(spark: SparkSession, output_dir: str) -> StoredLines:
    """Read the lines saved by the current or an earlier Spark session."""
    path = get_current_version_path(spark, output_dir, LINES)
    large_orders = (
        spark.read.parquet(literal(f"{path}/long"))
        if Location(spark, f"{path}/long").exists()
        else None
    )
    orphans = spark.read.parquet(literal(f"{path}/loose"))
    return StoredLines(
        read_bucketed_table(spark, f"{path}/short", ORDER_KEY, orphans.schema),
        large_orders,
        orphans,
    )
