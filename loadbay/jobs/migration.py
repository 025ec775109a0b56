"""Migrate exports of every layout into one table with the current schema, partitioned by export day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from loadbay.functions.aggregates import total
from loadbay.functions.clock import utc_day
from loadbay.layouts import COLUMN_TYPES, EXPORT_COLUMNS, schema_of
from loadbay.operators.sizing import get_max_slice_rows, estimate_num_partitions
from loadbay.plans.orders import union_layouts
from loadbay.sinks.store import Store, Table

ALL_LINES = Table(
    "all_lines",
    "layout string, source_file string, line_seq bigint, exported_at timestamp, arrived_at timestamp, "
    f"export_day date, {schema_of(EXPORT_COLUMNS)}",
    partition_by=("export_day",),
)
DAY_COUNTS = Table("day_counts", "layout string, export_day date, count bigint")

# High-volume days are split into parts. Each part holds runs of consecutive lines, which compress well.
_PARTS_PER_TASK = 8
_RUNS_PER_TASK = 256


def migrate_layouts(tables: Mapping[str, DataFrame], store: Store) -> None:
    """Load the lines of all ``tables``, keyed by layout name, without changing their values.

    Only the day partitions present in the input are replaced, so a single day can be reloaded. The load
    is committed only if its row counts per layout and day match the input.
    """
    lines = union_layouts(tables).withColumn("export_day", utc_day("exported_at"))
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in COLUMN_TYPES.items()
        if name not in lines.columns
    }
    with store.load() as load:
        input_counts = load.append(DAY_COUNTS, _count_by_day(lines))
        stored = load.append(
            ALL_LINES,
            _repartition_by_day(lines.withColumns(missing_cols), input_counts),
        )
        if mismatch := input_counts.exceptAll(_count_by_day(stored)).first():
            raise RuntimeError(
                f"The {mismatch.layout} lines of {mismatch.export_day} were not all written."
            )


def read_migrated_lines(store: Store) -> DataFrame:
    """Read the latest load of each day. Filters on ``export_day`` benefit from partition pruning."""
    lines = store.appended(ALL_LINES)
    if len(store.loads) > 1:
        # One row per calendar day, so this is small enough to broadcast.
        latest_loads = (
            store.appended(DAY_COUNTS)
            .groupBy("export_day")
            .agg(F.max("load").alias("load"))
        )
        lines = lines.join(broadcast(latest_loads), ["export_day", "load"], "left_semi")
    return lines.select(*ALL_LINES.columns)


def _count_by_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy("layout", "export_day").count()


def _repartition_by_day(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Repartition the lines into partitions of bounded size, since each task sorts everything it writes.

    Days are ordered and split into equal ranges by cumulative row count. A low-volume day is not split and
    is written to a single file.
    """
    spark = lines.sparkSession
    n_lines = counts.select(total("count")).first()[0]
    min_partitions = min(
        spark.sparkContext.defaultParallelism, n_lines // get_max_slice_rows(spark)
    )
    n_partitions = max(estimate_num_partitions(spark, n_lines), min_partitions)
    rows_per_partition = n_lines // n_partitions + 1
    # One row per calendar day, so this is small enough for an unpartitioned window and a broadcast.
    days = counts.groupBy("export_day").agg(F.sum("count").alias("day_lines"))
    days = days.withColumn(
        "lines_before",
        F.sum("day_lines").over(Window.orderBy("export_day")) - col("day_lines"),
    )
    n_parts = f"ceil(day_lines * {_PARTS_PER_TASK} / {rows_per_partition})"
    part_index = f"pmod(xxhash64(source_file, line_seq DIV {rows_per_partition // _RUNS_PER_TASK + 1}), {n_parts})"
    partition_id = expr(
        f"int((lines_before + {part_index} * day_lines DIV {n_parts}) DIV {rows_per_partition})"
    )
    assigned = lines.join(broadcast(days), "export_day", "left").select(
        *ALL_LINES.columns, partition_id.alias("task")
    )
    return assigned.repartitionById(n_partitions, "task")
