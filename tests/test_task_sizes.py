"""Tests that the rows sorted per task stay bounded as a table grows, using synthetic order lines."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from loadbay.jobs.migration import migrate_layouts, read_migrated_lines
from loadbay.plans.orders import lines_with_totals
from loadbay.sinks.store import Store
from loadbay.workspace import stage

TASK_ROWS = 500


@pytest.fixture
def lines(spark):
    """Return 6 * TASK_ROWS lines per core, four per order. All but the first twelve share one export date."""
    session = spark.newSession()
    session.conf.set("spark.loadbay.taskRows", TASK_ROWS)
    lines_df = session.range(
        6 * TASK_ROWS * spark.sparkContext.defaultParallelism
    ).selectExpr(
        "'a.csv' AS source_file",
        "id AS line_seq",
        "timestamp_seconds(if(id < 12, 86400, 0)) AS exported_at",
        "timestamp_seconds(86400) AS arrived_at",
        "string(id DIV 4) AS order_id",
        "string(id % 2) AS sku",
        "1L AS qty",
    )
    return stage(lines_df, "lines")


def test_migration_splits_skewed_partition_and_writes_small_partition_to_one_file(
    lines, tmp_path
):
    store = Store(lines.sparkSession, str(tmp_path))
    migrate_layouts({"common37": lines}, store)
    skewed_day_row_counts, small_day_row_counts = (
        [
            pq.read_metadata(path).num_rows
            for path in tmp_path.rglob(f"export_day={day}/*.parquet")
        ]
        for day in ("1970-01-01", "1970-01-02")
    )
    assert max(skewed_day_row_counts) <= 2 * TASK_ROWS and small_day_row_counts == [12]
    assert sorted(
        read_migrated_lines(store).select(*lines.columns).collect()
    ) == sorted(lines.collect())


def test_line_totals_task_count_scales_with_input_size(lines):
    result_pdf = (
        lines_with_totals(lines).withColumn("task", spark_partition_id()).toPandas()
    )
    assert result_pdf.task.value_counts().max() <= 2 * TASK_ROWS
    assert len(result_pdf) == lines.count() and set(
        zip(result_pdf.product_qty, result_pdf.parcels)
    ) == {(2, 4)}
    assert (result_pdf.is_repeat == (result_pdf.line_seq % 4 >= 2)).all()
