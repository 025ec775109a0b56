"""Tests for storage optimizations: bucket pruning, shuffle-free bucketed queries and Parquet footer statistics."""

import re
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.jobs import publish
from loadbay.jobs.line_store import open_lines, store_lines
from loadbay.layouts import COD_PICK_LIST, ORDER_KEY
from loadbay.operators.columns import (
    ValueCounts,
    count_non_nulls,
    drop_incomplete_columns,
)
from loadbay.plans.notes import DEFAULT_STYLE
from loadbay.plans.pick_lists import pick_lists
from loadbay.plans.stored_lines import StoredLines
from loadbay.queries import dispatch, inspection, pick_steps
from loadbay.sinks.buckets import BUCKET_ROWS_SETTING
from loadbay.sources import statistics, tables
from tests.comparison import assert_same_table, run_sql
from tests.helpers import make_lines_df, values

PER_ORDER_STEPS = {
    "product totals": (StoredLines.product_totals, pick_steps.SUM_QTY_BY_SKU_SQL),
    "line totals": (StoredLines.lines_with_totals, inspection.LINES_WITH_TOTALS_SQL),
    "pick lists": (StoredLines.pick_lists, dispatch.PICK_LIST_SQL),
    "pick lists with cash": (
        lambda stored: stored.pick_lists(COD_PICK_LIST),
        dispatch.PICK_LIST_COD_SQL,
    ),
    "note lines": (StoredLines.note_lines, dispatch.PACKING_NOTE_LINES_SQL),
    "notes": (StoredLines.packing_notes, dispatch.PACKING_NOTES_SQL),
}


def _store_orders(spark, n_orders, output_dir):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, "1000")
    template_df = make_lines_df(session, [{}]).drop("order_id", "sku", "line_seq")
    lines_df = template_df.selectExpr(
        "*", f"explode(sequence(0L, {2 * n_orders - 1})) AS line_seq"
    ).selectExpr(
        "*", "string(line_seq DIV 2) AS order_id", "string(9 - line_seq % 2) AS sku"
    )
    return publish.store_pick_lists(pick_lists(lines_df), output_dir, sized_by=lines_df)


def test_fetch_scan_size_does_not_grow_with_table_size(spark, tmp_path):
    scanned_file_sizes = []
    for n_orders, n_files in ((4000, 8), (32_000, 64)):
        assert (
            len(_store_orders(spark, n_orders, f"{tmp_path}/{n_orders}").inputFiles())
            == n_files
        )
        pick_list_df = publish.fetch_pick_list(
            spark, f"{tmp_path}/{n_orders}", "a.csv", "77"
        )
        assert [(row.order_id, row.sku) for row in pick_list_df.collect()] == [
            ("77", "8"),
            ("77", "9"),
        ]
        scanned_file_sizes.append(
            [
                Path(unquote(urlsplit(uri).path)).stat().st_size
                for uri in pick_list_df.inputFiles()
            ]
        )
    assert (
        list(map(len, scanned_file_sizes)) == [1, 1]
        and scanned_file_sizes[1][0] < 1.3 * scanned_file_sizes[0][0]
    )

    order_keys_df = spark.sql(
        "VALUES ('a.csv', '5'), ('a.csv', '5'), ('a.csv', '6'), ('b.csv', '7')"
    ).toDF(*ORDER_KEY)
    multi_order_df = publish.fetch_pick_lists(order_keys_df, f"{tmp_path}/32000")
    assert (
        values(multi_order_df, "order_id") == ["5", "5", "6", "6"]
        and len(multi_order_df.inputFiles()) <= 3
    )


def test_fetch_from_empty_table_returns_no_rows_and_preserves_schema(spark, tmp_path):
    empty_df = pick_lists(make_lines_df(spark, []))
    publish.store_pick_lists(empty_df, str(tmp_path))
    assert_same_table(
        publish.fetch_pick_list(spark, str(tmp_path), "a.csv", "1").toArrow(),
        empty_df.toArrow(),
    )


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory) -> StoredLines:
    """Store the edge-case lines and reopen them in a new session with no catalog entries for them."""
    output_dir = str(tmp_path_factory.mktemp("stored") / "lines [1]")
    store_lines(tables.order_lines(spark, odd_dir), output_dir)
    for table in spark.sql("SHOW TABLES LIKE 'loadbay_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return open_lines(spark.newSession(), output_dir)


@pytest.mark.parametrize("name", PER_ORDER_STEPS)
def test_per_order_steps_do_not_shuffle(stored, odd_dir, plan_of, name):
    step, reference_sql = PER_ORDER_STEPS[name]
    assert "Exchange" not in plan_of(step(stored))
    assert_same_table(step(stored).toArrow(), run_sql(reference_sql, odd_dir))


def test_per_export_numbering_shuffles_only_aggregates(stored, odd_dir, plan_of):
    manifests_df = stored.courier_manifests()
    for df in (
        stored.consolidated_pick_lists(),
        manifests_df,
        stored.courier_manifests(DEFAULT_STYLE),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(df))
        assert exchange_inputs and not re.search(
            "recipient|product_name|note|qty", " ".join(exchange_inputs)
        )
    assert_same_table(
        manifests_df.toArrow(), run_sql(dispatch.COURIER_MANIFEST_SQL, odd_dir)
    )


def test_large_orders_are_excluded_from_buckets_without_data_loss(
    strained, odd_dir, tmp_path
):
    lines_df = tables.order_lines(strained, odd_dir)
    stored_lines = store_lines(lines_df, str(tmp_path))
    assert (
        max(
            values(
                stored_lines.short.groupBy("source_file", "order_id").count(), "count"
            )
        )
        == 3
    )
    assert_same_table(stored_lines.lines().toArrow(), lines_df.toArrow())


def test_complete_columns_are_detected_from_parquet_footers(spark, data_root, plan_of):
    path = tables.table_path(f"{data_root}/sf0.001", "order_lines")
    plan = plan_of(
        count_non_nulls(statistics.read_with_aggregate_pushdown(spark, path))
    )
    assert re.search(r"PushedAggregation: \[COUNT\(\*\), COUNT\(source_file\)", plan)
    assert ValueCounts.of(
        statistics.read_with_aggregate_pushdown(spark, path)
    ) == ValueCounts.of(spark.read.parquet(path))
    expected_df = drop_incomplete_columns(spark.read.parquet(path))
    assert_same_table(
        statistics.read_complete_columns(spark, path).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("has_statistics", [True, False])
def test_column_with_null_in_any_row_group_is_dropped_with_or_without_statistics(
    spark, tmp_path, has_statistics
):
    arrow_table = pa.table(
        {
            "Nr. comanda": ["", "a", "b"],
            "late": [1, 2, None],
            "`full`": [0.0, float("nan"), 1.0],
        }
    )
    pq.write_table(
        arrow_table,
        tmp_path / "part.parquet",
        row_group_size=2,
        write_statistics=has_statistics,
    )
    assert statistics.read_complete_columns(spark, str(tmp_path)).columns == [
        "Nr. comanda",
        "`full`",
    ]
