"""Test Spark physical plans for shuffles, predicate pushdown, column pruning and broadcasts."""

import re

import pytest

from loadbay.layouts import COMMON37
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans import manifests, notes, orders, pick_lists, warehouse
from loadbay.queries import dispatch, file_steps, note_steps
from loadbay.queries.inspection import filter_weighed_lines, lookup_order
from loadbay.sources import tables
from loadbay.sources.drop_folder import DropFolder
from tests.helpers import write_files
from tests.odd_tables import csv_text


def _steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "build, n_shuffles",
    [
        (pick_lists.pick_lists, 1),
        (manifests.shipments, 1),
        (manifests.courier_manifests, 1),
        (notes.note_lines, 1),
        (notes.packing_notes, 3),
        (orders.lines_with_totals, 1),
        (warehouse.parcel_labels, 1),
    ],
)
def test_core_plans_run_in_jvm_with_expected_shuffle_count(
    spark, odd_dir, plan_of, build, n_shuffles
):
    operators = _steps(plan_of(build(tables.order_lines(spark, odd_dir))))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        op
        for op in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", op)
    ]


def test_pick_lists_sort_once_and_prune_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(pick_lists.pick_lists(tables.order_lines(spark, odd_dir)))
    assert _steps(plan).count("Sort") == 1
    assert "IsNotNull(sku)" in plan and "weight_g" not in plan


def test_pick_row_numbering_adds_no_broadcast_or_reshuffle(spark, odd_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    plan = plan_of(
        pick_lists.consolidated_pick_lists(tables.order_lines(session, odd_dir))
    )
    assert "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange\nInput .*recipient", plan)) == 1


@pytest.mark.parametrize(
    "build, n_scans",
    [
        (pick_lists.pick_lists, 2),
        (pick_lists.consolidated_pick_lists, 2),
        (manifests.courier_manifests, 1),
        (manifests.manifests_with_notes, 3),
        (notes.note_lines, 1),
    ],
)
def test_input_scan_count_is_bounded_including_sizing_passes(
    spark, odd_dir, build, n_scans
):
    lines = tables.order_lines(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build(lines.mapInArrow(count_rows, lines.schema)).toArrow()
    assert 0 < rows_read.value <= n_scans * lines.count()


def test_raw_export_text_is_not_shuffled(spark, tmp_path, plan_of):
    plan = plan_of(
        DropFolder(spark, write_files(tmp_path, {"a.csv": csv_text(COMMON37, [{}])}))
        .read()
        .records
    )
    assert "Exchange" in plan and not re.search(r"\) Exchange\nInput .*text", plan)


def test_order_lookup_filter_is_pushed_down(spark, odd_dir, plan_of):
    assert "EqualTo(order_id,nr. 7)" in plan_of(lookup_order(spark, odd_dir, "nr. 7"))


@pytest.mark.parametrize("build", [orders.first_lines, notes.packing_notes])
def test_window_group_limit_applies_before_shuffle(spark, odd_dir, plan_of, build):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan_of(build(tables.order_lines(spark, odd_dir))),
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, strained, plan_of):
    within_limit, over_limit = (
        plan_of(s.range(9).join(prepare_lookup_table(s.range(5)), "id"))
        for s in (spark, strained)
    )
    assert "BroadcastHashJoin" in within_limit and "Broadcast" not in over_limit


@pytest.mark.parametrize(
    "query", [note_steps.filter_equals, note_steps.filter_isin, filter_weighed_lines]
)
def test_product_filters_are_pushed_down_as_prefix_predicates(
    spark, odd_dir, plan_of, query
):
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(sku,ZTBAX0002\)",
        plan_of(query(spark, odd_dir)),
    )


@pytest.mark.parametrize("query", [file_steps.scan_csv, file_steps.scan_per_file])
def test_archived_exports_are_parsed_in_one_scan_without_python(
    spark, odd_dir, plan_of, query
):
    operators = _steps(plan_of(query(spark, odd_dir)))
    assert operators.count("Scan") == 1 and not [
        op for op in operators if re.search("Python|Pandas|Arrow|Join", op)
    ]


@pytest.mark.parametrize(
    "query",
    [
        dispatch.pick_list_cod,
        dispatch.pick_list_consolidated,
        dispatch.manifest_with_notes,
    ],
)
def test_sizes_are_collected_during_writes_without_extra_jobs(spark, odd_dir, query):
    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    previous_id = get_executions().last().executionId()
    query(spark, odd_dir)
    executions = get_executions().takeRight(
        get_executions().last().executionId() - previous_id
    )
    assert [
        executions.apply(i).description().split()[0] for i in range(executions.size())
    ] == ["checkpoint", "parquet", "save"]
