"""Boundary-case tests for the reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from loadbay.layouts import WAREHOUSE13
from loadbay.queries.catalog import discover_queries
from tests.helpers import make_line_rows, records, values
from tests.odd_tables import ONE_MICROSECOND, csv_text, write_tables

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        query_name: str,
        columns: str,
        order_lines: list[dict] = (),
        **tables: list[dict]
    ) -> list:
        data_dir = write_tables(tmp_path, order_lines=list(order_lines), **tables)
        return values(discover_queries()[query_name](spark, data_dir), columns)

    return run_report


def _lines(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return make_line_rows(
        {"exported_at": NOON, **defaults, **row} for row in records(columns, *rows)
    )


def test_postal_code_is_filled_from_latest_order_as_of_export_time(report):
    rows = [
        ("a", NOON - DAY, "1"),
        ("b", NOON, "2"),
        ("c", NOON, "3"),
        ("d", NOON + ONE_MICROSECOND, "4"),
        ("asks", NOON, " "),
    ]
    lines = _lines(
        "order_id exported_at postal_code",
        *rows,
        ("early", NOON - 2 * DAY, None),
        address="x",
        city="y"
    )
    assert report("fill_postal_codes", "order_id postal_code", lines) == [
        ("asks", "3"),
        ("early", None),
    ]


def test_frequent_itemset_requires_at_least_ten_baskets(report):
    lines = _lines(
        "order_id sku",
        *((str(n), sku) for n in range(10) for sku in ("ABC" if n else "AB"))
    )
    assert report("frequent_product_sets", "products n_orders support", lines) == [
        (["A", "B"], 10, 1.0)
    ]


def test_median_order_gap_uses_distinct_days(report):
    rows = [(str(n), "r", NOON + days * DAY) for n, days in enumerate([0, 0, 1, 5])]
    lines = _lines(
        "order_id recipient exported_at", *rows, ("last", None, NOON + 8 * DAY)
    )
    assert report(
        "recipient_order_rhythm", "n_orders cod_total median_gap_days idle_days", lines
    ) == [(4, 0, 2.5, 3)]


def test_inventory_distinguishes_empty_unknown_and_header_only_files(report):
    header = csv_text(WAREHOUSE13, [])
    files = records(
        "source_file content",
        ("a.csv", "﻿\n"),
        ("d/b.csv", header),
        ("c.csv", "ș"),
        ("e.CSV", header),
    )
    assert report(
        "export_file_inventory", "file_name layout n_records", drop_files=files
    ) == [
        ("a.csv", "empty", None),
        ("b.csv", "warehouse13", 0),
        ("c.csv", "unknown", None),
    ]


def test_types_are_inferred_from_all_non_empty_fields(report):
    content = csv_text(
        WAREHOUSE13,
        records("postal_code qty city", ("012 ", "1", " "), ("0", "-1.5", "3")),
    )
    files = [{"source_file": "a.csv", "content": content}]
    actual = report(
        "infer_export_types",
        "n_values column_name inferred_type n_leading_zeros",
        drop_files=files,
    )
    assert actual[9:] == [
        (0, "uom", "empty", 0),
        (2, "city", "text", 0),
        (2, "postal_code", "integer", 1),
        (2, "qty", "float", 0),
    ]


def test_ledger_counts_distinct_runs_by_exact_path(report):
    lines = _lines("source_file", ("a",), ("b",), ("c",), arrived_at=NOON)
    entries = records(
        "source_file processed_at",
        ("a", NOON - ONE_MICROSECOND),
        ("a", NOON - ONE_MICROSECOND),
        ("b", NOON),
        ("b", NOON + HOUR),
        ("C", NOON),
    )
    actual = report(
        "folder_ledger_status",
        "source_file status wait_seconds",
        lines,
        processed_files=entries,
    )
    assert actual == [
        ("C", "gone", None),
        ("a", "done", -1),
        ("b", "repeated", 0),
        ("c", "pending", None),
    ]


def test_register_numbers_orders_by_first_occurrence_and_lexicographically(report):
    lines = _lines(
        "order_id sku qty",
        ("nr. 999", "A", 1),
        ("nr. 1000", None, None),
        ("nr. 999", "A", 2),
    )
    assert report(
        "order_register", "seen_no text_no n_lines n_products parcels", lines
    ) == [(1, 2, 2, 1, 3), (2, 1, 1, 0, None)]


def test_catalog_breaks_name_frequency_ties_lexicographically(report):
    lines = _lines(
        "sku product_name",
        ("ZTBAX0001KG100", "unt"),
        ("ZTBAX0001", "salam de casa"),
        ("ZTBAX0001", None),
    )
    assert report("product_label_catalog", "unit label n_names n_lines", lines) == [
        ("BAX", "salam casa", 2, 3)
    ]


def test_case_weight_statistics_are_weighted_by_quantity(report):
    lines = _lines(
        "sku qty",
        ("ZTBAX0002KG300", 2),
        ("ZTBAX0002KG400", 1),
        ("ZTBAX0002KG600", 1),
        ("ZTBAX0002KG900", 0),
    )
    assert report(
        "case_weight_statistics", "cases max_kg mean_kg median_kg", lines
    ) == [(4, 6.0, 4.0, 3.0)]


def test_rolling_demand_uses_7_and_28_day_windows(report):
    rows = [
        (str(days), NOON + days * DAY, qty)
        for days, qty in [(0, 1), (6, 2), (7, 4), (27, None), (28, 8)]
    ]
    actual = report(
        "rolling_product_demand",
        "day cases_7d cases_28d",
        _lines("order_id exported_at qty", *rows, sku="A"),
    )
    assert [row[1:] for row in actual] == [(1, 1), (3, 3), (6, 7), (0, 7), (8, 14)]


def test_abc_class_thresholds_are_inclusive_at_80_and_95_percent(report):
    lines = _lines(
        "order_id sku",
        *((str(n), sku) for n, sku in enumerate("X" * 16 + "Y" * 3 + "Z"))
    )
    assert report("product_abc_classes", "cumulative_share abc_class", lines) == [
        (0.8, "A"),
        (0.95, "B"),
        (1.0, "C"),
    ]


def test_top_five_ranking_breaks_ties_by_ascending_product(report):
    lines = _lines("sku qty", *zip("FEDCBA", [5, 1, 1, 1, 1, 1]), county="x")
    assert report("top_products_by_county", "rank product share", lines) == [
        (1, "F", 0.5),
        (2, "A", 0.1),
        (3, "B", 0.1),
        (4, "C", 0.1),
        (5, "D", 0.1),
    ]


def test_header_conflicts_treat_null_as_distinct_value(report):
    lines = _lines("city sku", ("x", "A"), ("x", "B"), (None, "C"), ("X", "D"))
    assert report(
        "order_header_conflicts",
        "column_name n_values n_differing first_differing_seq",
        lines,
    ) == [("city", 3, 2, 4)]


def test_duplicate_export_requires_same_lines_in_same_order(report):
    lines = _lines("source_file sku", *zip("aabbcc", "XYXYYX"))
    assert report("duplicate_exports", "source_file original_file n_lines", lines) == [
        ("b", "a", 2)
    ]


def test_duplicate_order_window_is_24_hours_inclusive(report):
    rows = [("1", NOON), ("2", NOON + DAY), ("3", NOON + 2 * DAY + ONE_MICROSECOND)]
    lines = _lines("order_id exported_at", *rows, recipient="r", address="x", sku="A")
    assert report("double_order_suspects", "order_id previous_order_id", lines) == [
        ("2", "1")
    ]


def test_gap_detection_uses_well_formed_order_numbers_from_both_tables(report):
    lines = _lines("order_id", ("nr. 001",), ("nr. 7",), ("nr. 5 ",))
    legacy_lines = _lines("order_id", ("nr. 3",))
    assert report(
        "order_number_gaps",
        "first_missing last_missing n_missing",
        lines,
        warehouse_lines=legacy_lines,
    ) == [(2, 2, 1), (4, 6, 3)]


def test_each_shipment_reports_parcel_count_of_whole_order(report):
    lines = _lines(
        "order_id sku qty city",
        ("split", "A", 2, "x"),
        ("split", None, 1, "y"),
        ("blank", "A", None, "x"),
    )
    actual = report(
        "reconcile_manifest_with_picks",
        "order_id manifest_parcels picked_cases unlisted_cases",
        lines,
    )
    assert actual == [("split", 6, 2, 1)]


def test_reexport_diff_includes_versions_without_products(report):
    lines = _lines(
        "source_file sku qty",
        ("a", "A", None),
        ("b", "A", 2),
        ("c", None, 1),
        ("d", "A", 2),
        ("e", "A", 2),
    )
    assert report("reexport_changes", "source_file change old_qty new_qty", lines) == [
        ("b", "changed", 0, 2),
        ("c", "removed", 2, None),
        ("d", "added", None, 2),
    ]


def test_legacy_orders_are_reconciled_by_product_totals(report):
    legacy_lines = _lines(
        "order_id sku qty",
        ("1", "A", 1),
        ("1", "A", 1),
        ("2", "A", 1),
        ("3", "A", None),
    )
    current_lines = _lines("order_id sku qty", ("1", "A", 2), ("2", "B", 1))
    actual = report(
        "reconcile_old_layout",
        "order_id status old_cases n_differing",
        current_lines,
        warehouse_lines=legacy_lines,
    )
    assert actual == [
        ("1", "same", 2, 0),
        ("2", "different", 1, 2),
        ("3", "missing", 0, None),
    ]


def test_courier_match_tolerance_is_one_hour_inclusive(report):
    lines = _lines(
        "order_id exported_at", ("1", NOON), ("2", NOON + 2 * HOUR), recipient="r"
    )
    courier_lines = _lines(
        "exported_at",
        (NOON - HOUR - ONE_MICROSECOND,),
        (NOON - HOUR,),
        (NOON + HOUR,),
        recipient="r",
    )
    actual = report(
        "match_courier_exports",
        "line_seq status order_id",
        lines,
        courier_lines=courier_lines,
    )
    assert actual == [
        (0, "unmatched", None),
        (2, "matched", "1"),
        (4, "ambiguous", None),
    ]


def test_merged_shipment_weight_is_rounded_up_once(report):
    lines = _lines(
        "order_id weight_g",
        ("1", 1001),
        ("2", 999),
        ("3", 0),
        recipient="r",
        address="x",
        city="y",
    )
    assert report(
        "merge_same_day_shipments",
        "n_orders separate_kg merged_kg saved_kg cod_total",
        lines,
    ) == [(2, 3, 2, 1, None)]


def test_cod_total_counts_each_order_once_and_resets_monthly(report):
    rows = [
        ("1", NOON - DAY, Decimal(5)),
        ("2", NOON, Decimal(7)),
        ("2", NOON, Decimal(7)),
        ("3", NOON + DAY, None),
    ]
    actual = report(
        "daily_cod_totals",
        "day n_prepaid month_to_date",
        _lines("order_id exported_at cod_account", *rows),
    )
    assert actual == [
        (date(2024, 2, 29), 0, 5),
        (date(2024, 3, 1), 0, 7),
        (date(2024, 3, 2), 1, 7),
    ]


def test_rollup_groups_null_and_empty_destinations_together(report):
    lines = _lines("order_id city weight_g", ("1", None, 1), ("2", "", 1001), qty=None)
    actual = report(
        "destination_rollup", "level city n_orders parcels weight_kg", lines
    )
    assert actual == [
        (level, "", 2, None, 3) for level in ("all", "city", "country", "county")
    ]


def test_largest_order_is_determined_by_total_quantity(report):
    lines = _lines(
        "order_id sku qty",
        ("1", "A", 2),
        ("1", "A", 2),
        ("2", "A", 3),
        ("2", "B", None),
    )
    assert report(
        "bulk_pick_totals", "product cases n_orders largest_order_cases", lines
    ) == [("A", 7, 2, 4), ("B", None, 1, None)]


def test_labels_follow_picking_order_with_null_skus_last(report):
    lines = _lines(
        "sku qty recipient", ("C", -1, "first"), (None, 1, "x"), ("B", 2, "x")
    )
    assert report("parcel_labels", "parcel_no n_parcels sku recipient", lines) == [
        (1, 3, "B", "first"),
        (2, 3, "B", "first"),
        (3, 3, None, "first"),
    ]


def test_line_is_flagged_as_repeat_when_any_earlier_line_has_same_product(report):
    lines = _lines("sku qty", ("A", 1), (None, 4), ("A", 2))
    assert report(
        "lines_with_totals", "line_seq product_qty parcels is_repeat", lines
    ) == [
        (0, 3, 7, False),
        (2, None, 7, False),
        (4, 3, 7, True),
    ]
