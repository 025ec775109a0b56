from decimal import Decimal

from loadbay.plans.manifests import (
    courier_manifests,
    manifests_with_notes,
    repair_manifests,
)
from tests.helpers import make_lines_df, records, values


def test_sums_parcels_but_not_weight_or_cod(either):
    rows = records(
        "order_id sku qty weight_g cod_account",
        ("nr. 9", "A", 3, 1001, Decimal("42.67")),
        ("nr. 10", "A", 2, 1000, None),
        ("nr. 9", None, 4, 1001, Decimal("42.67")),
        ("nr. 11", "A", None, None, None),
        (None, "A", 9, 5000, None),
    )
    assert values(
        courier_manifests(make_lines_df(either, rows)),
        "row_no order_id parcels weight_kg cod_account",
    ) == [
        (1, "nr. 10", 2, 1, None),
        (2, "nr. 11", None, None, None),
        (3, "nr. 9", 7, 2, Decimal("42.67")),
    ]


def test_creates_one_shipment_per_address_with_order_parcel_total(either):
    lines = make_lines_df(either, ({"address": address} for address in "EDDCBA"))
    assert values(courier_manifests(lines), "address parcels", "row_no") == [
        (address, 6) for address in "EDCBA"
    ]


def test_shipment_grouping_ignores_barcode_and_service_and_keeps_first_barcode(spark):
    rows = records("barcode courier_service", (None, "Standard"), ("B2", "Express"))
    assert values(courier_manifests(make_lines_df(spark, rows)), "barcode parcels") == [
        (None, 2)
    ]


def test_packing_note_replaces_remarks_without_merging_shipments(spark):
    rows = records(
        "order_id sku product_name notes",
        ("nr. 1", "A", "paine", "ring"),
        ("nr. 1", "A", "paine", "knock"),
        ("nr. 2", None, None, "leave at gate"),
    )
    notes = values(manifests_with_notes(make_lines_df(spark, rows)), "notes", "row_no")
    assert notes == ["(2bax.x paine - )", "(2bax.x paine - )", "leave at gate"]


def test_repair_merges_consecutive_matching_lines_into_one_shipment(either):
    rows = records(
        "recipient saturday_delivery qty",
        ("A", '"Da"', 1),
        (None, None, None),
        ("A", "Da", 2),
        ("B", '"', 4),
        ("A", "Da", 8),
    )
    result = repair_manifests(make_lines_df(either, rows).drop("order_id"))
    assert values(result, "row_no n_lines parcels saturday_delivery") == [
        (1, 2, 3, "Da"),
        (2, 1, 4, '"'),
        (3, 1, 8, "Da"),
    ]
