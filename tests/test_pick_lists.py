from decimal import Decimal

from loadbay.plans.pick_lists import (
    build_cod_pick_lists,
    consolidated_pick_lists,
    pick_lists,
)
from tests.helpers import make_lines_df, records, values


def test_quantities_are_summed_per_product_and_delivery_details_shown_once(either):
    rows = records(
        "order_id sku qty recipient",
        ("nr. 73", "ZTBAX0008", 3, "Client A"),
        ("nr. 73", "ZTBAX0001", 4, "Client A"),
        ("nr. 73", "ZTBAX0002KG328", 1, "Client A"),
        ("nr. 56", "ZTBAX0002KG390", 1, "Client B"),
        ("nr. 73", "ZTBAX0002KG283", 1, "Client A"),
        ("nr. 56", "ZTBAX0002KG388", 2, "Client B"),
        ("nr. 56", "HMSET0010", 1, "Client B"),
    )
    result = consolidated_pick_lists(
        make_lines_df(either, ({**row, "uom": row["sku"]} for row in rows))
    )
    assert values(result, "position order_label sku qty uom recipient") == [
        (1, "nr. 73", "ZTBAX0001", 4, "BAX", "Client A"),
        (2, None, "ZTBAX0002", 2, "BAX", None),
        (3, None, "ZTBAX0008", 3, "BAX", None),
        (4, "nr. 56", "HMSET0010", 1, "SET", "Client B"),
        (5, None, "ZTBAX0002", 3, "BAX", None),
    ]


def test_duplicate_values_are_nulled_even_if_non_adjacent_or_first_seen_on_dropped_line(
    either,
):
    rows = records(
        "sku product_name",
        ("1", "X"),
        ("1", "Z"),
        ("2", "Y"),
        ("3", "X"),
        ("4", "Z"),
        ("5", "x"),
    )
    assert values(
        pick_lists(make_lines_df(either, rows)), "product_name", "row_no"
    ) == ["X", "Y", None, None, "x"]


def test_drops_lines_with_null_order_id_or_sku_and_preserves_null_quantities(spark):
    rows = records(
        "order_id sku qty", (None, "A", 5), ("nr. 1", None, 5), ("nr. 1", "B", None)
    )
    assert values(pick_lists(make_lines_df(spark, rows)), "row_no sku qty uom") == [
        (1, "B", None, None)
    ]


def test_order_ids_are_scoped_to_source_file(spark):
    rows = records(
        "source_file sku city", ("a.csv", "A", "Town"), ("sub/a.csv", "A", "Town")
    )
    assert (
        values(pick_lists(make_lines_df(spark, rows)), "row_no qty city")
        == [(1, 1, "Town")] * 2
    )


def test_order_position_uses_first_line_even_with_null_sku(spark):
    rows = records(
        "order_id sku",
        ("nr. 9", None),
        ("nr. 8", None),
        ("nr. 10", "A"),
        ("nr. 9", "A"),
    )
    assert values(
        consolidated_pick_lists(make_lines_df(spark, rows)), "position order_id"
    ) == [(1, "nr. 9"), (2, "nr. 10")]


def test_cash_on_delivery_is_shown_once_and_never_summed(spark):
    lines = make_lines_df(
        spark, ({"sku": sku, "cod_account": Decimal("10.50")} for sku in "AAB")
    )
    assert values(build_cod_pick_lists(lines), "sku courier_cod") == [
        ("A", Decimal("10.50")),
        ("B", None),
    ]
