"""Pick lists: the products and quantities the warehouse picks for each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr

from loadbay.functions.products import unit_of_measure
from loadbay.layouts import (
    COD_PICK_LIST,
    CONSOLIDATED_PICK_LIST,
    ORDER_KEY,
    PICK_LIST,
    Layout,
)
from loadbay.operators.repeats import (
    blank_in_short_groups,
    find_first_occurrences,
    get_short_group_limit,
    split_short_and_long,
)
from loadbay.operators.sizing import GroupSizes, hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import compute_order_sizes, filter_picked_lines, with_position

PICKING_ORDER = ("product", "line_seq")

_COMPUTED_COLUMNS = ("order_label", "sku", "qty")


def pick_lists(
    lines: DataFrame,
    layout: Layout = PICK_LIST,
    sizes: GroupSizes | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Build one row per order and product with the layout's columns, numbered by product code in ``row_no``.

    Each row has the product's total ``qty`` and takes its other values from the product's first line. For
    readability, a value is blanked if any earlier line in picking order has the same value, even a line that is
    not in the output. The order label and delivery details therefore normally appear only on the first row.
    The unit is extracted from its code after blanking, so it appears on every row. ``sizes`` optionally
    supplies the stored result of ``compute_order_sizes``.
    """
    value_cols = [name for name in layout.columns if name not in _COMPUTED_COLUMNS]
    items = filter_picked_lines(lines.withColumnRenamed("cod_account", "courier_cod"))
    items = items.select(*ORDER_KEY, *PICKING_ORDER, "qty", *value_cols)
    short_items, long_items = (
        (items, None) if in_place else split_short_and_long(items, ORDER_KEY, sizes)
    )
    pick_rows = _build_short_order_rows(short_items, value_cols)
    if long_items is not None:
        pick_rows = pick_rows.unionByName(
            _build_long_order_rows(long_items, value_cols)
        )
    output_exprs = {
        "row_no": expr("bigint(row_no)"),
        "order_label": expr("if(row_no = 1, order_id, NULL)"),
        "sku": col("product"),
        "uom": unit_of_measure("uom"),
    }
    return pick_rows.withColumns(output_exprs).select(
        *ORDER_KEY, "row_no", *layout.columns
    )


def build_cod_pick_lists(lines: DataFrame) -> DataFrame:
    """Build pick lists that include the recipient's email and the cash-on-delivery amount."""
    return pick_lists(lines, COD_PICK_LIST)


def consolidated_pick_lists(lines: DataFrame) -> DataFrame:
    """Combine each export's pick lists into a single list, numbered in ``position``."""
    pick_rows = build_numbered_pick_lists(lines, CONSOLIDATED_PICK_LIST)
    return pick_rows.select(
        "source_file", "position", "order_id", *CONSOLIDATED_PICK_LIST.columns
    )


def build_numbered_pick_lists(lines: DataFrame, layout: Layout) -> DataFrame:
    """Build pick list rows with a 1-based ``position`` in the export, sorting orders by first appearance.

    One stored summary per order is used both to identify long orders and to compute each order's offset.
    """
    sizes = GroupSizes.store(
        compute_order_sizes(lines), ORDER_KEY, get_short_group_limit(lines.sparkSession)
    )
    orders_window = SlicedWindow.over(
        sizes.summaries, ["source_file"], ["line_seq"], n_rows=sizes.n_groups
    )
    return with_position(pick_lists(lines, layout, sizes), orders_window, "n_products")


def _build_short_order_rows(items: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Build pick list rows for short orders. The windows and the blanking share one shuffle and one sort."""
    product_window = Window.partitionBy(*ORDER_KEY, "product")
    with_totals = items.withColumns(
        {
            "qty": F.sum("qty").over(product_window),
            "first_seq": F.min("line_seq").over(product_window),
            "row_no": dense_rank().over(
                Window.partitionBy(*ORDER_KEY).orderBy("product")
            ),
        }
    )
    blanked = blank_in_short_groups(with_totals, ORDER_KEY, PICKING_ORDER, value_cols)
    return blanked.filter("line_seq = first_seq").drop("first_seq")


def _build_long_order_rows(items: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    products = items.groupBy(*ORDER_KEY, "product").agg(
        F.min("line_seq").alias("line_seq"), F.sum("qty").alias("qty")
    )
    numbered = (
        SlicedWindow.over(products, ORDER_KEY, ["product"]).row_number("row_no").rows
    )
    first_occurrences = find_first_occurrences(
        items, ORDER_KEY, PICKING_ORDER, value_cols
    )
    return numbered.join(
        hint_shuffle_join(first_occurrences), [*ORDER_KEY, *PICKING_ORDER], "left"
    )
