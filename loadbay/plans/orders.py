"""Base transformations of exported orders, shared by the other plans.

Every plan takes order lines with ``source_file``, a ``line_seq`` that is unique within the file, and the export
columns it references. An order is the set of lines in one file that share an order id. The same id in another file
is a separate export of that order. Strings are compared exactly and sorted by code point.

Setting ``in_place`` assumes that every order is short and its lines are already co-located, as in a bucketed
table. The plan then skips both the group size computation and the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, expr, lit, row_number, struct

from loadbay.functions.products import (
    WEIGHED_PRODUCTS,
    base_sku,
    case_weight,
    is_product,
    weight_token,
)
from loadbay.layouts import EXPORT_COLUMNS, ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow

# Sorting an order id's lines by these columns puts the order as originally placed first.
ARRIVAL_ORDER = ("exported_at", "source_file", "line_seq")


def filter_order_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``order_id``."""
    return lines.filter("order_id IS NOT NULL")


def with_product(lines: DataFrame) -> DataFrame:
    """Add ``product``, the SKU without its case weight."""
    return lines.withColumn("product", base_sku("sku"))


def filter_picked_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines the warehouse picks (non-null ``order_id`` and ``sku``) and add ``product``."""
    return with_product(lines.filter("order_id IS NOT NULL AND sku IS NOT NULL"))


def without_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop lines whose export columns are all null, such as blank spreadsheet rows."""
    return lines.dropna(
        how="all", subset=[name for name in lines.columns if name in EXPORT_COLUMNS]
    )


def union_layouts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, labelling each with its ``layout``. Missing columns are filled with null."""
    labelled_dfs = (
        df.select(lit(name).alias("layout"), "*") for name, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def build_order_headers(
    lines: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per order: its first line's ``line_seq`` and ``columns``, plus aggregates over all lines."""
    first_line = F.min(struct("line_seq", *columns)).alias("_first")
    aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY)
        .agg(first_line, *aggs)
        .select(*ORDER_KEY, "_first.*", *aggregates)
    )


def deduplicate_orders(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per order id across all exports, with ``columns`` from its earliest line."""
    first_line = F.min(struct(*ARRIVAL_ORDER, *columns)).alias("_first")
    return (
        filter_order_lines(lines)
        .groupBy("order_id")
        .agg(first_line)
        .select("order_id", "_first.*")
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Sum ``qty`` per order and product. The total is null if every quantity is null."""
    return (
        filter_picked_lines(lines)
        .groupBy(*ORDER_KEY, "product")
        .agg(F.sum("qty").alias("qty"))
    )


def compute_order_sizes(lines: DataFrame) -> DataFrame:
    """Compute each order's first ``line_seq``, ``n_products`` and ``count`` of picked lines."""
    return (
        with_product(filter_order_lines(lines))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("line_seq").alias("line_seq"),
            countDistinct("product").alias("n_products"),
            F.count("product").alias("count"),
        )
    )


def with_position(
    df: DataFrame, orders_window: SlicedWindow, size_col: str
) -> DataFrame:
    """Add each row's ``position`` within its export, derived from its ``row_no`` within its order.

    ``orders_window`` is a window over each export's orders, where ``size_col`` holds each order's row count.
    """
    offsets = orders_window.sum_before("rows_before", size_col).rows.select(
        *ORDER_KEY, "rows_before"
    )
    joined = df.join(hint_shuffle_join(offsets), list(ORDER_KEY))
    return joined.withColumn("position", expr("rows_before + row_no")).drop(
        "rows_before"
    )


def order_register(lines: DataFrame) -> DataFrame:
    """List each export's orders, numbered by first appearance (``seen_no``) and lexicographic id (``text_no``)."""
    orders = build_order_headers(
        with_product(lines),
        ["recipient"],
        n_lines=F.count("*"),
        n_products=countDistinct("product"),
        parcels=F.sum("qty"),
    )
    for name, sort_col in (("seen_no", "line_seq"), ("text_no", "order_id")):
        orders = (
            SlicedWindow.over(orders, ["source_file"], [sort_col], sized_by=lines)
            .row_number(name)
            .rows
        )
    return orders.select(
        *ORDER_KEY,
        "seen_no",
        "text_no",
        "n_lines",
        "n_products",
        "parcels",
        "recipient"
    )


def lines_with_totals(lines: DataFrame, in_place: bool = False) -> DataFrame:
    """Return each line with its order's ``parcels``, its product's total and a flag for repeated products."""
    make_window = SlicedWindow.in_place if in_place else SlicedWindow.over
    with_totals = (
        make_window(
            with_product(filter_order_lines(lines)), ORDER_KEY, ["product", "line_seq"]
        )
        .totals(per=["product"], product_qty=F.sum("qty"), first_seq=F.min("line_seq"))
        .totals(parcels=F.sum("qty"))
        .rows
    )
    return with_totals.selectExpr(
        "source_file",
        "line_seq",
        "order_id",
        "sku",
        "product",
        "qty",
        "if(product IS NULL, NULL, product_qty) AS product_qty",
        "parcels",
        "product IS NOT NULL AND line_seq > first_seq AS is_repeat",
    )


def first_lines(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` lines of each export, numbered in ``row_no``.

    Spark applies the limit in each task before the shuffle, so this scales to exports of any size.
    """
    row_no = row_number().over(Window.partitionBy("source_file").orderBy("line_seq"))
    leading = lines.withColumn("row_no", row_no).filter(col("row_no") <= count)
    return leading.withColumn("row_no", col("row_no").cast("bigint"))


def get_weighed_lines(
    lines: DataFrame, products: Sequence[str] = WEIGHED_PRODUCTS
) -> DataFrame:
    """Return lines for products sold by weight, with numeric ``case_kg`` and its formatted note ``token``."""
    return (
        with_product(lines)
        .filter(is_product("sku", products))
        .withColumns({"case_kg": case_weight("sku"), "token": weight_token("sku")})
    )
