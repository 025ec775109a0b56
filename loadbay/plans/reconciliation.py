"""Reconciliation of orders across documents, exports and layouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    struct,
)

from loadbay.functions.aggregates import total
from loadbay.functions.clock import HOUR_MICROS, period_number
from loadbay.layouts import MANIFEST, ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.manifests import SHIPMENT_COLUMNS, courier_manifests
from loadbay.plans.orders import filter_order_lines, deduplicate_orders, product_totals
from loadbay.workspace import checkpoint

# A courier line matches an order line if these columns are equal and their timestamps are close.
MATCH_COLUMNS = ("recipient", "address", "weight_g", "cod_account")


def find_manifest_pick_mismatches(lines: DataFrame) -> DataFrame:
    """Find orders whose manifest parcel count differs from the number of cases picked.

    This happens when an order has multiple manifest rows, or lines without a product (``unlisted_cases``).
    """
    shipments = (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY, *SHIPMENT_COLUMNS)
        .agg(
            F.sum("qty").alias("qty"), expr("sum(if(sku IS NULL, qty, 0)) AS unlisted")
        )
    )
    return (
        shipments.groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("n_shipments"),
            (count("*") * total("qty")).alias("manifest_parcels"),
            (total("qty") - total("unlisted")).alias("picked_cases"),
            total("unlisted").alias("unlisted_cases"),
        )
        .filter("manifest_parcels != picked_cases")
    )


def _pair_consecutive_versions(lines: DataFrame) -> DataFrame:
    """Pair each ``later_file`` of an order with its ``previous_file``.

    Each pair yields two rows, one with each file as ``source_file``.
    """
    versions = (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY)
        .agg(F.min("exported_at").alias("exported_at"))
    )
    return (
        SlicedWindow.over(
            versions, ["order_id"], ["exported_at", "source_file"], sized_by=lines
        )
        .previous("before", "source_file")
        .rows.filter("before IS NOT NULL")
        .selectExpr(
            "order_id",
            "source_file AS later_file",
            "before.source_file AS previous_file",
        )
        .withColumn("source_file", explode(array("later_file", "previous_file")))
    )


def build_manifest_corrections(lines: DataFrame) -> DataFrame:
    """List the previous shipments to ``cancel`` and the new ones to ``book`` for each re-export of an order.

    A shipment needs no ``action`` if the other export has one that matches on every column except the barcode.
    ``manifest_row`` is the shipment's row number in its own export's manifest.
    """
    compare_cols = [name for name in MANIFEST.columns if name != "barcode"]
    action = expr("if(source_file = previous_file, 'cancel', 'book') AS action")
    return (
        _pair_consecutive_versions(lines)
        .join(hint_shuffle_join(courier_manifests(lines)), list(ORDER_KEY))
        .groupBy("order_id", "later_file", "previous_file", *compare_cols)
        # The list is bounded: matching shipments in one export differ only by grams within a billed kilogram.
        .agg(
            collect_list(
                struct(action, col("row_no").alias("manifest_row"), "barcode")
            ).alias("alike")
        )
        .filter("array_min(alike.action) = array_max(alike.action)")
        .selectExpr("*", "inline(alike)", "later_file AS source_file")
        .select(
            *ORDER_KEY, "action", "manifest_row", "previous_file", *MANIFEST.columns
        )
    )


def reexport_changes(lines: DataFrame) -> DataFrame:
    """List the products added, removed or changed between consecutive exports of each order."""
    return (
        _pair_consecutive_versions(lines)
        .join(hint_shuffle_join(product_totals(lines)), list(ORDER_KEY))
        .groupBy("order_id", "later_file", "previous_file", "product")
        .agg(
            expr(
                "max(if(source_file = previous_file, coalesce(qty, 0), NULL)) AS old_qty"
            ),
            expr(
                "max(if(source_file = later_file, coalesce(qty, 0), NULL)) AS new_qty"
            ),
        )
        .filter("NOT old_qty <=> new_qty")
        .selectExpr(
            "order_id",
            "later_file AS source_file",
            "product",
            "previous_file",
            "CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END change",
            "old_qty",
            "new_qty",
        )
    )


def compare_layouts(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Report whether each order in the old layout appears in the new layout with the same contents."""
    products = _get_first_export_products(old_lines, "old").unionByName(
        _get_first_export_products(new_lines, "new"), allowMissingColumns=True
    )
    value_cols = ("old_file", "new_file", "old_qty", "new_qty")
    return (
        products.groupBy("order_id", "product")
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .groupBy("order_id")
        .agg(
            F.max("old_file").alias("old_file"),
            F.max("new_file").alias("new_file"),
            total("old_qty").alias("old_cases"),
            total("new_qty").alias("new_cases"),
            expr("count_if(NOT old_qty <=> new_qty) AS n_differing"),
        )
        .filter("old_file IS NOT NULL")
        .selectExpr(
            "order_id",
            "CASE WHEN new_file IS NULL THEN 'missing' WHEN n_differing = 0 THEN 'same' ELSE 'different' END status",
            "old_file",
            "new_file",
            "old_cases",
            "if(new_file IS NULL, NULL, new_cases) AS new_cases",
            "if(new_file IS NULL, NULL, n_differing) AS n_differing",
        )
    )


def _get_first_export_products(lines: DataFrame, prefix: str) -> DataFrame:
    """Return product totals from each order's first export. An order without products gets one null-product row."""
    return (
        deduplicate_orders(lines)
        .join(
            hint_shuffle_join(product_totals(lines).fillna({"qty": 0})),
            list(ORDER_KEY),
            "left",
        )
        .selectExpr(
            "order_id",
            "product",
            f"source_file AS {prefix}_file",
            f"qty AS {prefix}_qty",
        )
    )


def match_courier_lines(
    courier_lines: DataFrame, lines: DataFrame, within_hours: int = 1
) -> DataFrame:
    """Recover the order id for lines exported in the courier's layout that match exactly one order.

    Joining on delivery details would cause a many-to-many explosion for high-volume addresses. Instead, a
    sweep line over the start and end events of each order's time intervals counts the intervals open at each
    courier line's timestamp. If exactly one is open, it is the one with the latest end time seen so far.
    """
    events = _build_candidate_intervals(lines, within_hours * HOUR_MICROS).selectExpr(
        *MATCH_COLUMNS,
        "order_id",
        "struct(until, order_id) AS span",
        "inline(array(struct(since AS moment, 1 AS step), struct(until + 1 AS moment, -1 AS step)))",
    )
    probes = courier_lines.selectExpr(
        *MATCH_COLUMNS, "unix_micros(exported_at) AS moment", "source_file", "line_seq"
    )
    timeline = checkpoint(events.unionByName(probes, allowMissingColumns=True))
    # Events have a null source_file, so they sort before courier lines with the same timestamp.
    return (
        SlicedWindow.over(
            timeline, MATCH_COLUMNS, ["moment", "source_file", "line_seq", "order_id"]
        )
        .sum_before("n_candidates", "step")
        .max_before("last_to_close", "span")
        .rows.filter("source_file IS NOT NULL")
        .selectExpr(
            "source_file",
            "line_seq",
            "CASE n_candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status",
            "n_candidates",
            "if(n_candidates = 1, last_to_close.order_id, NULL) AS order_id",
        )
    )


def _build_candidate_intervals(lines: DataFrame, tolerance_micros: int) -> DataFrame:
    """Build non-overlapping intervals per order that cover all times within ``tolerance_micros`` of its lines."""
    intervals = (
        filter_order_lines(lines)
        .filter("recipient IS NOT NULL")
        .groupBy(
            *MATCH_COLUMNS,
            "order_id",
            period_number("exported_at", 2 * tolerance_micros + 1).alias("slot"),
        )
        .agg(
            expr(f"min(unix_micros(exported_at)) - {tolerance_micros} AS since"),
            expr(f"max(unix_micros(exported_at)) + {tolerance_micros} AS until"),
        )
    )
    # Each window partition has one row per time slot, so its size is bounded by the date range.
    slot_window = Window.partitionBy(*MATCH_COLUMNS, "order_id").orderBy("slot")
    return intervals.withColumn(
        "since", greatest("since", lag("until").over(slot_window) + 1)
    )
