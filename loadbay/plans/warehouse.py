"""Warehouse operations derived from pick lists: bulk picks, pick waves and parcel labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, min_by, struct

from loadbay.functions.products import unit_of_measure
from loadbay.layouts import ORDER_KEY
from loadbay.operators.packing import pack_next_fit
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import filter_order_lines, product_totals, with_product

WAVE_CASES = 120

_LABELS_PER_RUN = 10_000


def bulk_pick_totals(lines: DataFrame) -> DataFrame:
    """Sum cases per export and product, so each product can be picked once for all its orders."""
    return (
        product_totals(lines)
        .groupBy("source_file", "product")
        .agg(
            unit_of_measure("product").alias("unit"),
            F.sum("qty").alias("cases"),
            count("*").alias("n_orders"),
            F.max("qty").alias("largest_order_cases"),
        )
    )


def assign_pick_waves(lines: DataFrame, max_cases: int = WAVE_CASES) -> DataFrame:
    """Pack each export's orders into waves of capacity ``max_cases``, in first-seen order and without splitting any."""
    orders = (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("line_seq").alias("line_seq"),
            expr("sum(if(sku IS NULL, 0, greatest(qty, 0))) AS cases"),
        )
    )
    waves = pack_next_fit(
        orders, ["source_file"], "line_seq", "cases", max_cases, sized_by=lines
    )
    return waves.selectExpr(
        *ORDER_KEY, "cases", "bin_no AS wave_no", "bin_load AS wave_cases_so_far"
    )


def parcel_labels(lines: DataFrame) -> DataFrame:
    """Generate one label per case, numbered within each order in pick sequence. Lines with a null SKU sort last.

    Labels are generated in bounded chunks, so a very large (possibly mistyped) quantity is distributed across tasks.
    """
    lines_with_cases = with_product(filter_order_lines(lines)).withColumns(
        {"is_unlisted": isnull("sku"), "cases": expr("greatest(qty, 0)")}
    )
    lines_with_offsets = (
        SlicedWindow.over(
            lines_with_cases, ORDER_KEY, ["is_unlisted", "product", "line_seq"]
        )
        .sum_before("before", "cases")
        .totals(
            n_parcels=F.sum("cases"),
            first=min_by(struct("recipient", "city"), "line_seq"),
        )
        .rows.filter("cases > 0")
    )
    chunks = lines_with_offsets.withColumn(
        "run_start",
        expr(f"explode(sequence(before + 1, before + cases, {_LABELS_PER_RUN}))"),
    )
    if not lines.filter(col("qty") > _LABELS_PER_RUN).isEmpty():
        # An explicit partition count stops AQE from coalescing these small partitions, which explode into many labels.
        n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, *ORDER_KEY, "run_start")
    parcel_no_expr = f"explode(sequence(run_start, least(run_start + {_LABELS_PER_RUN - 1}, before + cases))) AS parcel_no"
    return chunks.selectExpr(*ORDER_KEY, parcel_no_expr, "n_parcels", "sku", "first.*")
