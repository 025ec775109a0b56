"""Product reports derived from the exports: catalogue, case weights and demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    unix_date,
)

from loadbay.functions.aggregates import total
from loadbay.functions.clock import utc_day, utc_month
from loadbay.functions.products import (
    case_hundredths,
    clean_product_name,
    unit_of_measure,
)
from loadbay.layouts import ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import (
    filter_picked_lines,
    deduplicate_orders,
    product_totals,
    with_product,
)
from loadbay.workspace import checkpoint

# A product is in class A or B if higher-ranked products account for less than this percentage of all picks.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# 2^14 registers give a standard error of 0.8% on distinct counts.
_SKETCH_LOG_SIZE = 14


def build_product_catalog(lines: DataFrame) -> DataFrame:
    """List each product with its unit, its most frequent name and the shortened label used in packing notes."""
    name_counts = (
        with_product(lines.filter("sku IS NOT NULL"))
        .groupBy("product", "product_name")
        .count()
    )
    most_frequent_name = (
        "min_by(product_name, struct(product_name IS NULL, -count, product_name))"
    )
    return (
        name_counts.groupBy("product")
        .agg(
            expr(f"{most_frequent_name} AS product_name"),
            F.count("product_name").alias("n_names"),
            F.sum("count").alias("n_lines"),
        )
        .withColumns(
            {
                "unit": unit_of_measure("product"),
                "label": clean_product_name("product_name"),
            }
        )
        .select("product", "unit", "product_name", "label", "n_names", "n_lines")
    )


def case_weight_statistics(lines: DataFrame) -> DataFrame:
    """Compute case weight statistics per product and month, weighting each line by its quantity."""
    histogram = (
        with_product(lines)
        .withColumns(
            {"month": utc_month("exported_at"), "weight": case_hundredths("sku")}
        )
        .filter("qty > 0 AND weight IS NOT NULL")
        .groupBy("product", "month", "weight")
        .agg(F.sum("qty").alias("n"))
    )
    # Weights have three digits, so each window partition has at most 1,000 rows.
    month_window = Window.partitionBy("product", "month")
    reaches_half = 2 * F.sum("n").over(month_window.orderBy("weight")) >= F.sum(
        "n"
    ).over(month_window)
    return (
        histogram.withColumn("reaches_half", reaches_half)
        .groupBy("product", "month")
        .agg(
            expr("sum(n) AS cases"),
            expr("sum(double(n) * weight) / 100 AS total_kg"),
            expr("min(weight) / 100 AS min_kg"),
            expr("max(weight) / 100 AS max_kg"),
            expr("sum(double(n) * weight) / 100 / sum(n) AS mean_kg"),
            expr("min(if(reaches_half, weight, NULL)) / 100 AS median_kg"),
        )
    )


def compute_rolling_demand(lines: DataFrame) -> DataFrame:
    """Compute daily cases per product with rolling 7-day and 28-day totals, using each order's first export."""
    order_totals = (
        filter_picked_lines(lines)
        .groupBy(*ORDER_KEY, "product", utc_day("exported_at").alias("day"))
        .agg(F.sum("qty").alias("qty"))
    )
    daily_totals = (
        order_totals.join(
            hint_shuffle_join(deduplicate_orders(lines)), list(ORDER_KEY), "left_semi"
        )
        .groupBy("product", "day")
        .agg(total("qty").alias("cases"))
    )
    # Each window partition has one row per day, so its size is bounded by the date range.
    product_window = Window.partitionBy("product").orderBy(unix_date("day"))
    return daily_totals.withColumns(
        {
            f"cases_{n}d": F.sum("cases").over(product_window.rangeBetween(1 - n, 0))
            for n in (7, 28)
        }
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by order count (``picks``) and assign ABC classes by cumulative share of picks."""
    products = checkpoint(
        product_totals(lines).groupBy("product").agg(F.count("*").alias("picks"))
    )
    ranked = (
        SlicedWindow.over(
            products.withColumn("fewness", -col("picks")), [], ["fewness", "product"]
        )
        .row_number("rank")
        .sum_before("before", "picks")
        .totals(all_picks=F.sum("picks"))
        .rows
    )
    return ranked.selectExpr(
        "product",
        "picks",
        "rank",
        "(before + picks) / all_picks AS cumulative_share",
        f"""CASE WHEN before * 100 < all_picks * {CLASS_A_PERCENT} THEN 'A'
                 WHEN before * 100 < all_picks * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def top_products_by_county(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by cases shipped per county and month, with their share of the total."""
    keys = ["county", "month"]
    sales = (
        filter_picked_lines(lines)
        .filter("county IS NOT NULL AND qty > 0")
        .groupBy("county", utc_month("exported_at").alias("month"), "product")
        .agg(F.sum("qty").alias("cases"))
    )
    # Add each group's subtotal as a row with a null product. It sorts first, so the top-N filter retains it.
    with_subtotals = sales.groupingSets(
        [[*keys, "product"], keys], *keys, "product"
    ).agg(F.sum("cases").alias("cases"))
    rank_window = Window.partitionBy(*keys).orderBy(desc("cases"), "product")
    return (
        with_subtotals.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {count + 1}")
        .withColumn("share", col("cases") / first("cases").over(rank_window))
        .filter("place > 1")
        .selectExpr(*keys, "bigint(place - 1) AS rank", "product", "cases", "share")
    )


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct recipients and orders per product, for each month and for the period ``all``.

    The input is scanned once: monthly HyperLogLog sketches are merged to produce the overall estimate.
    """
    metric_cols = {"n_recipients": "recipient", "n_orders": "order_id"}
    # Hash values first so that empty strings are counted; a sketch over raw strings ignores them.
    sketches = (
        expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_LOG_SIZE}) {name}"
        )
        for name, column in metric_cols.items()
    )
    return (
        with_product(lines.filter("sku IS NOT NULL"))
        .groupBy("product", utc_month("exported_at").alias("month"))
        .agg(F.count("*").alias("n_lines"), *sketches)
        .withColumn(
            "period", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("product", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
    )
