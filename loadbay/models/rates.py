"""Estimate per-unit product rates, such as weight or price, from totals that are only exported per order.

This is a regression with one coefficient per product, solved entirely with grouped aggregations so that it scales
to any number of orders or products. Multiplicative updates keep the rates positive, and outlier orders whose total
is off by a large factor get almost no weight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, nullif, nvl, struct

from loadbay.functions.clock import utc_day
from loadbay.functions.products import case_weight
from loadbay.layouts import ORDER_KEY
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans.orders import filter_order_lines, with_product
from loadbay.workspace import cached, stage

MAX_PASSES = 20
# Convergence threshold on the mean estimated relative error of the rates.
TOLERANCE = 0.003


def learn_case_weights(lines: DataFrame) -> DataFrame:
    """Estimate each product's grams per case (``case_g``), along with the number of orders used (``n_orders``)."""
    items = _aggregate_order_items(
        with_product(lines), col("product"), col("qty"), ["weight_g"]
    )
    with cached(items.filter("weight_g > 0")) as train_items:
        return fit_rates(train_items, "weight_g").selectExpr(
            "item AS product", "n_orders", "rate AS case_g"
        )


def predict_cod_amounts(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict cash-on-delivery amounts for orders on or after ``cutoff``, using prices fitted on earlier orders.

    Cases whose SKU encodes a weight are priced per kilogram. Products with no sales history fall back to the
    median price per case.
    """
    items = stage(build_weighed_items(lines, ["exported_at", "cod_account"]), "items")
    is_before_cutoff = utc_day("exported_at") < cutoff
    with cached(
        items.filter(is_before_cutoff).filter("cod_account > 0").repartition(*ORDER_KEY)
    ) as train_items:
        prices = fit_rates(train_items, "cod_account")
        fallback_price = train_items.selectExpr(
            "percentile_approx(double(cod_account) / order_cases, 0.5)"
        ).first()[0]
    return (
        items.filter(~is_before_cutoff)
        .join(prices, "item", "left")
        .groupBy(*ORDER_KEY)
        .agg(
            F.sum("cases").alias("cases"),
            F.max("cod_account").alias("cod_account"),
            expr(
                f"round(sum(coalesce(units * rate, cases * double({fallback_price or 0}))), 2) AS predicted_cod"
            ),
        )
    )


def fit_rates(items: DataFrame, total_col: str) -> DataFrame:
    """Fit a ``rate`` per ``item`` so that each order's sum of ``units * rate`` approximates ``total_col``.

    Rates are initialised with ``median_rate``. Each iteration scales an item's rate by the residuals of the orders
    containing it, giving more weight to orders where the item makes up a large share of the total.
    """
    rates = prepare_lookup_table(
        items.groupBy("item").agg(median_rate(total_col).alias("rate"))
    )
    for _ in range(MAX_PASSES):
        rates = prepare_lookup_table(_update_rates(items, rates, total_col))
        if (
            rates.selectExpr("sum(n_orders * abs(own_error)) / sum(n_orders)").first()[
                0
            ]
            or 0
        ) < TOLERANCE:
            break
    return rates.drop("own_error")


def median_rate(total_col: str) -> Column:
    """Return an item's median ``total_col`` per unit over single-item orders, falling back to all its orders."""
    median = f"percentile_approx(if({total_col} > 0 AND {{}}, double({total_col}) / order_units, NULL), 0.5)"
    return expr(
        f"coalesce({median.format('units = order_units')}, {median.format('true')})"
    )


def _update_rates(items: DataFrame, rates: DataFrame, total_col: str) -> DataFrame:
    """Run one iteration, bounding the step size so that outlier totals cannot drive a rate to zero or infinity.

    ``own_error`` is the error a rate would need to have to fully explain the residuals of its orders.
    """
    return (
        items.join(rates.selectExpr("item", "rate AS old_rate"), "item")
        .withColumn(
            "fitted", expr("sum(units * old_rate)").over(Window.partitionBy(*ORDER_KEY))
        )
        .selectExpr(
            "item",
            "old_rate",
            f"ln({total_col} / fitted) AS error",
            "units * old_rate / fitted AS share",
        )
        .withColumn("trust", expr("share * share / (1 + pow(error / 0.1, 2))"))
        .groupBy("item")
        .agg(
            expr("count(*) AS n_orders"),
            expr("max(old_rate) * exp(tanh(sum(trust * error) / sum(trust))) AS rate"),
            expr("sum(trust * error) / sum(trust * share) AS own_error"),
        )
    )


def build_weighed_items(lines: DataFrame, order_columns: list[str]) -> DataFrame:
    """Build order items with ``units`` in kilograms if the SKU encodes a case weight, and in cases otherwise."""
    kg = nullif(case_weight("sku"), lit(0))
    item = struct("product", isnotnull(kg).alias("by_weight"))
    return _aggregate_order_items(
        with_product(lines), item, col("qty") * nvl(kg, lit(1)), order_columns
    )


def _aggregate_order_items(
    lines: DataFrame, item: Column, units: Column, order_columns: list[str]
) -> DataFrame:
    """Aggregate to one row per order and item, keeping orders where every line has a SKU and a positive quantity.

    Lines are aggregated first, so each order's window has one row per product regardless of its line count.
    The result stays partitioned by order, so later passes over it need no further shuffle.
    """
    items = (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY, item.alias("item"))
        .agg(
            F.sum("qty").alias("cases"),
            F.sum(units).cast("double").alias("units"),
            expr("every(sku IS NOT NULL AND coalesce(qty, 0) > 0) AS is_usable"),
            F.min(struct("line_seq", *order_columns)).alias("first"),
        )
    )
    order_aggs = {
        "order_cases": "sum(cases)",
        "order_units": "sum(units)",
        "is_usable": "every(is_usable)",
        "first": "min(first)",
    }
    order_window = Window.partitionBy(*ORDER_KEY)
    return (
        items.withColumns(
            {
                name: expr(aggregate).over(order_window)
                for name, aggregate in order_aggs.items()
            }
        )
        .filter("is_usable")
        .select(
            *ORDER_KEY,
            "item",
            "cases",
            "units",
            "order_cases",
            "order_units",
            "first.*",
        )
    )
