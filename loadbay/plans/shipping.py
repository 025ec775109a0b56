"""Shipping reports: weights, destinations, pallets and cash on delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from loadbay.functions.aggregates import MONEY_SUM_TYPE, sum_money
from loadbay.functions.clock import utc_day
from loadbay.functions.products import billed_kg
from loadbay.operators.packing import pack_best_fit_decreasing
from loadbay.plans.orders import build_order_headers, deduplicate_orders

PALLET_KG = 500

# A KLL sketch of this size has a normalised rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096

# The destination hierarchy, coarsest first, and the rollup level names for grouping by its first n columns.
DESTINATION_COLUMNS = ("dest_country", "county", "city")
DESTINATION_LEVELS = ("all", "country", "county", "city")


def find_same_day_consolidations(lines: DataFrame) -> DataFrame:
    """Find same-day orders to the same address and compute the billed kilograms saved by shipping them together."""
    address_cols = ["recipient", "address", "city"]
    orders = deduplicate_orders(lines, [*address_cols, "weight_g", "cod_account"])
    separate_kg = F.sum(billed_kg("weight_g"))
    merged_kg = billed_kg(F.sum("weight_g"))
    return (
        orders.dropna(subset=address_cols)
        .filter("weight_g > 0")
        .groupBy(utc_day("exported_at").alias("day"), *address_cols)
        .agg(
            count("*").alias("n_orders"),
            separate_kg.alias("separate_kg"),
            merged_kg.alias("merged_kg"),
            (separate_kg - merged_kg).alias("saved_kg"),
            F.sum("cod_account").alias("cod_total"),
        )
        .filter("n_orders > 1")
    )


def daily_cod_totals(lines: DataFrame) -> DataFrame:
    """Compute daily and month-to-date cash-on-delivery totals per courier service, counting each order once."""
    daily = (
        deduplicate_orders(lines, ["courier_service", "cod_account", "cod_cash"])
        .fillna({"courier_service": ""})
        .groupBy(utc_day("exported_at").alias("day"), "courier_service")
        .agg(
            count("*").alias("n_orders"),
            expr("count_if(cod_account IS NULL AND cod_cash IS NULL) AS n_prepaid"),
            sum_money("cod_account").alias("account_total"),
            sum_money("cod_cash").alias("cash_total"),
        )
    )
    # Each window partition has at most 31 rows.
    window = Window.partitionBy("courier_service", trunc("day", "month")).orderBy("day")
    return daily.withColumn(
        "month_to_date",
        expr("sum(account_total + cash_total)").over(window).cast(MONEY_SUM_TYPE),
    )


def destination_rollup(lines: DataFrame) -> DataFrame:
    """Compute city, county, country and grand totals. Unknown or rolled-up destinations are empty strings."""
    city_totals = (
        build_order_headers(
            lines,
            [*DESTINATION_COLUMNS, "weight_g", "cod_account"],
            parcels=F.sum("qty"),
        )
        .fillna("", subset=list(DESTINATION_COLUMNS))
        .groupBy(*DESTINATION_COLUMNS)
        .agg(
            count("*").alias("n_orders"),
            F.sum("parcels").alias("parcels"),
            F.sum(billed_kg("weight_g")).alias("weight_kg"),
            F.sum("cod_account").alias("cod_total"),
        )
    )
    metric_cols = ("n_orders", "parcels", "weight_kg")
    return (
        city_totals.rollup(*DESTINATION_COLUMNS)
        .agg(
            expr(
                f"array{DESTINATION_LEVELS}[{len(DESTINATION_COLUMNS)} - bit_count(grouping_id())] AS level"
            ),
            *(F.sum(name).alias(name) for name in metric_cols),
            F.sum("cod_total").cast(MONEY_SUM_TYPE).alias("cod_total"),
        )
        .fillna("", subset=list(DESTINATION_COLUMNS))
        .select("level", *DESTINATION_COLUMNS, *metric_cols, "cod_total")
    )


def compute_weight_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order weight per county, without interpolation."""
    sketch = f"kll_sketch_agg_bigint(weight_g, {_QUANTILE_SKETCH_SIZE})"
    quantiles = expr(
        f"kll_sketch_get_quantile_bigint({sketch}, array(0.5D, 0.9D, 0.99D))"
    )
    return (
        build_order_headers(lines, ["county", "weight_g"])
        .dropna(subset=["county", "weight_g"])
        .groupBy("county")
        .agg(count("*").alias("n_orders"), quantiles.alias("grams"))
        .selectExpr(
            "county",
            "n_orders",
            "grams[0] AS p50_g",
            "grams[1] AS p90_g",
            "grams[2] AS p99_g",
        )
    )


def pack_courier_pallets(lines: DataFrame, pallet_kg: int = PALLET_KG) -> DataFrame:
    """Bin-pack orders onto pallets per day and county, so that no two pallets could be merged within capacity."""
    keys = ["day", "county"]
    orders = (
        deduplicate_orders(lines, ["county", "weight_g"])
        .filter("county IS NOT NULL AND weight_g > 0")
        .select(
            "order_id",
            utc_day("exported_at").alias("day"),
            "county",
            billed_kg("weight_g").alias("weight_kg"),
        )
    )
    dated_lines = lines.withColumn("day", utc_day("exported_at"))
    packed = pack_best_fit_decreasing(
        orders, keys, "order_id", "weight_kg", pallet_kg, sized_by=dated_lines
    )
    return packed.selectExpr("order_id", *keys, "weight_kg", "bin_no AS pallet_no")
