"""Queries for warehouse picking and courier shipping."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans import shipping, warehouse
from loadbay.queries.sql import (
    BILLED_KG,
    EXPORT_DAY,
    ORDERS,
    PLACED_ORDERS,
    PRODUCT,
    PRODUCT_QUANTITIES,
    format_columns,
)
from loadbay.sources import tables


def bulk_pick_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cases per product in each export."""
    return warehouse.bulk_pick_totals(tables.order_lines(spark, data_dir))


BULK_PICK_TOTALS_SQL = f"""
SELECT source_file, product, substr(product, 3, 3) AS unit, sum(qty)::BIGINT AS cases, count(*) AS n_orders,
       max(qty) AS largest_order_cases
FROM {PRODUCT_QUANTITIES} GROUP BY ALL"""


def parcel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one label per parcel, numbered within its order."""
    return warehouse.parcel_labels(tables.order_lines(spark, data_dir))


PARCEL_LABELS_SQL = f"""
SELECT source_file, order_id,
       row_number() OVER (whole ORDER BY {PRODUCT} NULLS LAST, line_seq) AS parcel_no,
       count(*) OVER whole AS n_parcels, sku, recipient, city
FROM (SELECT source_file, order_id, line_seq, sku, unnest(range(qty)) FROM order_lines WHERE qty > 0)
JOIN (SELECT source_file, order_id, recipient, city FROM {ORDERS}) USING (source_file, order_id)
WINDOW whole AS (PARTITION BY source_file, order_id)"""


def pick_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each export's orders sequentially to pick waves of up to 120 cases, never splitting an order."""
    return warehouse.assign_pick_waves(tables.order_lines(spark, data_dir))


PICK_WAVES_SQL = """
WITH RECURSIVE orders AS MATERIALIZED (
    SELECT source_file, order_id, coalesce(sum(qty) FILTER (qty > 0 AND sku IS NOT NULL), 0)::BIGINT AS cases,
           row_number() OVER (PARTITION BY source_file ORDER BY min(line_seq)) AS place
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY source_file, order_id),
waves AS (
    SELECT *, 1::BIGINT AS wave_no, cases AS so_far FROM orders WHERE place = 1
    UNION ALL
    SELECT orders.*, wave_no + (so_far + orders.cases > 120)::BIGINT,
           orders.cases + CASE WHEN so_far + orders.cases > 120 THEN 0 ELSE so_far END
    FROM waves JOIN orders ON orders.source_file = waves.source_file AND orders.place = waves.place + 1)
SELECT source_file, order_id, cases, wave_no, so_far AS wave_cases_so_far FROM waves"""


def merge_same_day_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day orders to the same address and the billed kilograms saved by consolidating them."""
    return shipping.find_same_day_consolidations(tables.order_lines(spark, data_dir))


MERGE_SAME_DAY_SHIPMENTS_SQL = f"""
SELECT {EXPORT_DAY} AS day, recipient, address, city, count(*) AS n_orders,
       sum({BILLED_KG})::BIGINT AS separate_kg, ((sum(weight_g) + 999) // 1000)::BIGINT AS merged_kg,
       separate_kg - merged_kg AS saved_kg, sum(cod_account)::DECIMAL(28, 2) AS cod_total
FROM {PLACED_ORDERS}
WHERE recipient IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND weight_g > 0
GROUP BY 1, 2, 3, 4 HAVING n_orders > 1"""


def daily_cod_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash on delivery by day and courier service, with a month-to-date running total."""
    return shipping.daily_cod_totals(tables.order_lines(spark, data_dir))


DAILY_COD_TOTALS_SQL = f"""
SELECT *, sum(account_total + cash_total)
          OVER (PARTITION BY courier_service, date_trunc('month', day) ORDER BY day)::DECIMAL(28, 2) AS month_to_date
FROM (SELECT {EXPORT_DAY} AS day, coalesce(courier_service, '') AS courier_service, count(*) AS n_orders,
             count(*) FILTER (cod_account IS NULL AND cod_cash IS NULL) AS n_prepaid,
             coalesce(sum(cod_account), 0)::DECIMAL(28, 2) AS account_total,
             coalesce(sum(cod_cash), 0)::DECIMAL(28, 2) AS cash_total
      FROM {PLACED_ORDERS} GROUP BY 1, 2)"""


def destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, parcels, billed weight and cash on delivery by country, county and city, with subtotals."""
    return shipping.destination_rollup(tables.order_lines(spark, data_dir))


_LEVELS = (
    "'city' AS level, dest_country, county, city",
    "'county', dest_country, county, ''",
    "'country', dest_country, '', ''",
    "'all', '', '', ''",
)
DESTINATION_ROLLUP_SQL = f"""
WITH orders AS (
    SELECT {format_columns("coalesce({0}, '') AS {0}", ("dest_country", "county", "city"))},
           parcels, {BILLED_KG} AS kg, cod_account
    FROM {ORDERS})
SELECT level, dest_country, county, city, count(*) AS n_orders, sum(parcels)::BIGINT AS parcels,
       sum(kg)::BIGINT AS weight_kg, sum(cod_account)::DECIMAL(28, 2) AS cod_total
FROM ({format_columns("SELECT {0}, parcels, kg, cod_account FROM orders", _LEVELS, " UNION ALL ")}) GROUP BY ALL"""


def load_courier_pallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack the orders for each day and county onto 500 kg pallets."""
    return shipping.pack_courier_pallets(tables.order_lines(spark, data_dir))


def approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order weight quantiles per county."""
    return shipping.compute_weight_quantiles(tables.order_lines(spark, data_dir))
