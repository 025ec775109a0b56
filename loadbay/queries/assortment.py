"""Product queries: catalogue, demand, regional rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans import baskets, products
from loadbay.queries.sql import (
    CASE_KG,
    CLEAN_NAME,
    EXPORT_DAY,
    EXPORT_MONTH,
    PICKED_LINES,
    PLACED_ORDERS,
    PRODUCT,
    PRODUCT_QUANTITIES,
)
from loadbay.sources import tables


def product_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue from both layouts, with each product's unit, most frequent name and packing note label."""
    order_lines = tables.order_lines(spark, data_dir)
    warehouse_lines = tables.warehouse_lines(spark, data_dir)
    return products.build_product_catalog(
        order_lines.unionByName(warehouse_lines, allowMissingColumns=True)
    )


PRODUCT_LABEL_CATALOG_SQL = f"""
SELECT product, substr(product, 3, 3) AS unit, product_name, {CLEAN_NAME} AS label,
       count(product_name) OVER whole AS n_names, sum(n) OVER whole::BIGINT AS n_lines
FROM (SELECT {PRODUCT} AS product, product_name, count(*) AS n
      FROM (FROM order_lines UNION ALL BY NAME FROM warehouse_lines) WHERE sku IS NOT NULL GROUP BY ALL)
WINDOW whole AS (PARTITION BY product)
QUALIFY row_number() OVER (whole ORDER BY product_name IS NULL, n DESC, product_name) = 1"""


def case_weight_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly case weight statistics for each product sold by weight."""
    return products.case_weight_statistics(tables.order_lines(spark, data_dir))


CASE_WEIGHT_STATISTICS_SQL = f"""
SELECT product, month, count(*) AS cases, sum(round(kg * 100)) / 100 AS total_kg, min(kg) AS min_kg,
       max(kg) AS max_kg, total_kg / cases AS mean_kg, list(kg ORDER BY kg)[(cases + 1) // 2] AS median_kg
FROM (SELECT {PRODUCT} AS product, {EXPORT_MONTH} AS month, {CASE_KG} AS kg, unnest(range(qty))
      FROM order_lines WHERE qty > 0 AND kg IS NOT NULL)
GROUP BY product, month"""


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cases per product with trailing 7-day and 28-day totals."""
    return products.compute_rolling_demand(tables.order_lines(spark, data_dir))


ROLLING_PRODUCT_DEMAND_SQL = f"""
WITH days AS (
    SELECT product, {EXPORT_DAY} AS day, coalesce(sum(qty), 0)::BIGINT AS cases
    FROM {PICKED_LINES} SEMI JOIN {PLACED_ORDERS} USING (source_file, order_id) GROUP BY ALL)
SELECT a.product, a.day, a.cases, sum(b.cases) FILTER (a.day - b.day < 7)::BIGINT AS cases_7d,
       sum(b.cases)::BIGINT AS cases_28d
FROM days AS a JOIN days AS b ON a.product = b.product AND a.day - b.day BETWEEN 0 AND 27 GROUP BY 1, 2, 3"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by pick frequency."""
    return products.assign_abc_classes(tables.order_lines(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
SELECT product, picks, rank, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - picks) * 5 < everything * 4 THEN 'A'
            WHEN (so_far - picks) * 20 < everything * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranked AS rank, sum(picks) OVER ranked AS so_far, sum(picks) OVER () AS everything
      FROM (SELECT product, count(*) AS picks FROM {PRODUCT_QUANTITIES} GROUP BY product)
      WINDOW ranked AS (ORDER BY picks DESC, product))"""


def top_products_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by cases shipped for each county and month."""
    return products.top_products_by_county(tables.order_lines(spark, data_dir))


TOP_PRODUCTS_BY_COUNTY_SQL = f"""
SELECT county, month, row_number() OVER (market ORDER BY cases DESC, product) AS rank, product, cases,
       cases / sum(cases) OVER market::DOUBLE AS share
FROM (SELECT county, {EXPORT_MONTH} AS month, product, sum(qty)::BIGINT AS cases
      FROM {PICKED_LINES} WHERE county IS NOT NULL AND qty > 0 GROUP BY ALL)
WINDOW market AS (PARTITION BY county, month) QUALIFY rank <= 5"""


def products_picked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five pick lists and compute their lift."""
    return baskets.find_product_pairs(tables.order_lines(spark, data_dir))


PRODUCTS_PICKED_TOGETHER_SQL = f"""
WITH picks AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM {PRODUCT_QUANTITIES})
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT (source_file, order_id)) FROM picks) / (a.n * b.n) AS lift
FROM picks AS a JOIN picks AS b USING (source_file, order_id)
WHERE a.product < b.product GROUP BY a.product, b.product, a.n, b.n HAVING n_both >= 5"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products ordered together, as candidates for bundles."""
    return baskets.frequent_product_sets(tables.order_lines(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE picks AS MATERIALIZED (SELECT DISTINCT order_id, product FROM {PICKED_LINES}),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM picks),
contained AS (
    SELECT order_id, [product] AS products FROM picks
    UNION ALL
    SELECT order_id, list_append(products, product) AS larger
    FROM contained JOIN picks USING (order_id) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) * 500 >= greatest(5000, (FROM baskets)))
SELECT products, len(products) AS n_products, count(*) AS n_orders, count(*) / (FROM baskets) AS support
FROM contained WHERE len(products) > 1 GROUP BY products"""


def approx_recipients_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recipient and order counts per product, by month and overall."""
    return products.estimate_product_reach(tables.order_lines(spark, data_dir))
