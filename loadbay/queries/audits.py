"""Pre-shipment data quality checks for conflicts, duplicates, gaps and mismatches."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.layouts import EXPORT_COLUMNS, ORDER_COLUMNS
from loadbay.plans import notes, quality, reconciliation
from loadbay.queries.sql import (
    ORDERS,
    PLACED_ORDERS,
    PRODUCT,
    PRODUCT_QUANTITIES,
    format_columns,
    manifest_sql,
    note_lines_sql,
)
from loadbay.sources import tables


def reconcile_manifest_with_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose manifest parcel count differs from the number of cases picked."""
    return reconciliation.find_manifest_pick_mismatches(
        tables.order_lines(spark, data_dir)
    )


RECONCILE_MANIFEST_WITH_PICKS_SQL = f"""
FROM (SELECT source_file, order_id, count(*) AS n_shipments, coalesce(sum(parcels), 0)::BIGINT AS manifest_parcels
      FROM {manifest_sql("order_lines")} GROUP BY ALL)
JOIN (SELECT source_file, order_id,
             coalesce(sum(qty) FILTER (sku IS NOT NULL), 0)::BIGINT AS picked_cases,
             coalesce(sum(qty) FILTER (sku IS NULL), 0)::BIGINT AS unlisted_cases
      FROM order_lines GROUP BY ALL) USING (source_file, order_id)
WHERE manifest_parcels <> picked_cases"""


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order-level columns whose values differ between lines of the same order."""
    return quality.find_header_conflicts(tables.order_lines(spark, data_dir))


_CELLS = "SELECT source_file, order_id, line_seq, '{0}' AS column_name, [{0}::VARCHAR] AS value FROM order_lines"
ORDER_HEADER_CONFLICTS_SQL = f"""
SELECT source_file, order_id, column_name, count(DISTINCT value) AS n_values,
       count(*) FILTER (differs) AS n_differing, min(line_seq) FILTER (differs) AS first_differing_seq
FROM (SELECT *, value IS DISTINCT FROM
                first(value) OVER (PARTITION BY source_file, order_id, column_name ORDER BY line_seq) AS differs
      FROM ({format_columns(_CELLS, ORDER_COLUMNS, " UNION ALL ")}) WHERE order_id IS NOT NULL)
GROUP BY ALL HAVING n_values > 1"""


def truncated_note_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose packing note is truncated and report what the courier will not see."""
    return notes.find_truncated_notes(tables.order_lines(spark, data_dir))


TRUNCATED_NOTE_REPORT_SQL = f"""
SELECT source_file, order_id, (sum(length(note_line)) + 2)::BIGINT AS full_length, count(*) AS n_note_lines,
       count(*) FILTER (is_cut) AS n_cut, coalesce(sum(qty) FILTER (is_cut), 0)::BIGINT AS cut_cases,
       min(sku) FILTER (is_cut) AS first_cut_sku
FROM (SELECT *, 1 + sum(length(note_line)) OVER (PARTITION BY source_file, order_id ORDER BY sku) > 511 AS is_cut
      FROM {note_lines_sql("order_lines")} WHERE note_line IS NOT NULL)
GROUP BY ALL HAVING full_length > 511"""


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the product quantities of each re-exported order against its previous version."""
    return reconciliation.reexport_changes(tables.order_lines(spark, data_dir))


REEXPORT_CHANGES_SQL = f"""
WITH steps AS (
    SELECT order_id, source_file,
           lag(source_file) OVER (PARTITION BY order_id ORDER BY version_at, source_file) AS previous_file
    FROM {ORDERS} QUALIFY previous_file IS NOT NULL),
olds AS (
    SELECT steps.*, product, coalesce(qty, 0) AS old_qty FROM steps
    JOIN {PRODUCT_QUANTITIES} AS totals ON totals.order_id = steps.order_id AND totals.source_file = previous_file),
news AS (
    SELECT steps.*, product, coalesce(qty, 0) AS new_qty FROM steps
    JOIN {PRODUCT_QUANTITIES} USING (order_id, source_file))
SELECT order_id, source_file, product, previous_file,
       CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_qty, new_qty
FROM olds FULL JOIN news USING (order_id, source_file, previous_file, product)
WHERE old_qty IS DISTINCT FROM new_qty"""


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that are line-for-line duplicates of an earlier export."""
    return quality.duplicate_exports(tables.order_lines(spark, data_dir))


DUPLICATE_EXPORTS_SQL = f"""
SELECT source_file, first(source_file) OVER (PARTITION BY body ORDER BY arrived_at, source_file) AS original_file,
       n_lines, n_orders
FROM (SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
             list([{format_columns("{0}::VARCHAR", EXPORT_COLUMNS)}] ORDER BY line_seq) AS body
      FROM order_lines GROUP BY source_file)
QUALIFY source_file <> original_file"""


def double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate orders: same recipient, address and contents within 24 hours."""
    return quality.double_order_suspects(tables.order_lines(spark, data_dir))


DOUBLE_ORDER_SUSPECTS_SQL = f"""
SELECT order_id, recipient, exported_at,
       lag(order_id) OVER alike AS previous_order_id, lag(exported_at) OVER alike AS previous_at
FROM {PLACED_ORDERS}
JOIN (SELECT source_file, order_id, list((product, coalesce(qty, 0)) ORDER BY product) AS basket
      FROM {PRODUCT_QUANTITIES} GROUP BY ALL) USING (source_file, order_id)
WHERE recipient IS NOT NULL AND address IS NOT NULL
WINDOW alike AS (PARTITION BY recipient, address, basket ORDER BY exported_at, order_id)
QUALIFY epoch_us(exported_at) - epoch_us(previous_at) <= 86400000000"""


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order numbers missing from the exports of both layouts."""
    order_lines = tables.order_lines(spark, data_dir)
    warehouse_lines = tables.warehouse_lines(spark, data_dir)
    return quality.order_number_gaps(
        order_lines.select("order_id").union(warehouse_lines.select("order_id"))
    )


ORDER_NUMBER_GAPS_SQL = r"""
SELECT number + 1 AS first_missing, lead(number) OVER (ORDER BY number) - 1 AS last_missing,
       last_missing - number AS n_missing
FROM (SELECT DISTINCT try_cast(order_id[5:] AS BIGINT) AS number
      FROM (SELECT order_id FROM order_lines UNION SELECT order_id FROM warehouse_lines)
      WHERE regexp_full_match(order_id, 'nr\. [0-9]{1,18}'))
QUALIFY n_missing > 0"""


def reconcile_old_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order in the legacy layout appears unchanged in the current layout."""
    return reconciliation.compare_layouts(
        tables.warehouse_lines(spark, data_dir), tables.order_lines(spark, data_dir)
    )


_FIRST_VERSION = f"""{{0}}_files AS (
    SELECT order_id, first(source_file ORDER BY exported_at, source_file) AS source_file
    FROM {{0}} WHERE order_id IS NOT NULL GROUP BY order_id),
{{0}}_products AS (
    SELECT order_id, {PRODUCT} AS product, coalesce(sum(qty), 0) AS qty
    FROM {{0}} JOIN {{0}}_files USING (order_id, source_file) WHERE sku IS NOT NULL GROUP BY ALL)"""
RECONCILE_OLD_LAYOUT_SQL = f"""
WITH {format_columns(_FIRST_VERSION, ("warehouse_lines", "order_lines"))},
compared AS (
    SELECT order_id, sum(a.qty) AS old_cases, sum(b.qty) AS new_cases,
           count(*) FILTER (a.qty IS DISTINCT FROM b.qty) AS n
    FROM warehouse_lines_products AS a FULL JOIN order_lines_products AS b USING (order_id, product) GROUP BY 1)
SELECT order_id,
       CASE WHEN b.source_file IS NULL THEN 'missing' WHEN n > 0 THEN 'different' ELSE 'same' END AS status,
       a.source_file AS old_file, b.source_file AS new_file, coalesce(old_cases, 0)::BIGINT AS old_cases,
       CASE WHEN new_file IS NOT NULL THEN coalesce(new_cases, 0)::BIGINT END AS new_cases,
       CASE WHEN new_file IS NOT NULL THEN coalesce(n, 0) END AS n_differing
FROM warehouse_lines_files AS a
LEFT JOIN order_lines_files AS b USING (order_id) LEFT JOIN compared USING (order_id)"""


def match_courier_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each courier-layout line to an order ID using delivery details, totals and export time."""
    return reconciliation.match_courier_lines(
        tables.courier_lines(spark, data_dir), tables.order_lines(spark, data_dir)
    )


MATCH_COURIER_EXPORTS_SQL = f"""
SELECT c.source_file, c.line_seq,
       ['unmatched', 'matched', 'ambiguous'][least(count(DISTINCT o.order_id), 2) + 1] AS status,
       count(DISTINCT o.order_id) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(o.order_id) END AS order_id
FROM courier_lines AS c LEFT JOIN order_lines AS o
    ON c.recipient = o.recipient AND abs(epoch_us(c.exported_at) - epoch_us(o.exported_at)) <= 3600000000
    AND {format_columns("c.{0} IS NOT DISTINCT FROM o.{0}", ("address", "weight_g", "cod_account"), " AND ")}
GROUP BY c.source_file, c.line_seq"""
