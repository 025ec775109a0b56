"""Queries for ingesting exports into tables and updating those tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from loadbay.functions.file_names import is_export
from loadbay.jobs import (
    address_history,
    backfill,
    current_orders,
    ingest,
    migration,
    publish,
    validation,
)
from loadbay.jobs.inferred_load import load_inferred
from loadbay.layouts import AWB30, EXPORT_COLUMNS, MANIFEST
from loadbay.plans import export_files, ledger, manifests
from loadbay.plans.quality import REQUIRED_COLUMNS
from loadbay.queries.common import restore_shared_drop_folder
from loadbay.queries.sql import (
    BILLED_KG,
    CARRIED_COLUMNS,
    EXPORT_DAY,
    MAILBOX,
    ORDERS,
    PLACED_ORDERS,
    PRODUCT,
    PRODUCT_QUANTITIES,
    WITH_EXPORTS,
    format_columns,
    comma_separated,
)
from loadbay.sinks.store import Store
from loadbay.sinks.tables import save_table
from loadbay.sources import tables
from loadbay.sources.archive import read_archive, restore_folder
from loadbay.sources.parsing import REJECTION_COLUMNS, parse_records, get_rejections
from loadbay.workspace import new_folder_path


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all order exports in the drop folder into a single typed table of order lines."""
    store = ingest.ingest_folder(
        spark,
        restore_shared_drop_folder(spark, data_dir),
        new_folder_path(spark, "ingest"),
    )
    return ingest.read_loaded_lines(store).withColumnRenamed("line_seq", "record_no")


INGEST_EXPORTS_SQL = (
    f"{WITH_EXPORTS} SELECT * RENAME (line_seq AS record_no) FROM accepted"
)


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog drop folder, resolving columns by header name.

    The folder includes a very large export and irregular names.
    """
    input_dir = new_folder_path(spark, "backlog")
    restore_folder(tables.backlog_files(spark, data_dir), input_dir)
    return ingest.read_loaded_lines(
        ingest.ingest_folder(
            spark, input_dir, new_folder_path(spark, "ingest"), by_name=True
        )
    )


def load_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder's CSV files into one table with an inferred schema and return per-column control totals."""
    load_result = load_inferred(
        spark,
        restore_shared_drop_folder(spark, data_dir),
        new_folder_path(spark, "inferred"),
    )
    return load_result.columns.drop("name")


LOAD_INFERRED_SCHEMA_SQL = rf"""{WITH_EXPORTS},
cells AS (
    SELECT source_file, unnest(top.fields) AS header, unnest(records.fields) AS value
    FROM records AS top JOIN records USING (source_file)
    WHERE top.record_no = 0 AND len(top.fields) >= 2 AND NOT list_contains(top.fields, '')
      AND len(top.fields) = list_unique(top.fields)
      AND len(records.fields) = len(top.fields) AND records.fields <> top.fields),
profiles AS (
    SELECT header, count(DISTINCT source_file) AS n_files, count(nullif(value, '')) AS n_given,
           count(number) AS n_numbers, bool_or(regexp_matches(number, '^0[0-9]')) AS has_code,
           n_numbers > 0 AND 100 * n_numbers >= 95 * n_given AND NOT has_code AS is_numeric,
           bool_or(contains(number, '.')) AS has_point, sum(number::DECIMAL(38, 2)) AS total
    FROM (SELECT *, if(regexp_full_match(value, '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?'), value, NULL) AS number FROM cells)
    GROUP BY header)
SELECT header, CASE WHEN NOT is_numeric THEN 'text' WHEN has_point THEN 'decimal' ELSE 'integer' END AS column_type,
       n_files, if(is_numeric, n_numbers, n_given) AS n_values, n_given - n_values AS n_rejected,
       if(is_numeric, total, NULL) AS total
FROM profiles"""


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV file in the drop folder with its layout, size, record count and file name timestamp."""
    archive = tables.drop_files(spark, data_dir)
    file_sizes = archive.select("source_file", octet_length("content").alias("n_bytes"))
    return export_files.build_file_inventory(read_archive(archive), file_sizes)


EXPORT_FILE_INVENTORY_SQL = f"""{WITH_EXPORTS}
SELECT source_file, split_part(source_file, '/', -1) AS file_name,
       try_strptime(regexp_replace(regexp_extract(file_name, '_[0-9]{{8}}_[0-9]{{6}}'), '^_0000', '') || '+00',
                    '_%Y%m%d_%H%M%S%z') AS named_at,
       strlen(content) AS n_bytes, layout, CASE WHEN names IS NOT NULL THEN n_records END AS n_records
FROM files JOIN drop_files USING (source_file)"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected files and records with their content, and return the rejection reasons."""
    rejected = get_rejections(
        parse_records(read_archive(tables.drop_files(spark, data_dir)))
    )
    quarantined = save_table(
        rejected, new_folder_path(spark, "quarantine"), ingest.QUARANTINE.name
    )
    return quarantined.filter("part_no = 0").select(*REJECTION_COLUMNS)


QUARANTINE_BAD_RECORDS_SQL = f"""{WITH_EXPORTS}
SELECT source_file, record_no, reason, len(fields) AS n_fields, bad_column,
       fields[list_position(names, bad_column)] AS bad_value
FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT source_file, 0, 'bad_header', NULL, NULL, NULL
FROM files ANTI JOIN order_files USING (source_file)"""


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export and count the values that would lose leading zeros if cast."""
    return export_files.infer_column_types(
        read_archive(tables.drop_files(spark, data_dir))
    )


INFER_EXPORT_TYPES_SQL = rf"""{WITH_EXPORTS},
cells AS (
    SELECT source_file, column_name, trim(field, ' ') AS value
    FROM (SELECT source_file, unnest(names) AS column_name, unnest(fields) AS field
          FROM judged WHERE len(fields) = len(names))
    WHERE field <> '')
SELECT source_file, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(value) AS n_values, count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS n_leading_zeros
FROM (SELECT source_file, unnest(names) AS column_name FROM order_files)
LEFT JOIN cells USING (source_file, column_name) GROUP BY source_file, column_name"""


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid lines separately, and return one row per rule violation."""
    result = validation.validate_lines(
        tables.order_lines(spark, data_dir), new_folder_path(spark, "validation")
    )
    return result.quarantine.selectExpr(
        "source_file", "line_seq", "explode(rules) AS rule", "order_id"
    )


_MISSING = "CASE WHEN coalesce(trim({0}::VARCHAR, ' '), '') = '' THEN 'missing_{0}' END"
VALIDATE_ORDER_LINES_SQL = f"""
FROM (
    SELECT source_file, line_seq, unnest([
        {format_columns(_MISSING, REQUIRED_COLUMNS)},
        CASE WHEN trim(notes, ' ') <> '' THEN 'notes_filled' END,
        CASE WHEN length(sku) = 14 AND NOT regexp_full_match(right(sku, 3), '[0-9]{{3}}')
               OR length(sku) <> 14 AND {PRODUCT} IN ('ZTBAX0002', 'ZTBAX0012') THEN 'bad_case_weight' END
    ]) AS rule, order_id
    FROM order_lines)
WHERE rule IS NOT NULL"""


def migrate_old_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy and current exports into one table partitioned by day, and read it back."""
    store = Store(spark, new_folder_path(spark, "migration"))
    migration.migrate_layouts(tables.read_lines_by_layout(spark, data_dir), store)
    return migration.read_migrated_lines(store)


MIGRATE_OLD_LAYOUT_SQL = f"""
SELECT layout, source_file, line_seq, exported_at, arrived_at, {EXPORT_DAY} AS export_day,
       {comma_separated(EXPORT_COLUMNS)}
FROM (SELECT 'common37' AS layout, * FROM order_lines
      UNION ALL BY NAME SELECT 'warehouse13' AS layout, * FROM warehouse_lines)"""


def repair_courier_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish manifests from line-level exports in the courier layout."""
    manifest_rows = manifests.repair_manifests(tables.courier_lines(spark, data_dir))
    return publish.publish_manifests(manifest_rows, new_folder_path(spark, "repaired"))


_UNQUOTED = """CASE WHEN length({0}) >= 2 AND {0}[1] = '"' AND {0}[-1] = '"' THEN {0}[2:-2] ELSE {0} END AS {0}"""
REPAIR_COURIER_EXPORTS_SQL = f"""
WITH lines AS (
    SELECT * REPLACE ({format_columns(_UNQUOTED, ("shipping_payer", "saturday_delivery", "email"))})
    FROM courier_lines WHERE {format_columns("{0} IS NOT NULL", AWB30.columns, " OR ")}),
marked AS (
    SELECT *, lag(line_seq) OVER file IS NULL
           OR {format_columns("{0} IS DISTINCT FROM lag({0}) OVER file", ("weight_g", *CARRIED_COLUMNS), " OR ")} AS starts
    FROM lines WINDOW file AS (PARTITION BY source_file ORDER BY line_seq)),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY source_file ORDER BY line_seq)::BIGINT AS row_no FROM marked)
SELECT source_file, row_no, n_lines, {comma_separated(MANIFEST.columns)}
FROM (SELECT *, count(*) OVER run AS n_lines, sum(qty) OVER run::BIGINT AS parcels, {BILLED_KG} AS weight_kg
      FROM runs WINDOW run AS (PARTITION BY source_file, row_no))
WHERE starts"""


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exports in batches, in arrival order, into a table holding the latest version of each order."""
    store = Store(spark, new_folder_path(spark, "current-orders"))
    for batch in backfill.split_into_file_batches(tables.order_lines(spark, data_dir)):
        current_orders.merge_exports(batch, store)
    return current_orders.read_current_orders(store)


UPSERT_CURRENT_ORDERS_SQL = f"""
SELECT order_id, product, qty, source_file, version_at AS exported_at
FROM (SELECT source_file, order_id, version_at FROM {ORDERS}
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version_at DESC, source_file DESC) = 1)
JOIN {PRODUCT_QUANTITIES} USING (source_file, order_id)"""


def recipient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 address history for each recipient email, loading batches in arrival order."""
    store = Store(spark, new_folder_path(spark, "address-history"))
    for batch in backfill.split_into_batches(
        tables.order_lines(spark, data_dir), "arrived_at"
    ):
        address_history.update_address_history(batch, store)
    return store.current(address_history.ADDRESS_HISTORY)


RECIPIENT_ADDRESS_HISTORY_SQL = f"""
WITH orders AS (
    SELECT {MAILBOX} AS mailbox, order_id, exported_at, address, city, county FROM {PLACED_ORDERS}
    WHERE contains(recipient_email, '@') AND address IS NOT NULL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY exported_at, order_id)
            - row_number() OVER (PARTITION BY mailbox, address, city, county ORDER BY exported_at, order_id) AS run
    FROM orders),
periods AS (
    SELECT mailbox, address, city, county, run, min(exported_at) AS valid_from, count(*) AS n_orders,
           first(order_id ORDER BY exported_at, order_id) AS first_order
    FROM islands GROUP BY ALL)
SELECT mailbox, row_number() OVER history AS version_no, address, city, county, valid_from,
       lead(valid_from) OVER history AS valid_to, n_orders
FROM periods WINDOW history AS (PARTITION BY mailbox ORDER BY valid_from, first_order)"""


def folder_ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is pending, processed once, reprocessed or no longer present."""
    loaded_files = tables.order_lines(spark, data_dir).select(
        "source_file", "arrived_at"
    )
    drop_files = (
        tables.drop_files(spark, data_dir)
        .filter(is_export("source_file"))
        .drop("content")
    )
    return ledger.get_ledger_status(
        loaded_files.unionByName(drop_files), tables.processed_files(spark, data_dir)
    )


FOLDER_LEDGER_STATUS_SQL = """
WITH events AS (
    SELECT source_file, arrived_at FROM order_lines
    UNION ALL BY NAME SELECT source_file, arrived_at FROM drop_files WHERE ends_with(source_file, '.csv')
    UNION ALL BY NAME SELECT source_file, processed_at FROM processed_files),
files AS (
    SELECT source_file, min(arrived_at) AS arrived_at, min(processed_at) AS first_processed_at,
           count(DISTINCT processed_at) AS n_runs
    FROM events GROUP BY source_file)
SELECT source_file,
       CASE WHEN arrived_at IS NULL THEN 'gone' ELSE ['pending', 'done', 'repeated'][least(n_runs, 2) + 1] END
           AS status,
       arrived_at, first_processed_at, n_runs,
       (floor(epoch(first_processed_at)) - floor(epoch(arrived_at)))::BIGINT AS wait_seconds
FROM files"""
