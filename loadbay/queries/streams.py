"""The streaming jobs, backfilled from the stored tables with a restart between micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import ingest
from loadbay.queries.common import DEFAULT_RUN_ID
from loadbay.queries.sql import (
    BILLED_KG,
    EXPORT_DAY,
    ORDERS,
    PICK_CELLS,
    PICKED_LINES,
    WITH_EXPORTS,
    WITH_NAMED_EXPORTS,
    manifest_with_notes_sql,
    pick_list_sql,
)
from loadbay.sources import tables
from loadbay.streaming import boards, folder, overdue, sessions, shipments
from loadbay.streaming.replay import replay_archive, replay_tables


def stream_dispatch_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pick lists and a manifest for each export as it arrives, and return the manifest rows."""
    job = partial(folder.dispatch_arrivals, run_id=DEFAULT_RUN_ID)
    return (
        replay_archive(job, tables.drop_files(spark, data_dir))
        .appended(folder.MANIFEST_ROWS)
        .drop("load")
    )


STREAM_DISPATCH_NEW_FILES_SQL = (
    f"{WITH_EXPORTS} FROM {manifest_with_notes_sql('current_lines')}"
)


def stream_dispatch_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch each export as it arrives, resolving columns by header name, and return the pick lists."""
    job = partial(folder.dispatch_arrivals, run_id=DEFAULT_RUN_ID, by_name=True)
    return (
        replay_archive(job, tables.drop_files(spark, data_dir))
        .appended(folder.PICK_ROWS)
        .drop("load")
    )


STREAM_DISPATCH_BY_HEADER_NAME_SQL = f"""{WITH_NAMED_EXPORTS}
SELECT source_file, row_no, * EXCLUDE (source_file, row_no)
FROM {pick_list_sql("accepted", (*PICK_CELLS, "courier_service"))}"""


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file as it arrives, and return the load log."""
    return ingest.read_load_log(
        replay_archive(folder.ingest_arrivals, tables.drop_files(spark, data_dir))
    )


STREAM_INGEST_EXPORTS_SQL = f"""{WITH_EXPORTS}
SELECT source_file,
       CASE WHEN layout IS NOT NULL THEN 'loaded' WHEN ends_with(source_file, '.csv') THEN 'bad_header'
            ELSE 'ignored' END AS status,
       layout, n_accepted, n_rejected, cases
FROM drop_files LEFT JOIN (
    SELECT source_file, order_files.layout, count(line_seq) AS n_accepted,
           any_value(n_records) - n_accepted AS n_rejected, coalesce(sum(qty), 0)::BIGINT AS cases
    FROM order_files LEFT JOIN accepted USING (source_file) GROUP BY 1, 2) USING (source_file)"""


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file as it arrives, and return the line table, which contains every record exactly once."""
    return ingest.read_loaded_lines(
        replay_archive(folder.ingest_arrivals, tables.drop_files(spark, data_dir))
    )


STREAM_NEW_FILES_SQL = f"{WITH_EXPORTS} FROM accepted"


def stream_pick_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of the cases to pick per export day and product."""
    store = replay_tables(
        boards.track_pick_totals, arrived_at=tables.order_lines(spark, data_dir)
    )
    return store.current(boards.PICK_TOTALS)


STREAM_PICK_TOTALS_SQL = f"""
SELECT {EXPORT_DAY} AS day, product, count(*) AS n_lines, sum(qty)::BIGINT AS cases,
       max(arrived_at) AS last_arrived_at
FROM {PICKED_LINES} GROUP BY ALL"""


def stream_hourly_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, parcels, weight and COD amounts per hour and courier service, including late data."""
    store = replay_tables(
        boards.track_hourly_dispatch, arrived_at=tables.order_lines(spark, data_dir)
    )
    return store.current(boards.HOURLY_DISPATCH)


STREAM_HOURLY_DISPATCH_SQL = f"""
SELECT to_timestamp(floor(epoch(exported_at) / 3600) * 3600) AS hour_start,
       coalesce(courier_service, '') AS courier_service, count(*) AS n_orders,
       coalesce(sum(parcels), 0)::BIGINT AS parcels, coalesce(sum({BILLED_KG}), 0)::BIGINT AS weight_kg,
       coalesce(sum(cod_account), 0)::DECIMAL(28, 2) AS cod_total
FROM {ORDERS} GROUP BY 1, 2"""


def stream_ship_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each order id once, and hold its duplicates from later or copied exports."""
    store = replay_tables(
        shipments.release_orders_once, arrived_at=tables.order_lines(spark, data_dir)
    )
    return shipments.get_release_decisions(store)


STREAM_SHIP_ONCE_SQL = """
SELECT *, CASE WHEN row_number() OVER arrivals = 1 THEN 'released' ELSE 'held' END AS status,
       first(source_file) OVER arrivals AS released_file
FROM (SELECT source_file, order_id, min(arrived_at) AS arrived_at
      FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL)
WINDOW arrivals AS (PARTITION BY order_id ORDER BY arrived_at, source_file)"""


def stream_current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest shipment for each order id as corrected exports arrive."""
    store = replay_tables(
        shipments.track_current_shipments,
        arrived_at=tables.order_lines(spark, data_dir),
    )
    return store.current(shipments.CURRENT_SHIPMENTS)


STREAM_CURRENT_SHIPMENTS_SQL = f"""
SELECT order_id, source_file, version_at AS exported_at, count(*) OVER versions AS n_versions, parcels,
       {BILLED_KG} AS weight_kg, recipient, address, cod_account
FROM {ORDERS} WINDOW versions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (versions ORDER BY version_at DESC, source_file DESC) = 1"""


def stream_recipient_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each recipient's orders, starting a new session after a gap of more than six hours."""
    store = replay_tables(
        sessions.track_recipient_sessions,
        arrived_at=tables.order_lines(spark, data_dir),
    )
    return store.current(sessions.SESSIONS)


STREAM_RECIPIENT_SESSIONS_SQL = """
WITH pauses AS (
    SELECT *, epoch_us(exported_at) - lag(epoch_us(exported_at)) OVER (PARTITION BY recipient ORDER BY exported_at)
              > 21600000000 AS follows_pause
    FROM order_lines WHERE order_id IS NOT NULL AND recipient IS NOT NULL)
SELECT recipient, min(exported_at) AS first_at, max(exported_at) AS last_at, count(DISTINCT order_id) AS n_orders,
       count(*) AS n_lines, coalesce(sum(qty), 0)::BIGINT AS cases
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY recipient ORDER BY exported_at) AS burst
      FROM pauses)
GROUP BY recipient, burst"""


def stream_overdue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export was processed within an hour of arriving."""
    store = replay_tables(
        overdue.track_overdue_files,
        arrived_at=tables.drop_files(spark, data_dir).drop("content"),
        processed_at=tables.processed_files(spark, data_dir),
    )
    return store.current(overdue.FILE_STATUS)


STREAM_OVERDUE_FILES_SQL = """
SELECT *, CASE WHEN epoch_us(processed_at) - epoch_us(arrived_at) <= 3600000000 THEN 'on_time'
               WHEN processed_at IS NOT NULL THEN 'late' ELSE 'unprocessed' END AS status
FROM (SELECT source_file, arrived_at,
             (SELECT min(processed_at) FROM processed_files AS entry
              WHERE entry.source_file = file.source_file AND processed_at >= arrived_at) AS processed_at
      FROM drop_files AS file WHERE ends_with(source_file, '.csv'))"""
