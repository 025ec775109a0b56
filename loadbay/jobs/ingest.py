"""Ingest exports into a lines table, with a quarantine table for rejected records and a per-file load log.

The three tables share a store, so they are committed atomically. Reloading a file supersedes its rows
without rewriting those of other files: the log tracks the current load for each file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadbay.functions.aggregates import total
from loadbay.layouts import EXPORT_COLUMNS, ORDER_LAYOUTS, schema_of
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.sinks.store import Load, Store, Table
from loadbay.sources.drop_folder import DropFolder
from loadbay.sources.parsing import (
    BAD_HEADER,
    get_accepted_lines,
    get_listed_files,
    parse_records,
    get_rejections,
)
from loadbay.sources.records import UNREADABLE, Exports
from loadbay.workspace import cached

LINES = Table(
    "lines",
    f"source_file string, line_seq bigint, layout string, {schema_of(EXPORT_COLUMNS)}",
)
QUARANTINE = Table(
    "quarantine",
    "source_file string, record_no bigint, reason string, n_fields bigint, bad_column string, "
    "bad_value string, part_no bigint, content string, missing_headers array<string>, repeated_headers array<string>",
)
LOG = Table(
    "log",
    "source_file string, status string, layout string, n_accepted bigint, n_rejected bigint, cases bigint",
)


def ingest_folder(
    spark: SparkSession, input_dir: str, store_dir: str, by_name: bool = False
) -> Store:
    """Load every export currently in the folder. ``by_name`` also accepts files with reordered or extra columns."""
    folder = DropFolder(spark, input_dir)
    folder.require_apart_from(store_dir)
    store = Store(spark, store_dir)
    with store.load() as load:
        exports = folder.read()
        load_exports(exports.by_header_name() if by_name else exports, load)
    return store


def load_exports(exports: Exports, load: Load) -> DataFrame:
    """Write one load and return its quarantined rows. Log counts are computed from the rows actually written."""
    with cached(parse_records(exports)) as parsed:
        lines = load.append(LINES, get_accepted_lines(parsed))
        rejected = load.append(QUARANTINE, get_rejections(parsed))
        load.append(LOG, _build_load_log(get_listed_files(parsed), lines, rejected))
    return rejected


def _build_load_log(
    files: DataFrame, lines: DataFrame, rejected: DataFrame
) -> DataFrame:
    counts = (
        lines.selectExpr("source_file", "true AS is_accepted", "qty")
        .union(rejected.filter("part_no = 0").selectExpr("source_file", "false", "0L"))
        .groupBy("source_file")
        .agg(
            expr("count_if(is_accepted) AS n_accepted"),
            expr("count_if(NOT is_accepted) AS n_rejected"),
            total("qty").alias("cases"),
        )
    )
    is_loaded = f"layout IN {tuple(layout.name for layout in ORDER_LAYOUTS)}"
    return files.join(counts, "source_file", "left").selectExpr(
        "source_file",
        f"""CASE WHEN layout IS NULL THEN 'ignored' WHEN {is_loaded} THEN 'loaded'
                 WHEN layout = '{UNREADABLE}' THEN layout ELSE '{BAD_HEADER}' END AS status""",
        f"if({is_loaded}, layout, NULL) AS layout",
        *(
            f"if({is_loaded}, coalesce({name}, 0), NULL) AS {name}"
            for name in counts.columns[1:]
        ),
    )


def read_loaded_lines(store: Store) -> DataFrame:
    return _read_latest_loads(store, LINES)


def read_quarantine(store: Store) -> DataFrame:
    return _read_latest_loads(store, QUARANTINE)


def read_load_log(store: Store) -> DataFrame:
    return _read_latest_loads(store, LOG)


def _read_latest_loads(store: Store, table: Table) -> DataFrame:
    """Read the rows from each file's latest load. Few files are reloaded, so the anti-join rarely shuffles."""
    rows = store.appended(table)
    if len(store.loads) > 1:
        loads = store.appended(LOG).select("source_file", "load")
        superseded = loads.exceptAll(loads.groupBy("source_file").agg(F.max("load")))
        rows = rows.join(
            prepare_lookup_table(superseded), ["source_file", "load"], "left_anti"
        )
    return rows.select(*table.columns)
