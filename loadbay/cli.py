"""Command-line interface. Run with ``python -m loadbay <command>`` or through ``spark-submit``."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import literal
from loadbay.jobs import (
    address_history,
    current_orders,
    folder_runs,
    incremental,
    ingest,
    migration,
    validation,
)
from loadbay.jobs.inferred_load import load_inferred
from loadbay.jobs.line_store import store_lines
from loadbay.jobs.publish import PICK_LISTS, fetch_pick_list, publish_by_recipient
from loadbay.jobs.redispatch import redispatch_folder
from loadbay.layouts import COD_PICK_LIST, PICK_LIST
from loadbay.queries.catalog import discover_queries
from loadbay.session import build_session
from loadbay.sinks.documents import DocumentWriter
from loadbay.sinks.formats import FORMATS
from loadbay.sinks.store import Store
from loadbay.sinks.tables import read_table
from loadbay.sources import tables
from loadbay.streaming import boards, folder, overdue, sessions, shipments

TABLE_UPDATES = {
    "current-orders": current_orders.merge_exports,
    "address-history": address_history.update_address_history,
}
LINE_STREAMS = {
    "pick-totals": boards.track_pick_totals,
    "hourly-dispatch": boards.track_hourly_dispatch,
    "ship-once": shipments.release_orders_once,
    "current-shipments": shipments.track_current_shipments,
    "recipient-sessions": sessions.track_recipient_sessions,
}

# A late-arriving file may keep its old modification time, and by default a stream skips files older than a week.
_STREAM_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": "100000",
}

_ARGUMENTS = {
    "input_dir": {"help": "folder with the input, at any depth"},
    "output_dir": {"help": "folder for the results, apart from the input"},
    "data_dir": {"help": "folder with the Parquet tables"},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "a name that the command 'list' shows",
    },
    "ledger_dir": {"help": "folder into which Parquet files of ledger entries arrive"},
    "table": {"choices": TABLE_UPDATES},
    "job": {"choices": LINE_STREAMS},
    "source_file": {"help": "the export's path within the drop folder"},
    "order_id": {"help": "such as 'nr. 2504'"},
    "--by-name": {
        "action": "store_true",
        "help": "find columns by their headers, in any order and among others",
    },
    "--run-id": {
        "help": "repeat an id to redo that run (default: the time in epoch seconds)"
    },
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "file format of the documents",
    },
    "--with-notes": {
        "action": "store_true",
        "help": "put each order's packing note on the manifest",
    },
    "--with-cod": {
        "action": "store_true",
        "help": "put mailbox and cash on delivery on the pick lists",
    },
    "--order-id": {"help": "only this order"},
    "--interval": {
        "help": "keep running and look this often, such as '1 minute' (default: look once)"
    },
    "--save-to": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}


def _dispatch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write a pick list per order and a courier manifest per export."""
    options = {
        "writer": _create_writer(given),
        "with_cod": given.with_cod,
        "by_name": given.by_name,
    }
    index = folder_runs.dispatch_folder(
        spark,
        given.input_dir,
        given.output_dir,
        given.run_id,
        given.with_notes,
        **options,
    )
    _print_counts("written", index, "kind")
    _report_skipped(spark, folder_runs.run_folder(given.output_dir, given.run_id))


def _redispatch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Update pick lists and manifests from new and corrected exports."""
    actions = redispatch_folder(
        spark,
        given.input_dir,
        given.output_dir,
        given.run_id,
        given.with_notes,
        _create_writer(given),
        given.by_name,
    )
    _print_counts("documents", actions, "action")


def _fetch_pick_list(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show one order's pick list from a run directory."""
    pick_list = fetch_pick_list(
        spark, given.output_dir, given.source_file, given.order_id
    )
    pick_list.show(pick_list.count(), truncate=False)


def _publish_by_recipient(spark: SparkSession, given: argparse.Namespace) -> None:
    """Republish the pick lists in a run directory, naming each file after its recipient."""
    pick_lists = read_table(spark, given.output_dir, PICK_LISTS)
    layout = COD_PICK_LIST if "courier_cod" in pick_lists.columns else PICK_LIST
    print(
        f"pick lists: {publish_by_recipient(pick_lists, given.output_dir, _create_writer(given), layout).count()}"
    )


def _consolidate(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write one document per export with all its pick lists."""
    folder_runs.consolidate_folder(
        spark, given.input_dir, given.output_dir, _create_writer(given), given.by_name
    )
    _report_skipped(spark, given.output_dir)


def _write_notes(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write a document of note lines per export and a table with each order's packing note."""
    options = {"writer": _create_writer(given), "by_name": given.by_name}
    folder_runs.write_folder_notes(
        spark,
        given.input_dir,
        given.output_dir,
        given.run_id,
        given.order_id,
        **options,
    )
    _report_skipped(spark, folder_runs.run_folder(given.output_dir, given.run_id))


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest a directory of exports into an order line table, a quarantine table and a load log."""
    store = ingest.ingest_folder(
        spark, given.input_dir, given.output_dir, given.by_name
    )
    _print_counts("files", ingest.read_load_log(store), "status")


def _load_inferred(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load CSV files with arbitrary layouts into one table with an inferred schema."""
    _print_counts(
        "columns",
        load_inferred(spark, given.input_dir, given.output_dir).columns,
        "column_type",
    )


def _store_lines(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the order lines bucketed by order, so downstream jobs avoid a shuffle."""
    store_lines(tables.order_lines(spark, given.data_dir), given.output_dir)


def _dispatch_new(spark: SparkSession, given: argparse.Namespace) -> None:
    """Dispatch the loaded exports that are not yet recorded in the ledger."""
    ledger = incremental.open_ledger(
        tables.processed_files(spark, given.data_dir), given.output_dir
    )
    report = incremental.dispatch_new_files(
        tables.order_lines(spark, given.data_dir), ledger, given.run_id
    )
    print(f"new exports: {report.count()}")


def _validate(spark: SparkSession, given: argparse.Namespace) -> None:
    """Validate the order lines and write valid and invalid rows separately."""
    result = validation.validate_lines(
        tables.order_lines(spark, given.data_dir), given.output_dir
    )
    result.rule_counts.orderBy("rule").show(truncate=False)


def _migrate(spark: SparkSession, given: argparse.Namespace) -> None:
    """Migrate current and legacy exports into one table, overwriting the days they cover."""
    migration.migrate_layouts(
        tables.read_lines_by_layout(spark, given.data_dir),
        Store(spark, given.output_dir),
    )


def _update(spark: SparkSession, given: argparse.Namespace) -> None:
    """Merge a directory of Parquet order lines into a stored table."""
    lines = spark.read.parquet(literal(given.input_dir), recursiveFileLookup=True)
    TABLE_UPDATES[given.table](lines, Store(spark, given.output_dir))


def _watch_dispatch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write pick lists and a manifest with notes for each newly arrived export."""
    folder.dispatch_arrivals(
        spark,
        given.input_dir,
        given.output_dir,
        given.run_id,
        given.interval,
        _create_writer(given),
        given.by_name,
    ).awaitTermination()
    _watch_status(spark, given)


def _watch_ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest each newly arrived export."""
    folder.ingest_arrivals(
        spark, given.input_dir, given.output_dir, given.interval, given.by_name
    ).awaitTermination()
    _watch_status(spark, given)


def _watch_status(spark: SparkSession, given: argparse.Namespace) -> None:
    """List the files in a watched directory that are not yet readable or were replaced after processing."""
    store = Store(spark, given.output_dir)
    for status, files in (
        ("unread", store.current(folder.UNREAD)),
        ("replaced", folder.get_replaced_files(store)),
    ):
        for (source_file,) in (
            files.select("source_file").orderBy("source_file").toLocalIterator()
        ):
            print(f"{status}: {source_file}")


def _track(spark: SparkSession, given: argparse.Namespace) -> None:
    """Maintain a live table by streaming Parquet order lines from a directory."""
    lines = _read_parquet_stream(spark, given.input_dir, "order_lines")
    LINE_STREAMS[given.job](lines, given.output_dir, given.interval).awaitTermination()


def _track_overdue(spark: SparkSession, given: argparse.Namespace) -> None:
    """Track each export's status from Parquet streams of file arrivals and ledger entries."""
    arrivals = _read_parquet_stream(spark, given.input_dir, "drop_files")
    ledger = _read_parquet_stream(spark, given.ledger_dir, "processed_files")
    overdue.track_overdue_files(
        arrivals, ledger, given.output_dir, given.interval
    ).awaitTermination()


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a ready-made query."""
    result = discover_queries()[given.query](spark, given.data_dir)
    if given.save_to:
        result.write.parquet(given.save_to)
    else:
        result.show()


_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "dispatch": (
        _dispatch,
        "input_dir output_dir --run-id --format --with-notes --with-cod --by-name",
    ),
    "redispatch": (
        _redispatch,
        "input_dir output_dir --run-id --format --with-notes --by-name",
    ),
    "fetch": (_fetch_pick_list, "output_dir source_file order_id"),
    "by-recipient": (_publish_by_recipient, "output_dir --format"),
    "consolidate": (_consolidate, "input_dir output_dir --format --by-name"),
    "notes": (
        _write_notes,
        "input_dir output_dir --run-id --format --order-id --by-name",
    ),
    "ingest": (_ingest, "input_dir output_dir --by-name"),
    "load-any": (_load_inferred, "input_dir output_dir"),
    "store-lines": (_store_lines, "data_dir output_dir"),
    "dispatch-new": (_dispatch_new, "data_dir output_dir --run-id"),
    "validate": (_validate, "data_dir output_dir"),
    "migrate": (_migrate, "data_dir output_dir"),
    "update": (_update, "table input_dir output_dir"),
    "watch-dispatch": (
        _watch_dispatch,
        "input_dir output_dir --run-id --format --interval --by-name",
    ),
    "watch-ingest": (_watch_ingest, "input_dir output_dir --interval --by-name"),
    "watch-status": (_watch_status, "output_dir"),
    "track": (_track, "job input_dir output_dir --interval"),
    "track-overdue": (_track_overdue, "input_dir ledger_dir output_dir --interval"),
    "query": (_query, "query data_dir --save-to"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="loadbay", description="Pick lists, manifests and packing notes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in argument_names.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, run_id=str(int(time.time())))
    subparsers.add_parser("list", help="List the ready-made queries.")

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        args.run(build_session(f"loadbay {args.command}"), args)


def _read_parquet_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    return (
        spark.readStream.schema(tables.SCHEMAS[table])
        .options(**_STREAM_READ_OPTIONS)
        .parquet(literal(path))
    )


def _create_writer(given: argparse.Namespace) -> DocumentWriter:
    return DocumentWriter(FORMATS[given.format])


def _print_counts(title: str, df: DataFrame, group_col: str) -> None:
    counts = sorted(df.groupBy(group_col).count().collect())
    print(
        f"{title}: {', '.join(f'{count} {name}' for name, count in counts) or 'nothing'}"
    )


def _report_skipped(spark: SparkSession, run_dir: str) -> None:
    _print_counts("skipped", read_table(spark, run_dir, folder_runs.SKIPPED), "reason")
    print(f"results: {run_dir}")
