"""Incremental dispatch of exports that are not yet recorded in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, lit, now

from loadbay.jobs.publish import publish_manifests, store_pick_lists
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans.ledger import find_unprocessed_files
from loadbay.plans.manifests import courier_manifests
from loadbay.plans.pick_lists import pick_lists
from loadbay.sinks.store import Store, Table
from loadbay.sinks.tables import save_table
from loadbay.sources.tables import SCHEMAS
from loadbay.workspace import meanwhile, stage

LEDGER = Table("ledger", SCHEMAS["processed_files"])

_REPORT_COUNTS = ("n_lines", "n_orders", "n_pick_rows", "n_manifest_rows", "cases")


def open_ledger(processed_files: DataFrame, output_dir: str) -> Store:
    """Open the ledger in ``output_dir``, seeding it with ``processed_files`` if it does not exist yet."""
    ledger = Store(processed_files.sparkSession, output_dir)
    if not ledger.loads:
        with ledger.load() as load:
            load.append(LEDGER, processed_files)
    return ledger


def dispatch_new_files(lines: DataFrame, ledger: Store, run_id: str) -> DataFrame:
    """Save pick lists and write manifests for unprocessed exports, and return a report with one row per export.

    Output goes to ``runs/<n>`` next to the ledger. The ledger is committed last and only then is the run number
    incremented, so an interrupted run is retried in the same directory. Nothing is written if there are no
    new exports.
    """
    new_files = prepare_lookup_table(
        find_unprocessed_files(lines, ledger.appended(LEDGER))
    )
    if new_files.isEmpty():
        return new_files.selectExpr(
            "source_file", *(f"0L AS {name}" for name in _REPORT_COUNTS)
        )
    run_dir = f"{ledger.path}/runs/{len(ledger.loads)}"
    with ledger.load() as load:
        new_lines = stage(
            lines.join(new_files, "source_file", "left_semi"), "new-lines"
        )
        with meanwhile(
            ledger.spark,
            lambda: publish_manifests(courier_manifests(new_lines), run_dir),
        ) as manifest_future:
            pick_rows = store_pick_lists(
                pick_lists(new_lines), run_dir, sized_by=new_lines
            )
        report = save_table(
            _build_report(new_lines, pick_rows, manifest_future.result()),
            run_dir,
            "report",
        )
        load.append(
            LEDGER, report.withColumns({"processed_at": now(), "run_id": lit(run_id)})
        )
    return report


def _build_report(
    lines: DataFrame, pick_rows: DataFrame, manifest_rows: DataFrame
) -> DataFrame:
    line_counts = lines.groupBy("source_file").agg(
        count("*").alias("n_lines"), countDistinct("order_id").alias("n_orders")
    )
    pick_counts = pick_rows.groupBy("source_file").agg(
        count("*").alias("n_pick_rows"), F.sum("qty").alias("cases")
    )
    manifest_counts = manifest_rows.groupBy("source_file").agg(
        count("*").alias("n_manifest_rows")
    )
    report = line_counts.join(pick_counts, "source_file", "left").join(
        manifest_counts, "source_file", "left"
    )
    return report.fillna(0).select("source_file", *_REPORT_COUNTS)
