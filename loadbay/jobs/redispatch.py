"""Keep a folder's documents up to date when its exports are corrected in place.

A store next to the documents tracks each export's fingerprint and the documents generated from it. A run reprocesses
only the exports whose content has changed. It saves a write-ahead plan of all affected documents before modifying
any, and commits the store last. After an interruption, the next run can therefore identify partially processed
exports, even if they have since been modified again or reverted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from loadbay.jobs import publish
from loadbay.jobs.ingest import QUARANTINE
from loadbay.layouts import COMMON37
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans.manifests import courier_manifests, manifests_with_notes
from loadbay.plans.pick_lists import pick_lists
from loadbay.sinks.documents import CSV_WRITER, DocumentWriter
from loadbay.sinks.store import KeyFilter, Store, Table
from loadbay.sinks.tables import has_table, read_table, save_table
from loadbay.sources.drop_folder import DropFolder
from loadbay.sources.parsing import (
    get_accepted_lines,
    parse_records,
    get_rejections,
    filter_shippable_lines,
)
from loadbay.workspace import checkpoint, meanwhile, write_with_metrics, stage

EXPORTS = Table(
    "exports", "source_file string, fingerprint string", key=("source_file",)
)
DOCUMENTS = Table("documents", publish.INDEX_SCHEMA, key=publish.INDEX_KEY)
SKIPPED = Table(
    "skipped", QUARANTINE.schema, key=("source_file", "record_no", "part_no")
)


def redispatch_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    with_notes: bool = False,
    writer: DocumentWriter = CSV_WRITER,
    by_name: bool = False,
) -> DataFrame:
    """Write pick lists and manifests for new and changed exports, and withdraw their stale documents.

    Returns an index of the previous and current documents, each with its ``action``: ``added``, ``replaced``,
    ``kept``, or ``withdrawn`` (with null value columns). Documents of exports removed from the folder are retained.
    Nothing is written if nothing has changed. ``with_notes`` and ``by_name`` behave as in ``dispatch_folder``;
    changing either reprocesses every export.
    """
    folder = DropFolder(spark, input_dir)
    store = Store(spark, output_dir)
    folder.require_apart_from(output_dir)
    previous_index = store.current(DOCUMENTS)
    plan_name = f"plan-{len(store.loads)}"
    pending = (
        read_table(spark, output_dir, plan_name)
        if has_table(spark, output_dir, plan_name)
        else previous_index.limit(0)
    )
    options = lit(f" {with_notes=} {by_name=}")
    fingerprints = folder.fingerprints().withColumn(
        "fingerprint", concat("fingerprint", options)
    )
    stale, metrics = write_with_metrics(
        checkpoint, _find_stale_exports(fingerprints, store, pending), n_due=count("*")
    )
    if not metrics["n_due"]:
        return _diff_indexes(previous_index, previous_index, stale)

    key_filter = KeyFilter(stale, "source_file")
    build_manifests = manifests_with_notes if with_notes else courier_manifests
    with store.load() as load:
        parsed = stage(
            parse_records(folder.read(stale), [COMMON37], by_name), "records"
        )
        lines = get_accepted_lines(parsed)
        stage_rows = partial(publish.with_longest, partial(stage, purpose="rows"))
        with meanwhile(
            spark,
            lambda: stage_rows(
                build_manifests(filter_shippable_lines(lines)), "row_no"
            ),
        ) as manifest_future:
            pick_rows, max_pick_rows = stage_rows(pick_lists(lines), "row_no")
        manifest_rows, max_manifest_rows = manifest_future.result()

        write_args = (output_dir, run_id, writer)
        old_docs = store.current(DOCUMENTS, key_filter)
        new_docs = publish.build_pick_list_index(pick_rows, *write_args).union(
            publish.build_manifest_index(manifest_rows, *write_args)
        )
        new_docs = stage(new_docs, "index")
        affected = save_table(
            old_docs.union(pending).union(new_docs).dropDuplicates(publish.INDEX_KEY),
            output_dir,
            plan_name,
        )
        publish.withdraw_documents(
            affected.join(new_docs, list(publish.INDEX_KEY), "left_anti"),
            output_dir,
            writer,
        )
        with meanwhile(
            spark,
            lambda: publish.write_order_pick_lists(
                pick_rows, *write_args, longest=max_pick_rows
            ),
        ):
            publish.write_manifests(
                manifest_rows, *write_args, longest=max_manifest_rows
            )
            load.replace(DOCUMENTS, old_docs, new_docs)
            load.replace(
                SKIPPED, store.current(SKIPPED, key_filter), get_rejections(parsed)
            )
            load.upsert(EXPORTS, stale)
    return _diff_indexes(previous_index, store.current(DOCUMENTS), stale)


def _find_stale_exports(
    fingerprints: DataFrame, store: Store, pending: DataFrame
) -> DataFrame:
    """Return new and changed exports, plus partially processed ones even if they are no longer in the folder."""
    pending_files = pending.select("source_file").distinct()
    completed = store.current(EXPORTS).join(pending_files, "source_file", "left_anti")
    return fingerprints.join(pending_files, "source_file", "full").join(
        completed, EXPORTS.columns, "left_anti"
    )


def _diff_indexes(
    before: DataFrame, after: DataFrame, reprocessed: DataFrame
) -> DataFrame:
    action_expr = """CASE WHEN was_there IS NULL THEN 'added' WHEN path IS NULL THEN 'withdrawn'
                     WHEN is_redone THEN 'replaced' ELSE 'kept' END AS action"""
    return (
        after.join(
            before.selectExpr(*DOCUMENTS.key, "true AS was_there"),
            list(DOCUMENTS.key),
            "full",
        )
        .join(
            prepare_lookup_table(
                reprocessed.selectExpr("source_file", "true AS is_redone")
            ),
            "source_file",
            "left",
        )
        .selectExpr(*DOCUMENTS.key, action_expr, *DOCUMENTS.values)
    )
