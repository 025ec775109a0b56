"""Streaming ingestion from the drop folder. Files arrive complete and never mix, so micro-batches are independent.

Each file is ingested once. Unreadable files are tracked in the ``unread`` table and retried once they can be opened.
A file replaced after ingestion is only reported, by ``get_replaced_files``, since its orders may have shipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.aggregates import total
from loadbay.jobs.ingest import QUARANTINE, load_exports
from loadbay.jobs.publish import INDEX_SCHEMA, write_manifests, write_order_pick_lists
from loadbay.layouts import (
    COMMON37,
    MANIFEST,
    PICK_LIST,
    STRING_TYPE,
    INTEGER_TYPE,
    schema_of,
)
from loadbay.plans.manifests import manifests_with_notes
from loadbay.plans.pick_lists import pick_lists
from loadbay.sinks.documents import CSV_WRITER, DocumentWriter
from loadbay.sinks.store import KeyFilter, Load, Store, Table
from loadbay.sources.drop_folder import DropFolder
from loadbay.sources.listing import FILE_VERSIONS_SCHEMA, FOLDER_TIMES_SCHEMA, Listing
from loadbay.sources.parsing import (
    get_accepted_lines,
    parse_records,
    get_rejections,
    filter_shippable_lines,
)
from loadbay.sources.records import UNREADABLE, Exports
from loadbay.streaming.runner import start_load_query
from loadbay.workspace import checkpoint, meanwhile, write_with_metrics, stage

_ROW_KEY = "source_file string, row_no bigint, order_id string"

PICK_ROWS = Table(
    "pick_rows", f"{_ROW_KEY}, {schema_of(PICK_LIST.columns, order_label=STRING_TYPE)}"
)
MANIFEST_ROWS = Table(
    "manifest_rows",
    f"{_ROW_KEY}, {schema_of(MANIFEST.columns, parcels=INTEGER_TYPE, weight_kg=INTEGER_TYPE)}",
)
DOCUMENTS = Table("index", INDEX_SCHEMA)
SKIPPED = Table("skipped", QUARANTINE.schema)
# Keyed tables use tiered compaction, so each trigger reads few folders no matter how long the stream has run.
FILES = Table(
    "files", f"{FILE_VERSIONS_SCHEMA}, was_replaced boolean", key=("source_file",)
)
UNREAD = Table("unread", FILE_VERSIONS_SCHEMA, key=("source_file",))
FOLDERS = Table("folders", FOLDER_TIMES_SCHEMA, key=("folder",))

BATCH_BYTES_SETTING = "spark.loadbay.batchBytes"


def ingest_arrivals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
    by_name: bool = False,
) -> StreamingQuery:
    """Load each arriving file once into the line table, the quarantine and the load log.

    With ``by_name``, exports with reordered or extra columns are also loaded.
    """

    def ingest(exports: Exports, load: Load) -> DataFrame:
        return load_exports(exports.by_header_name() if by_name else exports, load)

    return _watch_folder(spark, input_dir, store_dir, ingest, interval)


def dispatch_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    interval: str | None = None,
    writer: DocumentWriter = CSV_WRITER,
    by_name: bool = False,
) -> StreamingQuery:
    """Generate pick lists and a manifest with packing notes once for each arriving export.

    With ``by_name``, every file with the warehouse columns gets pick lists, plus a manifest if it also has the
    courier columns.
    """

    def dispatch(exports: Exports, load: Load) -> DataFrame:
        parsed = stage(parse_records(exports, [COMMON37], by_name), "records")
        skipped = load.append(SKIPPED, get_rejections(parsed))
        lines = get_accepted_lines(parsed)
        pick_rows = load.append(PICK_ROWS, pick_lists(lines))
        manifest_rows = load.append(
            MANIFEST_ROWS, manifests_with_notes(filter_shippable_lines(lines))
        )
        index = write_order_pick_lists(pick_rows, output_dir, run_id, writer)
        load.append(
            DOCUMENTS,
            index.union(write_manifests(manifest_rows, output_dir, run_id, writer)),
        )
        return skipped

    return _watch_folder(spark, input_dir, output_dir, dispatch, interval)


def get_replaced_files(store: Store) -> DataFrame:
    """Return the files whose size or modification time changed after ingestion. Their new content was not read."""
    return store.current(FILES).filter("was_replaced").select("source_file", "n_bytes")


def _watch_folder(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    handle: Callable[[Exports, Load], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Poll for new files. Each trigger lists changed folders on executors and looks up only their files in the store.

    ``handle`` returns the rejections it stored, which are used to identify unreadable files.
    """
    folder = DropFolder(spark, input_dir)
    folder.require_apart_from(store_dir)
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(64 * 1024**3)))

    def poll_arrivals(store: Store) -> list[Listing]:
        listing = folder.access.listing(store.current(FOLDERS) if store.loads else None)
        files = _mark_retryable_files(
            _find_changed_files(listing.files, store), folder, store
        )
        files, metrics = write_with_metrics(
            checkpoint, files, n_files=count("*"), n_bytes=total("n_bytes")
        )
        n_batches = min(metrics["n_files"], 1 + metrics["n_bytes"] // batch_bytes)
        # A backlog is split across several loads. Only the last load marks its folders as processed.
        pending_folders = listing.folders.withColumn("changed_at", expr("bigint(NULL)"))
        bucket = pmod(xxhash64("source_file"), lit(n_batches))
        return [
            Listing(
                files.filter(bucket == n), pending_folders if n else listing.folders
            )
            for n in reversed(range(n_batches))
        ]

    def write_load(batch: Listing, load: Load) -> None:
        pending_files = batch.files.filter("NOT was_replaced")
        with meanwhile(
            spark,
            lambda: (
                load.upsert(FILES, batch.files),
                load.upsert(FOLDERS, batch.folders),
            ),
        ):
            failed = handle(folder.read(pending_files), load).filter(
                col("reason") == UNREADABLE
            )
            retried = load.before.current(UNREAD).join(
                pending_files, "source_file", "left_semi"
            )
            load.replace(
                UNREAD, retried, pending_files.join(failed, "source_file", "left_semi")
            )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_load_query(
        trigger_stream, store_dir, write_load, interval, poll=poll_arrivals
    )


def _find_changed_files(files: DataFrame, store: Store) -> DataFrame:
    """Return the new or modified ``files``, with ``was_replaced`` set if the store has a different version."""
    version = struct("n_bytes", "changed_at")
    stored = store.current(FILES, KeyFilter(files, "source_file")).select(
        "source_file", version.alias("known")
    )
    changed = files.join(stored, "source_file", "left").filter(
        ~version.eqNullSafe(col("known"))
    )
    return changed.selectExpr(*files.columns, "known IS NOT NULL AS was_replaced")


def _mark_retryable_files(
    changed: DataFrame, folder: DropFolder, store: Store
) -> DataFrame:
    """Treat previously unreadable files as new once they can be opened. Until then, they never trigger a load."""
    unread = store.current(UNREAD)
    if unread.isEmpty():
        return changed
    redelivered = changed.join(unread, "source_file", "left_semi").select(
        *UNREAD.columns
    )
    candidates = checkpoint(
        unread.join(changed, "source_file", "left_anti").union(redelivered)
    )
    readable = folder.read(candidates).files.filter(col("layout") != UNREADABLE)
    retries = candidates.join(readable, "source_file", "left_semi").withColumn(
        "was_replaced", lit(False)
    )
    return changed.join(unread, "source_file", "left_anti").unionByName(retries)
