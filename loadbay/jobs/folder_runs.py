"""The three daily jobs, each of which generates documents from a folder of CSV exports.

Every job reads all exports in one scan, distinguishes them by ``source_file``, and writes rejected files and
records to its ``skipped`` table. A file must match one of the job's layouts exactly, unless ``by_name`` is set.
In that case only the 13 warehouse columns are required, in any order, and extra columns are allowed.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadbay.functions.file_names import SAFE_NAME_PATTERN, export_stem
from loadbay.jobs.publish import (
    MANIFESTS,
    PICK_LISTS,
    resolve_attempt_folder,
    publish_index,
    publish_per_export,
    store_pick_lists,
    with_longest,
    write_manifests,
    write_order_pick_lists,
)
from loadbay.layouts import (
    COD_PICK_LIST,
    COMMON37,
    CONSOLIDATED_PICK_LIST,
    NOTE_LINES,
    ORDER_KEY,
    ORDER_LAYOUTS,
    PICK_LIST,
    Layout,
)
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.manifests import courier_manifests, manifests_with_notes
from loadbay.plans.notes import DEFAULT_STYLE, NoteStyle, note_lines, packing_notes
from loadbay.plans.pick_lists import consolidated_pick_lists, pick_lists
from loadbay.sinks.documents import CSV_WRITER, DocumentWriter
from loadbay.sinks.tables import save_table
from loadbay.sources.drop_folder import DropFolder
from loadbay.sources.parsing import (
    get_accepted_lines,
    get_listed_files,
    parse_records,
    get_rejections,
    filter_shippable_lines,
)
from loadbay.workspace import meanwhile, stage, staging

SKIPPED = "skipped"


def run_folder(output_dir: str, run_id: str) -> str:
    """Return the output directory for a run. Reruns with the same id write to the same paths."""
    if not re.fullmatch(SAFE_NAME_PATTERN, run_id):
        raise ValueError(f"The run id {run_id!r} cannot be used as a folder name.")
    return f"{output_dir.rstrip('/')}/{run_id}"


def dispatch_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    with_notes: bool = False,
    writer: DocumentWriter = CSV_WRITER,
    with_cod: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Write a pick list for each order and a courier manifest for each export, and return the document index.

    ``with_notes`` adds packing notes to the manifests. ``with_cod`` adds the recipient email and cash-on-delivery
    amount to the pick lists. With ``by_name``, pick lists are generated for every file with the warehouse columns,
    plus a manifest if the file also has the courier columns.
    """
    run_dir = run_folder(output_dir, run_id)
    build_manifests = manifests_with_notes if with_notes else courier_manifests
    layout = COD_PICK_LIST if with_cod else PICK_LIST
    with _stage_records(spark, input_dir, run_dir, [COMMON37], by_name) as parsed:
        lines = get_accepted_lines(parsed)
        shippable = filter_shippable_lines(lines)
        save_manifests = partial(save_table, output_dir=run_dir, name=MANIFESTS)
        save_pick_lists = partial(store_pick_lists, output_dir=run_dir, sized_by=parsed)
        with meanwhile(
            spark,
            lambda: with_longest(save_manifests, build_manifests(shippable), "row_no"),
        ) as save_future:
            pick_rows, max_pick_rows = with_longest(
                save_pick_lists, pick_lists(lines, layout), "row_no"
            )
    manifest_rows, max_manifest_rows = save_future.result()
    attempt = resolve_attempt_folder(pick_rows, manifest_rows, run_dir)
    folder = f"{run_dir}/{attempt}"
    with meanwhile(
        spark,
        lambda: write_manifests(
            manifest_rows, folder, run_id, writer, max_manifest_rows
        ),
    ) as write_future:
        index = write_order_pick_lists(
            pick_rows, folder, run_id, writer, layout, max_pick_rows
        )
    return publish_index(index.union(write_future.result()), run_dir, attempt, writer)


def consolidate_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    writer: DocumentWriter = CSV_WRITER,
    by_name: bool = False,
) -> DataFrame:
    """Write one consolidated pick list per export, named after the export, and return the rows written.

    If an export is still in the folder but no longer has any rows, its previous document is withdrawn.
    """
    with _stage_records(spark, input_dir, output_dir, ORDER_LAYOUTS, by_name) as parsed:
        rows = consolidated_pick_lists(get_accepted_lines(parsed))
        rows = publish_per_export(
            rows,
            output_dir,
            PICK_LISTS,
            CONSOLIDATED_PICK_LIST,
            writer=writer,
            exports=get_listed_files(parsed),
        )
    return rows.select(
        "source_file", export_stem("source_file").alias("document"), *rows.columns[1:]
    )


def write_folder_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    order_id: str | None = None,
    style: NoteStyle = DEFAULT_STYLE,
    writer: DocumentWriter = CSV_WRITER,
    by_name: bool = False,
) -> DataFrame:
    """Write each export's note lines as a document, optionally filtered by ``order_id``, and return the notes table."""
    run_dir = run_folder(output_dir, run_id)
    with _stage_records(spark, input_dir, run_dir, [COMMON37], by_name) as parsed:
        lines, exports = get_accepted_lines(parsed), get_listed_files(parsed)
        if order_id is not None:
            lines = lines.filter(col("order_id") == order_id)
        with meanwhile(
            spark, lambda: stage(packing_notes(lines, style), "notes")
        ) as notes_future:
            window = SlicedWindow.over(
                note_lines(lines, style),
                ["source_file"],
                ["order_id", "sku"],
                sized_by=lines,
            )
            numbered = window.row_number("position").rows
            rows = publish_per_export(
                numbered,
                run_dir,
                NOTE_LINES.name,
                NOTE_LINES,
                writer=writer,
                exports=exports,
            )
        order_totals = rows.groupBy(*ORDER_KEY).agg(
            count("*").alias("n_products"), F.sum("qty").alias("cases")
        )
        return save_table(
            order_totals.join(
                hint_shuffle_join(notes_future.result()), list(ORDER_KEY)
            ),
            run_dir,
            "notes",
        )


@contextmanager
def _stage_records(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    layouts: Sequence[Layout],
    by_name: bool,
) -> Iterator[DataFrame]:
    """Stage the folder's parsed records for the duration of the context. Rejections are saved before it exits."""
    folder = DropFolder(spark, input_dir)
    folder.require_apart_from(run_dir)
    with staging(spark):
        parsed = stage(parse_records(folder.read(), layouts, by_name), "records")
        with meanwhile(
            spark, lambda: save_table(get_rejections(parsed), run_dir, SKIPPED)
        ):
            yield parsed
