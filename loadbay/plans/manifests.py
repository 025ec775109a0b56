"""Courier manifests: one row per shipment, in the courier's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, min_by, regexp_replace

from loadbay.functions.products import billed_kg
from loadbay.layouts import MANIFEST, ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.notes import DEFAULT_STYLE, NoteStyle, packing_notes
from loadbay.plans.orders import filter_order_lines, without_empty_lines
from loadbay.workspace import small_tasks

# Lines of an order belong to the same shipment if they match on all of these columns.
SHIPMENT_COLUMNS = (
    "weight_g",
    *(
        name
        for name in MANIFEST.columns
        if name not in ("barcode", "parcels", "weight_kg")
    ),
)

# Columns wrapped in an extra pair of quotes in exports that use the courier's layout.
OVERQUOTED_COLUMNS = ("shipping_payer", "saturday_delivery", "email")


def shipments(lines: DataFrame) -> DataFrame:
    """Aggregate each order's lines into shipments, with the total ``qty`` and first ``line_seq`` and ``barcode``."""
    return (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY, *SHIPMENT_COLUMNS)
        .agg(
            F.min("line_seq").alias("line_seq"),
            min_by("barcode", "line_seq").alias("barcode"),
            F.sum("qty").alias("qty"),
        )
    )


def order_shipments(
    lines: DataFrame, style: NoteStyle | None = None, in_place: bool = False
) -> DataFrame:
    """Build manifest rows with a per-order ``row_no``. Include the order's packing note if ``style`` is given."""
    create_window = SlicedWindow.in_place if in_place else SlicedWindow.over_stored
    with small_tasks(lines.sparkSession):
        df = (
            create_window(shipments(lines), ORDER_KEY, ["line_seq"])
            .row_number("row_no")
            .totals(parcels=F.sum("qty"))
            .rows
        )
    if style:
        with_notes_df = df.join(
            hint_shuffle_join(packing_notes(lines, style, in_place)),
            list(ORDER_KEY),
            "left",
        )
        df = with_notes_df.withColumn("notes", coalesce("note", "notes"))
    return _finalise_manifests(df)


def courier_manifests(lines: DataFrame) -> DataFrame:
    """Build the manifest for each export, assigning ``row_no`` lexicographically by order ID.

    One case ships as one parcel, so ``parcels`` is the order's total quantity. An order whose lines
    differ in delivery or payment details gets one row per variant, each with the whole order's parcel count.
    """
    return _finalise_manifests(_numbered(shipments(lines)))


def manifests_with_notes(
    lines: DataFrame, style: NoteStyle = DEFAULT_STYLE
) -> DataFrame:
    """Build manifests with the order's packing note in ``notes``, falling back to the customer's comment.

    Each note is unioned in as an extra row of its order, reusing the shuffle that numbers the shipments. This
    avoids a skewed join, in which a single task would process an order with a very large number of shipments.
    """
    combined_df = shipments(lines).unionByName(
        packing_notes(lines, style), allowMissingColumns=True
    )
    return _finalise_manifests(
        _numbered(combined_df, note=F.max("note")).withColumn(
            "notes", coalesce("note", "notes")
        )
    )


def repair_manifests(courier_lines: DataFrame) -> DataFrame:
    """Rebuild manifests from exports that use the courier's schema but have one row per order line.

    These exports have no order ID, so a shipment is a run of consecutive lines that match on everything
    except barcode and quantity. ``n_lines`` is the length of the run.
    """
    lines = without_empty_lines(courier_lines).withColumns(
        {name: _strip_quotes(name) for name in OVERQUOTED_COLUMNS}
    )
    starts_run = expr(f"int(NOT before <=> struct({', '.join(SHIPMENT_COLUMNS)}))")
    runs_df = (
        SlicedWindow.over(lines, ["source_file"], ["line_seq"])
        .previous("before", *SHIPMENT_COLUMNS)
        .then(lambda df: df.withColumn("starts_run", starts_run))
        .sum_before("runs_before", "starts_run")
        .rows.withColumn("row_no", expr("runs_before + starts_run"))
    )
    return (
        runs_df.groupBy("source_file", "row_no", *SHIPMENT_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            min_by("barcode", "line_seq").alias("barcode"),
            F.sum("qty").alias("parcels"),
        )
        .withColumn("weight_kg", billed_kg("weight_g"))
        .select("source_file", "row_no", "n_lines", *MANIFEST.columns)
    )


def _numbered(df: DataFrame, **order_totals: Column) -> DataFrame:
    """Return the shipment rows of ``df`` with a per-file ``row_no`` and per-order ``parcels`` and ``order_totals``."""
    with small_tasks(df.sparkSession):
        window = SlicedWindow.over_stored(df, ["source_file"], ["order_id", "line_seq"])
    return (
        window.sum_before("shipments_before", expr("int(line_seq IS NOT NULL)"))
        .totals(per=["order_id"], parcels=F.sum("qty"), **order_totals)
        .rows.filter("line_seq IS NOT NULL")
        .withColumn("row_no", expr("shipments_before + 1"))
    )


def _finalise_manifests(df: DataFrame) -> DataFrame:
    with_weight_df = df.withColumn("weight_kg", billed_kg("weight_g"))
    return with_weight_df.select("source_file", "row_no", "order_id", *MANIFEST.columns)


def _strip_quotes(column: str) -> Column:
    return regexp_replace(column, r'(?s)\A"(.*)"\z', "$1")
