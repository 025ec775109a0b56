"""Deduplicate orders across corrected and duplicate exports to produce one shipment per order id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.products import billed_kg
from loadbay.layouts import ORDER_KEY, schema_of
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.plans.orders import filter_order_lines, build_order_headers
from loadbay.sinks.store import KeyFilter, Load, Store, Table
from loadbay.streaming.runner import start_load_query
from loadbay.workspace import cached, checkpoint

_ORDER_ARRIVAL_SCHEMA = "source_file string, order_id string, arrived_at timestamp"
_DELIVERY_COLUMNS = ("recipient", "address", "cod_account")

RELEASED = Table("released", _ORDER_ARRIVAL_SCHEMA, key=("order_id",))
HELD = Table("held", _ORDER_ARRIVAL_SCHEMA, key=("order_id", "source_file"))
VERSIONS = Table(
    "versions",
    "source_file string, order_id string, line_seq bigint, exported_at timestamp, "
    + schema_of((*_DELIVERY_COLUMNS, "weight_g", "qty")),
    key=("order_id", "source_file"),
)
CURRENT_SHIPMENTS = Table(
    "current_shipments",
    "order_id string, source_file string, exported_at timestamp, n_versions bigint, parcels bigint, "
    f"weight_kg bigint, {schema_of(_DELIVERY_COLUMNS)}",
    key=("order_id",),
)


def release_orders_once(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Release each order id from the export that arrived first, and mark its duplicates in other exports as held."""
    # Select columns up front, since downstream column pruning does not reach the micro-batch's source.
    return start_load_query(
        lines.select(*RELEASED.columns), store_dir, _update_releases, interval
    )


def get_release_decisions(store: Store) -> DataFrame:
    """Return each order's status per export (``released`` or ``held``) and the file it was released from."""
    released = store.current(RELEASED)
    held = store.current(HELD)
    released_files = released.join(
        held.select("order_id").distinct(), "order_id"
    ).selectExpr("order_id", "source_file AS released_file")
    return released.selectExpr(
        "*", "'released' AS status", "source_file AS released_file"
    ).unionByName(
        held.join(prepare_lookup_table(released_files), "order_id").withColumn(
            "status", lit("held")
        )
    )


def track_current_shipments(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track each order's shipment from its latest export. A late-arriving older export only adds to ``n_versions``."""
    return start_load_query(lines, store_dir, _update_shipments, interval)


def _update_releases(batch: DataFrame, load: Load) -> None:
    """Update releases by arrival time, not batch order: an earlier file that is read later supersedes the release."""
    with cached(_aggregate_order_arrivals(batch)) as incoming:
        order_ids = KeyFilter(incoming, "order_id")
        released, held = (
            checkpoint(load.before.current(table, order_ids))
            for table in (RELEASED, HELD)
        )
        arrivals = incoming.union(released).union(held)
        earliest = expr("min(struct(arrived_at, source_file)) AS first")
        is_repeated = expr("min(source_file) <> max(source_file) AS is_repeated")
        with cached(
            arrivals.groupBy("order_id")
            .agg(earliest, is_repeated)
            .select("order_id", "first.*", "is_repeated")
        ) as first_arrivals:
            load.upsert(RELEASED, first_arrivals)
            # Only order ids that appear in multiple exports have duplicates to hold.
            repeated_orders = first_arrivals.filter("is_repeated").selectExpr(
                "order_id", "source_file AS released_file"
            )
            duplicates = arrivals.join(
                prepare_lookup_table(repeated_orders), "order_id"
            ).filter("source_file <> released_file")
            load.replace(HELD, held, _aggregate_order_arrivals(duplicates))


def _aggregate_order_arrivals(lines: DataFrame) -> DataFrame:
    return (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )


def _update_shipments(batch: DataFrame, load: Load) -> None:
    """Upsert the latest shipments. All versions are kept, since new lines can backdate one to before another."""
    with cached(_aggregate_versions(batch)) as incoming:
        stored = load.before.current(VERSIONS, KeyFilter(incoming, "order_id"))
        with cached(_aggregate_versions(stored.unionByName(incoming))) as versions:
            load.upsert(VERSIONS, versions.join(incoming, list(ORDER_KEY), "left_semi"))
            latest = F.max(
                struct(
                    "exported_at", "source_file", "qty", "weight_g", *_DELIVERY_COLUMNS
                )
            )
            shipments = (
                versions.groupBy("order_id")
                .agg(latest.alias("latest"), count("*").alias("n_versions"))
                .select("order_id", "n_versions", "latest.*")
                .withColumns(
                    {"parcels": col("qty"), "weight_kg": billed_kg("weight_g")}
                )
            )
            load.upsert(CURRENT_SHIPMENTS, shipments)


def _aggregate_versions(lines: DataFrame) -> DataFrame:
    """Aggregate lines into order versions. Both share columns, so this also merges stored versions with new lines."""
    return build_order_headers(
        lines,
        [*_DELIVERY_COLUMNS, "weight_g"],
        qty=F.sum("qty"),
        exported_at=F.min("exported_at"),
    )
