"""Streaming aggregations of order lines that maintain live warehouse and dispatch totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.aggregates import MONEY_SUM_TYPE, sum_money, total
from loadbay.functions.clock import utc_day, utc_hour
from loadbay.functions.products import billed_kg
from loadbay.layouts import ORDER_KEY, schema_of
from loadbay.plans.orders import build_order_headers, filter_picked_lines
from loadbay.sinks.store import KeyFilter, Load, Table
from loadbay.streaming.runner import start_load_query
from loadbay.workspace import cached

_ORDER_VALUE_COLUMNS = ("exported_at", "courier_service", "weight_g", "cod_account")

PICK_TOTALS = Table(
    "pick_totals",
    "day date, product string, n_lines bigint, cases bigint, last_arrived_at timestamp",
    key=("day", "product"),
)
ORDERS = Table(
    "orders",
    "source_file string, order_id string, line_seq bigint, "
    + schema_of((*_ORDER_VALUE_COLUMNS, "qty"), exported_at="timestamp"),
    key=ORDER_KEY,
)
HOURLY_DISPATCH = Table(
    "hourly_dispatch",
    "hour_start timestamp, courier_service string, n_orders bigint, parcels bigint, weight_kg bigint, "
    f"cod_total {MONEY_SUM_TYPE}",
    key=("hour_start", "courier_service"),
)


def track_pick_totals(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain total cases to pick per export day and product. Streaming state is one small row per group."""
    totals = (
        filter_picked_lines(lines)
        .groupBy(utc_day("exported_at").alias("day"), "product")
        .agg(
            count("*").alias("n_lines"),
            F.sum("qty").alias("cases"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return start_load_query(
        totals, store_dir, _upsert_pick_totals, interval, output_mode="update"
    )


def track_hourly_dispatch(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain order, parcel, weight and COD totals per hour and service, even if an order spans micro-batches."""
    return start_load_query(lines, store_dir, _update_hourly_dispatch, interval)


def _upsert_pick_totals(changed: DataFrame, load: Load) -> None:
    load.upsert(PICK_TOTALS, changed)


def _update_hourly_dispatch(batch: DataFrame, load: Load) -> None:
    """Retract the affected orders' previous contributions, possibly from another hour, and add their new values."""
    with cached(_aggregate_orders(batch)) as incoming:
        with cached(
            load.before.current(ORDERS, KeyFilter(incoming, *ORDER_KEY))
        ) as existing:
            merged = _aggregate_orders(existing.unionByName(incoming))
            load.upsert(ORDERS, merged)
            hourly_totals = load.before.current(HOURLY_DISPATCH)
            updated_totals = (
                hourly_totals.union(_compute_hourly_deltas(existing, sign=-1))
                .union(_compute_hourly_deltas(merged, sign=1))
                .groupBy(*HOURLY_DISPATCH.key)
                .agg(
                    *(
                        total(name).alias(name)
                        for name in ("n_orders", "parcels", "weight_kg")
                    ),
                    sum_money("cod_total").alias("cod_total"),
                )
            )
            load.replace(
                HOURLY_DISPATCH, hourly_totals, updated_totals.filter("n_orders > 0")
            )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines into orders. Orders reuse the line columns, so this also merges stored orders with new lines."""
    return build_order_headers(lines, _ORDER_VALUE_COLUMNS, qty=F.sum("qty"))


def _compute_hourly_deltas(orders: DataFrame, sign: int) -> DataFrame:
    measures = (lit(1), col("qty"), billed_kg("weight_g"), col("cod_account"))
    service = coalesce("courier_service", lit(""))
    return orders.select(
        utc_hour("exported_at"), service, *(measure * sign for measure in measures)
    )
