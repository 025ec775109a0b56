"""Maintain a table of each order's current contents. Exports can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from loadbay.layouts import ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.plans.orders import filter_order_lines, with_product
from loadbay.sinks.store import KeyFilter, Store, Table
from loadbay.workspace import cached

# Lines without a SKU are stored with a null product. For an emptied order, that row acts as a tombstone:
# it records the export that emptied the order, so an older export cannot restore its products.
CURRENT_ORDERS = Table(
    "current_orders",
    "order_id string, product string, qty bigint, source_file string, exported_at timestamp",
    key=("order_id", "product"),
)


def merge_exports(lines: DataFrame, store: Store) -> None:
    """Upsert orders from the lines of complete exports. The latest export of an order replaces all its products."""
    incoming = (
        with_product(filter_order_lines(lines))
        .groupBy(*ORDER_KEY, "product")
        .agg(F.sum("qty").alias("qty"), F.min("exported_at").alias("exported_at"))
    )
    with cached(incoming), store.load() as load:
        existing = store.current(CURRENT_ORDERS, KeyFilter(incoming, "order_id"))
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            incoming.withColumn("is_new", lit(True))
        )
        version_key = [*ORDER_KEY, "is_new"]
        latest = (
            combined.groupBy(*version_key)
            .agg(F.min("exported_at").alias("exported_at"))
            .groupBy("order_id")
            .agg(expr("max(struct(exported_at, source_file, is_new)) AS latest"))
            .select("order_id", "latest.*")
        )
        load.replace(
            CURRENT_ORDERS,
            existing,
            combined.drop("exported_at").join(hint_shuffle_join(latest), version_key),
        )


def read_current_orders(store: Store) -> DataFrame:
    return store.current(CURRENT_ORDERS).filter("product IS NOT NULL")
