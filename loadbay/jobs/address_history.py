"""Delivery address history (SCD Type 2) per customer email, corrected for late-arriving exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from loadbay.functions.contacts import email_key
from loadbay.layouts import schema_of
from loadbay.plans.addresses import ADDRESS_COLUMNS, build_address_history
from loadbay.plans.orders import deduplicate_orders
from loadbay.sinks.store import KeyFilter, Store, Table
from loadbay.workspace import cached, checkpoint

PLACED_ORDERS = Table(
    "placed_orders",
    "order_id string, exported_at timestamp, source_file string, line_seq bigint, mailbox string, "
    + schema_of(ADDRESS_COLUMNS),
    key=("order_id", "mailbox"),
)
ADDRESS_HISTORY = Table(
    "address_history",
    f"mailbox string, version_no bigint, {schema_of(ADDRESS_COLUMNS)}, "
    "valid_from timestamp, valid_to timestamp, n_orders bigint",
    key=("mailbox", "version_no"),
)


def update_address_history(lines: DataFrame, store: Store) -> None:
    """Merge new order lines and recompute the address history only for mailboxes whose orders changed.

    A late-arriving export may contain an order's earliest line, which can change the order's timestamp or mailbox.
    """
    columns = ["mailbox", *ADDRESS_COLUMNS]
    mailbox = when(isnotnull("address"), email_key("recipient_email"))
    with cached(
        deduplicate_orders(lines.withColumn("mailbox", mailbox), columns)
    ) as incoming, store.load() as load:
        existing = store.current(PLACED_ORDERS, KeyFilter(incoming, "order_id"))
        changed = load.replace(
            PLACED_ORDERS,
            existing,
            deduplicate_orders(existing.unionByName(incoming), columns),
        )
        mailbox_filter = KeyFilter(changed, "mailbox")
        history = build_address_history(
            checkpoint(load.after.current(PLACED_ORDERS, mailbox_filter))
        )
        load.replace(
            ADDRESS_HISTORY, store.current(ADDRESS_HISTORY, mailbox_filter), history
        )
