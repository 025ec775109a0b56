"""Delivery data: contact cleaning, address standardization, postal code imputation and address history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct, when

from loadbay.functions.addresses import (
    parse_address,
    normalized_name_key,
    parse_street,
    normalize_address,
)
from loadbay.functions.contacts import (
    clean_email,
    clean_phone,
    clean_postal_code,
    tidy_spaces,
)
from loadbay.layouts import ORDER_KEY
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import build_order_headers
from loadbay.workspace import checkpoint

ADDRESS_COLUMNS = ("address", "city", "county")

_CLEANERS = {
    "recipient": tidy_spaces,
    "phone": clean_phone,
    "recipient_email": clean_email,
    "postal_code": clean_postal_code,
}


def clean_contacts(lines: DataFrame) -> DataFrame:
    """Normalize each order's recipient, phone, email and postal code to the courier's required format."""
    cleaned_cols = (clean(name).alias(name) for name, clean in _CLEANERS.items())
    return build_order_headers(lines, list(_CLEANERS)).select(*ORDER_KEY, *cleaned_cols)


def suggest_postal_codes(lines: DataFrame) -> DataFrame:
    """For each order without a postal code, suggest the latest one used for that address as of its export time."""
    flagged_df = lines.withColumn(
        "is_missing", expr("trim(coalesce(postal_code, '')) = ''")
    )
    orders = build_order_headers(
        flagged_df, ["address", "city", "exported_at", "is_missing", "postal_code"]
    )
    donor = when(
        expr("NOT is_missing AND address IS NOT NULL AND city IS NOT NULL"),
        struct("exported_at", *ORDER_KEY, "postal_code"),
    )
    return (
        SlicedWindow.over(
            orders,
            ["address", "city"],
            ["exported_at", "is_missing", *ORDER_KEY],
            sized_by=flagged_df,
        )
        .max_before("donor", donor)
        .rows.filter("is_missing")
        .selectExpr(
            *ORDER_KEY,
            "donor.postal_code",
            "donor.source_file AS donor_file",
            "donor.order_id AS donor_order_id",
        )
    )


def standard_addresses(lines: DataFrame) -> DataFrame:
    """Parse and standardize addresses, returning one row per raw ``address``, ``city`` and ``county``.

    Abbreviations are expanded. Spelling variants of a street within a town, or of directions within a
    building, are mapped to a canonical spelling. ``is_complete`` is false if the street or number is
    missing, in which case the customer needs to be called.
    """
    raw_df = checkpoint(
        build_order_headers(lines, ADDRESS_COLUMNS)
        .filter("address IS NOT NULL")
        .groupBy(*ADDRESS_COLUMNS)
        .agg(count("*").alias("n_orders"))
    )
    street, number, directions = parse_address("tidy")
    street_type, street_name = parse_street("street")
    parsed_df = (
        raw_df.withColumn("tidy", normalize_address("address"))
        .withColumns({"street": street, "number": number, "directions": directions})
        .withColumns(
            {
                "kind": street_type,
                "name": street_name,
                "town": struct(
                    normalized_name_key("county"), normalized_name_key("city")
                ),
            }
        )
    )
    parsed_df = _with_canonical_spelling(parsed_df, "name", within=["town"])
    parsed_df = _with_canonical_spelling(
        parsed_df, "directions", within=["town", "name", "number"]
    )
    return parsed_df.selectExpr(
        *ADDRESS_COLUMNS,
        "n_orders",
        "nullif(concat_ws(' ', kind, if(name IN (upper(name), lower(name)), initcap(name), name)), '') AS street",
        "number",
        "directions",
    ).selectExpr(
        "*",
        "nullif(concat_ws(', ', street, 'nr. ' || number, directions), '') AS standard_address",
        "street IS NOT NULL AND number IS NOT NULL AS is_complete",
    )


def _with_canonical_spelling(
    parsed_df: DataFrame, column: str, within: Sequence[str]
) -> DataFrame:
    """Canonicalize ``column``, preferring a spelling without all-caps words, then the one with the most orders."""
    keyed_df = checkpoint(parsed_df.withColumn("spelling", normalized_name_key(column)))
    canonical_spelling = expr(
        rf"min_by({column}, struct({column} RLIKE r'\p{{Lu}}{{2}}', -n_orders, {column}))"
    )
    canonical_df = (
        SlicedWindow.over(keyed_df, [*within, "spelling"], ADDRESS_COLUMNS)
        .totals(best=canonical_spelling)
        .rows
    )
    return canonical_df.drop(column, "spelling").withColumnRenamed("best", column)


def build_address_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history per ``mailbox``. Returning to an earlier address starts a new version.

    ``orders`` must have one row per order, with ``mailbox``, ``order_id``, ``exported_at`` and the address columns.
    """
    address_changed = f"NOT before <=> struct({', '.join(ADDRESS_COLUMNS)})"
    return (
        SlicedWindow.over(orders, ["mailbox"], ["exported_at", "order_id"])
        .previous("before", *ADDRESS_COLUMNS)
        .row_number("order_no")
        .totals(all_orders=count("*"))
        .then(lambda df: df.filter(address_changed))
        .row_number("version_no")
        .following("next_move", "exported_at", "order_no")
        .rows.selectExpr(
            "mailbox",
            "version_no",
            *ADDRESS_COLUMNS,
            "exported_at AS valid_from",
            "next_move.exported_at AS valid_to",
            "coalesce(next_move.order_no, all_orders + 1) - order_no AS n_orders",
        )
    )
