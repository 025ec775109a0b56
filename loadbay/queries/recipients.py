"""Queries for recipient contact and address cleansing, order frequency and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans import addresses, customers
from loadbay.queries.sql import EXPORT_DAY, MAILBOX, ORDERS, PLACED_ORDERS
from loadbay.sources import tables

_PHONE_KEY = (
    "nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '[0-9]{9}$'), '')"
)


def clean_delivery_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each order's recipient name, phone number, email address and postal code."""
    return addresses.clean_contacts(tables.order_lines(spark, data_dir))


CLEAN_DELIVERY_CONTACTS_SQL = f"""
SELECT source_file, order_id, nullif(trim(regexp_replace(recipient, ' +', ' ', 'g'), ' '), '') AS recipient,
       '0' || {_PHONE_KEY} AS phone,
       CASE WHEN regexp_full_match(recipient_email, ' *[^ @]+@[^ @]+ *') THEN {MAILBOX} END AS recipient_email,
       CASE WHEN regexp_full_match(postal_code, ' *[0-9]{{5,6}} *') THEN lpad(trim(postal_code), 6, '0') END
           AS postal_code
FROM {ORDERS}"""


def fill_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes from the latest order to the same address as of the export time."""
    return addresses.suggest_postal_codes(tables.order_lines(spark, data_dir))


FILL_POSTAL_CODES_SQL = f"""
WITH orders AS (SELECT *, coalesce(trim(postal_code, ' '), '') = '' AS is_missing FROM {ORDERS})
SELECT a.source_file, a.order_id, b.postal_code, b.source_file AS donor_file, b.order_id AS donor_order_id
FROM orders AS a LEFT JOIN orders AS b
    ON NOT b.is_missing AND a.address = b.address AND a.city = b.city AND b.exported_at <= a.exported_at
WHERE a.is_missing
QUALIFY row_number() OVER (
    PARTITION BY a.source_file, a.order_id ORDER BY b.exported_at DESC, b.source_file DESC, b.order_id DESC) = 1"""


def standardise_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw address into street, number and directions, and derive its canonical form."""
    return addresses.standard_addresses(tables.order_lines(spark, data_dir))


def recipient_order_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's order count, cash on delivery, median gap between order days and recency in days."""
    return customers.compute_order_frequency(tables.order_lines(spark, data_dir))


RECIPIENT_ORDER_RHYTHM_SQL = f"""
WITH orders AS (
    SELECT recipient, cod_account, {EXPORT_DAY} AS day,
           nullif(day - lag(day) OVER (PARTITION BY recipient ORDER BY day), 0) AS gap
    FROM {PLACED_ORDERS})
SELECT recipient, count(*) AS n_orders, coalesce(sum(cod_account), 0)::DECIMAL(28, 2) AS cod_total,
       min(day) AS first_day, max(day) AS last_day, median(gap)::DOUBLE AS median_gap_days,
       (SELECT max(day) FROM orders) - max(day) AS idle_days
FROM orders WHERE recipient IS NOT NULL GROUP BY recipient"""


def recipient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recipient names linked directly or transitively by a shared phone number or email address."""
    return customers.resolve_identities(tables.order_lines(spark, data_dir))


RECIPIENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT recipient,
           unnest([{_PHONE_KEY}, CASE WHEN contains(recipient_email, '@') THEN {MAILBOX} END]) AS contact_key
    FROM order_lines WHERE recipient IS NOT NULL),
reached AS (
    SELECT recipient, recipient AS other FROM uses
    UNION
    SELECT reached.recipient, b.recipient
    FROM reached JOIN uses AS a ON a.recipient = other JOIN uses AS b ON a.contact_key = b.contact_key)
SELECT recipient, min(other) AS group_name, count(*) AS n_names FROM reached GROUP BY recipient"""


def similar_recipient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match recipient names to find pairs that likely refer to the same company."""
    return customers.find_similar_names(tables.order_lines(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (recipient, product) pairs that account for at least 0.1% of all lines."""
    return customers.find_heavy_buyers(tables.order_lines(spark, data_dir))
