"""Data quality checks for exports: missing values, conflicting order headers and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    count,
    countDistinct,
    expr,
    isnotnull,
    isnull,
    length,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from loadbay.functions.aggregates import row_digest, set_fingerprint, total
from loadbay.functions.clock import HOUR_MICROS
from loadbay.functions.products import (
    WEIGHED_PRODUCTS,
    WEIGHED_SKU_LENGTH,
    base_sku,
    case_hundredths,
)
from loadbay.layouts import EXPORT_COLUMNS, ORDER_COLUMNS, ORDER_KEY
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import ARRIVAL_ORDER, filter_order_lines, with_product
from loadbay.workspace import checkpoint

# Columns required by pick lists, manifests and notes, or by the courier.
REQUIRED_COLUMNS = (
    "order_id",
    "sku",
    "uom",
    "product_name",
    "qty",
    "weight_g",
    "dest_country",
    "recipient_email",
    "cod_account",
    "shipping_payer",
    "saturday_delivery",
    "email",
)

ORDER_NUMBER_FORMAT = r"\Anr\. ([0-9]{1,18})\z"


def with_rule_violations(lines: DataFrame) -> DataFrame:
    """Add ``rules``, an array of the validation rules each line violates; empty for a valid line.

    ``missing_<column>``: a required value is null or blank. ``notes_filled``: the packing note would
    overwrite a customer's comment. ``bad_case_weight``: the SKU should include a case weight but does not.
    """
    checks = [
        f"if(trim(nvl(string({name}), '')) = '', 'missing_{name}', NULL)"
        for name in REQUIRED_COLUMNS
    ]
    checks.append("if(trim(notes) != '', 'notes_filled', NULL)")
    needs_weight = (length("sku") == WEIGHED_SKU_LENGTH) | base_sku("sku").isin(
        list(WEIGHED_PRODUCTS)
    )
    weight_check = when(
        needs_weight & isnull(case_hundredths("sku")), "bad_case_weight"
    )
    return lines.withColumn(
        "rules", array_compact(array(*map(expr, checks), weight_check))
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Count lines that differ from the order's first, per order and header column. Comparisons are null-safe."""
    variants = (
        filter_order_lines(lines)
        .groupBy(*ORDER_KEY, *ORDER_COLUMNS)
        .agg(count("*").alias("n_lines"), F.min("line_seq").alias("line_seq"))
    )
    comparison_structs = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS value, {name} <=> first.{name} AS agrees)"
        for name in ORDER_COLUMNS
    )
    return (
        SlicedWindow.over(variants, ORDER_KEY, ["line_seq"], sized_by=lines)
        .totals(first=min_by(struct("line_seq", *ORDER_COLUMNS), "line_seq"))
        .rows.filter("line_seq > first.line_seq")
        .selectExpr(
            *ORDER_KEY, "line_seq", "n_lines", f"inline(array({comparison_structs}))"
        )
        .filter("NOT agrees")
        .groupBy(*ORDER_KEY, "column_name")
        .agg(
            expr("1 + count(DISTINCT struct(value)) AS n_values"),
            expr("sum(n_lines) AS n_differing"),
            expr("min(line_seq) AS first_differing_seq"),
        )
    )


def duplicate_exports(lines: DataFrame) -> DataFrame:
    """Find exports that are line-for-line duplicates of an ``original_file`` that arrived earlier.

    An order-independent checksum rules out nearly every file without shuffling the lines. Only files with
    matching checksums have their lines numbered and fingerprinted with SHA-256. There are no pairwise file
    comparisons, so this scales to any number of copies.
    """
    file_checksums = checkpoint(
        lines.groupBy("source_file").agg(
            count("*").alias("n_lines"),
            bit_xor(xxhash64(*EXPORT_COLUMNS)).alias("checksum"),
        )
    )
    candidate_files = (
        SlicedWindow.over(file_checksums, ["n_lines", "checksum"], ["source_file"])
        .totals(n_alike=count("*"))
        .rows.filter("n_alike > 1")
        .select("source_file")
    )
    digests = checkpoint(
        lines.join(
            prepare_lookup_table(candidate_files), "source_file", "left_semi"
        ).select(
            *ORDER_KEY,
            "line_seq",
            "arrived_at",
            row_digest(*EXPORT_COLUMNS).alias("digest"),
        )
    )
    fingerprints = checkpoint(
        SlicedWindow.over(digests, ["source_file"], ["line_seq"])
        .row_number("line_no")
        .rows.withColumn("digest", row_digest("line_no", "digest"))
        .groupBy("source_file")
        .agg(
            set_fingerprint("digest").alias("fingerprint"),
            F.min("arrived_at").alias("arrived_at"),
            count("*").alias("n_lines"),
            countDistinct("order_id").alias("n_orders"),
        )
    )
    return (
        SlicedWindow.over(fingerprints, ["fingerprint"], ["source_file"])
        .totals(
            original_file=min_by("source_file", struct("arrived_at", "source_file"))
        )
        .rows.filter("source_file != original_file")
        .select("source_file", "original_file", "n_lines", "n_orders")
    )


def double_order_suspects(lines: DataFrame, within_hours: int = 24) -> DataFrame:
    """Find orders that repeat another's recipient, address, products and quantities within ``within_hours``."""
    products = (
        with_product(filter_order_lines(lines))
        .groupBy(*ORDER_KEY, "product")
        .agg(
            total("qty").alias("qty"),
            F.min(struct(*ARRIVAL_ORDER, "recipient", "address")).alias("first"),
        )
        .withColumn("digest", when(isnotnull("product"), row_digest("product", "qty")))
    )
    versions = products.groupBy(*ORDER_KEY).agg(
        F.min("first").alias("first"),
        when(count("digest") > 0, set_fingerprint("digest")).alias("basket"),
    )
    match_keys = ["recipient", "address", "basket"]
    orders = checkpoint(
        versions.groupBy("order_id")
        .agg(F.min("first").alias("first"), min_by("basket", "first").alias("basket"))
        .select(
            "order_id",
            "first.exported_at",
            "first.recipient",
            "first.address",
            "basket",
        )
        .dropna(subset=match_keys)
    )
    return (
        SlicedWindow.over(orders, match_keys, ["exported_at", "order_id"])
        .previous("before", "order_id", "exported_at")
        .rows.filter(
            f"unix_micros(exported_at) - unix_micros(before.exported_at) <= {within_hours * HOUR_MICROS}"
        )
        .selectExpr(
            "order_id",
            "recipient",
            "exported_at",
            "before.order_id AS previous_order_id",
            "before.exported_at AS previous_at",
        )
    )


def order_number_gaps(lines: DataFrame) -> DataFrame:
    """Find ranges of order numbers missing from all exports, which suggest cancelled orders or lost files."""
    order_number = regexp_extract("order_id", ORDER_NUMBER_FORMAT, 1).try_cast("bigint")
    order_numbers = checkpoint(
        lines.select(order_number.alias("number")).distinct()
    ).dropna()
    return (
        SlicedWindow.over(order_numbers, [], ["number"])
        .previous("before", "number")
        .rows.filter("number - before.number > 1")
        .selectExpr(
            "before.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - before.number - 1 AS n_missing",
        )
    )
