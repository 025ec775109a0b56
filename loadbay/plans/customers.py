"""Customer analytics: ordering patterns and identity resolution for recipients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    explode,
    expr,
    lag,
    lit,
    median,
    regexp_replace,
)

from loadbay.functions.aggregates import sum_money
from loadbay.functions.clock import utc_day
from loadbay.functions.contacts import lower_ascii, email_key, phone_key
from loadbay.operators.components import connected_components
from loadbay.operators.similarity import find_similar_sets
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import deduplicate_orders, with_product
from loadbay.workspace import checkpoint

_SKETCH_MERGE_GROUPS = 1024


def compute_order_frequency(lines: DataFrame) -> DataFrame:
    """Compute each recipient's order count, cash-on-delivery total, median gap between order days and idle days."""
    daily_df = checkpoint(
        deduplicate_orders(lines, ["recipient", "cod_account"])
        .groupBy("recipient", utc_day("exported_at").alias("day"))
        .agg(count("*").alias("n_orders"), F.sum("cod_account").alias("cod"))
    )
    latest_day = daily_df.agg(F.max("day")).scalar()
    # With one row per recipient and day, the date range bounds the input to both this window and the median.
    previous_order_day = lag("day").over(Window.partitionBy("recipient").orderBy("day"))
    return (
        daily_df.filter("recipient IS NOT NULL")
        .withColumn("gap", datediff("day", previous_order_day))
        .groupBy("recipient")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            sum_money("cod").alias("cod_total"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            median("gap").alias("median_gap_days"),
        )
        .withColumn("idle_days", datediff(latest_day, "last_day").cast("bigint"))
    )


def find_heavy_buyers(lines: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find the (recipient, product) pairs that account for at least ``1 / support_denominator`` of the lines.

    A frequent-items sketch avoids shuffling all pairs. It never undercounts, and overcounts by
    less than a fifth of the threshold. The per-task sketches are merged in two stages.
    """
    max_items_tracked = 24 * support_denominator
    sketches_df = (
        with_product(lines.dropna(subset=["recipient", "sku"]))
        .selectExpr(
            "to_json(array(recipient, product)) AS pair",
            f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} merger",
        )
        .groupBy("merger")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
        )
    )
    merged_df = sketches_df.groupBy(lit("all")).agg(
        F.sum("n").alias("n"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged_df.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {2 * support_denominator}))"
        )
        .filter(f"count * {support_denominator} >= n")
        .selectExpr("from_json(item, 'array<string>') AS pair", "count")
        .selectExpr("pair[0] AS recipient", "pair[1] AS product", "count AS n_lines")
    )


def resolve_identities(lines: DataFrame) -> DataFrame:
    """Group recipient names that share a phone number or email address, directly or transitively."""
    contacts_df = checkpoint(
        lines.filter("recipient IS NOT NULL")
        .select("recipient", "phone", "recipient_email")
        .distinct()
    )
    # Email keys contain "@" and phone keys do not, so they can share a column without collisions.
    contact_key = explode(array(phone_key("phone"), email_key("recipient_email")))
    recipient_keys_df = contacts_df.select(
        "recipient", contact_key.alias("key")
    ).dropna()
    # Linking each name to the smallest name with the same key gives the same components as linking all pairs.
    edges_df = (
        SlicedWindow.over(recipient_keys_df, ["key"], ["recipient"])
        .totals(hub=F.min("recipient"))
        .rows
    )
    components_df = connected_components(
        edges_df.select("recipient", "hub")
    ).withColumnRenamed("node", "recipient")
    members_df = checkpoint(
        contacts_df.select("recipient")
        .distinct()
        .join(components_df, "recipient", "left")
        .selectExpr("recipient", "coalesce(root, recipient) AS group_name")
    )
    return (
        SlicedWindow.over(members_df, ["group_name"], ["recipient"])
        .totals(n_names=count("*"))
        .rows
    )


def find_similar_names(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of recipient names with similar trigram sets, ignoring case and non-alphanumeric characters.

    Names with identical trigram sets are deduplicated before the search and always match each other.
    """
    normalized_name = regexp_replace(lower_ascii("recipient"), "[^a-z0-9]+", "")
    # Encode each alphanumeric trigram as a base-36 integer.
    trigrams_sql = "transform(sequence(1, length(letters) - 2), i -> int(conv(substr(letters, i, 3), 36, 10)))"
    names_df = checkpoint(
        checkpoint(lines.select("recipient").distinct())
        .withColumn("letters", normalized_name)
        .filter("length(letters) >= 3")
        .selectExpr(
            "recipient", f"sort_array(array_distinct({trigrams_sql})) AS members"
        )
        .withColumn("id", expr("unhex(left(sha2(to_json(members), 256), 32))"))
    )
    trigram_sets_df = checkpoint(names_df.groupBy("id", "members").count())
    matches_df = find_similar_sets(trigram_sets_df, threshold).union(
        trigram_sets_df.filter("count > 1").selectExpr("id", "id", "1D")
    )
    return (
        matches_df.join(names_df.selectExpr("id AS id_a", "recipient AS a"), "id_a")
        .join(names_df.selectExpr("id AS id_b", "recipient AS b"), "id_b")
        .filter("id_a != id_b OR a < b")
        .selectExpr("least(a, b) AS name_a", "greatest(a, b) AS name_b", "similarity")
    )
