"""Recipient segmentation by purchase history, and segment-based product recommendations."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, from_json, row_number
from pyspark.sql.types import StructType

from loadbay.functions.clock import utc_day
from loadbay.operators.sizing import prepare_lookup_table, get_max_slice_rows
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import with_product
from loadbay.workspace import checkpoint

# Weight, in recipients, of the prior that smooths segment scores toward the global purchase rate.
_PRIOR_RECIPIENTS = 20
# Segment ID of the global ranking, used as a fallback when a segment has too few candidates.
_GLOBAL_SEGMENT = -1


def segment_recipients(lines: DataFrame, n_segments: int = 8) -> DataFrame:
    """Cluster recipients by their distribution of cases across products, regardless of total volume."""
    purchases = _aggregate_purchases(lines)
    totals = purchases.groupBy("recipient").agg(
        F.sum("cases").alias("cases"), F.count("*").alias("n_products")
    )
    return totals.join(
        _cluster_recipients(
            purchases.join(_index_products(purchases), "product"), "cases", n_segments
        ),
        "recipient",
    )


def recommend_products(
    lines: DataFrame, cutoff: date, count: int = 5, n_segments: int = 16
) -> DataFrame:
    """Recommend products that each recipient had not ordered before ``cutoff`` but similar recipients had.

    Recipients are clustered by the products they order, with rare products weighted highest. ``score`` estimates
    the fraction of the segment that orders the product. For a recipient with n products, the top n + ``count`` of
    a ranking contain enough new ones, so only those are considered, avoiding a recipient-product cross join.
    """
    purchases = _aggregate_purchases(lines.filter(utc_day("exported_at") < cutoff))
    products = _index_products(purchases)
    product_counts = checkpoint(
        purchases.groupBy("recipient").agg(F.count("*").alias("n_owned"))
    )
    n_recipients = product_counts.count()
    segments = _cluster_recipients(
        purchases.join(products, "product"),
        f"ln((1 + {n_recipients}) / n_buyers)",
        n_segments,
    )
    members = checkpoint(product_counts.join(segments, "recipient"))
    scores = checkpoint(
        _score_segment_products(purchases, members, products, n_recipients)
    )
    rankings = SlicedWindow.over(
        scores.withColumn("dislike", -col("score")), ["segment"], ["dislike", "product"]
    )
    candidates = (
        members.withColumn(
            "segment", expr(f"explode(array(segment, {_GLOBAL_SEGMENT}))")
        )
        .withColumn("place", expr(f"explode(sequence(1, n_owned + {count}))"))
        .join(
            prepare_lookup_table(rankings.row_number("place").rows),
            ["segment", "place"],
        )
        .groupBy("recipient", "product")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["recipient", "product"], "left_anti")
    )
    rank_window = Window.partitionBy("recipient").orderBy(desc("score"), "product")
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {count}"
    )
    return ranked.selectExpr("recipient", "bigint(rank) AS rank", "product", "score")


def _score_segment_products(
    purchases: DataFrame, members: DataFrame, products: DataFrame, n_recipients: int
) -> DataFrame:
    """Return smoothed purchase rates per segment and product, plus global fallback scores that rank below them all."""
    global_rate = f"n_buyers / {n_recipients}"
    segment_sizes = prepare_lookup_table(
        members.groupBy("segment").agg(F.count("*").alias("n_members"))
    )
    segment_scores = (
        purchases.join(members, "recipient")
        .groupBy("segment", "product")
        .count()
        .join(products, "product")
        .join(segment_sizes, "segment")
        .withColumn(
            "score",
            expr(
                f"(count + {_PRIOR_RECIPIENTS} * {global_rate}) / (n_members + {_PRIOR_RECIPIENTS})"
            ),
        )
        .select("segment", "product", "score")
    )
    return segment_scores.union(
        products.selectExpr(
            str(_GLOBAL_SEGMENT),
            "product",
            f"{global_rate} / {n_recipients + _PRIOR_RECIPIENTS}",
        )
    )


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    valid_lines = with_product(
        lines.filter("recipient IS NOT NULL AND sku IS NOT NULL AND qty > 0")
    )
    return checkpoint(
        valid_lines.groupBy("recipient", "product").agg(F.sum("qty").alias("cases"))
    )


def _index_products(purchases: DataFrame) -> DataFrame:
    products = checkpoint(
        purchases.groupBy("product").agg(F.count("*").alias("n_buyers"))
    )
    indexed = (
        SlicedWindow.over(products, [], ["product"])
        .row_number("axis")
        .totals(n_axes=F.count("*"))
    )
    return prepare_lookup_table(indexed.rows)


def _cluster_recipients(
    purchases: DataFrame, weight_expr: str, n_segments: int
) -> DataFrame:
    """Assign each recipient a ``segment`` by k-means on L2-normalised vectors of ``weight_expr`` per product."""
    # Parse sparse vectors from JSON to avoid sending the rows through a Python UDF.
    vector_json_expr = """to_json(named_struct('features', named_struct(
        'type', 0, 'size', n_axes, 'indices', entries.at,
        'values', transform(entries.value, v -> round(v / norm, 8)))))"""
    vectors = checkpoint(
        purchases.groupBy("recipient", "n_axes")
        .agg(
            expr(
                f"sort_array(collect_list(struct(axis - 1 AS at, double({weight_expr}) AS value))) AS entries"
            )
        )
        .withColumn(
            "norm",
            expr("sqrt(aggregate(entries.value, 0D, (total, v) -> total + v * v))"),
        )
        .select(
            "recipient",
            from_json(
                expr(vector_json_expr), StructType().add("features", VectorUDT())
            ).alias("row"),
        )
        .select("recipient", "row.features")
    )
    n_vectors, n_distinct = vectors.selectExpr(
        "count(*)", "count(DISTINCT xxhash64(features))"
    ).first()
    if n_distinct < 2:
        return vectors.selectExpr("recipient", "0L AS segment")
    # K-means initialisation depends on partitioning and row order, so make both deterministic for the data.
    n_partitions = (
        n_vectors // max(get_max_slice_rows(purchases.sparkSession), 1000) + 1
    )
    vectors = vectors.repartition(n_partitions, "recipient").sortWithinPartitions(
        "recipient"
    )
    model = KMeans(
        k=min(n_segments, n_distinct), initSteps=4, maxIter=60, tol=0.002, seed=1
    ).fit(vectors)
    return model.transform(vectors).selectExpr(
        "recipient", "bigint(prediction) AS segment"
    )
