"""Market basket analysis: find products that are ordered together."""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count

from loadbay.layouts import ORDER_KEY
from loadbay.operators.cooccurrence import pair_counts
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import filter_picked_lines
from loadbay.workspace import checkpoint


@dataclass(frozen=True)
class Baskets:
    """Distinct products per order (``picks``) and a ``products`` lookup with ``item`` IDs by descending ``n_picks``."""

    picks: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Baskets":
        picks = checkpoint(
            filter_picked_lines(lines).select(*ORDER_KEY, "product").distinct()
        )
        counts_df = checkpoint(
            picks.groupBy("product").agg((-count("*")).alias("fewness"))
        )
        ranked_df = (
            SlicedWindow.over(counts_df, [], ["fewness", "product"])
            .row_number("rank")
            .rows
        )
        return cls(
            picks,
            prepare_lookup_table(
                ranked_df.selectExpr(
                    "product", "rank - 1 AS item", "-fewness AS n_picks"
                )
            ),
        )

    def pairs(self, among: str = "true") -> DataFrame:
        """Return co-occurrence counts for the products that match the SQL predicate ``among``."""
        return pair_counts(
            self.picks.join(self.products.filter(among), "product").select(
                *ORDER_KEY, "item"
            )
        )


def find_product_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur on pick lists. ``lift`` is the observed count over that expected by chance."""
    baskets = Baskets.of(lines)
    n_baskets = baskets.picks.select(*ORDER_KEY).distinct().count()
    pairs_df = baskets.pairs(among=f"n_picks >= {min_orders}").filter(
        f"n_both >= {min_orders}"
    )
    for side in "ab":
        lookup_df = baskets.products.selectExpr(
            f"item AS item_{side}", f"struct(product, n_picks) AS {side}"
        )
        pairs_df = pairs_df.join(lookup_df, f"item_{side}")
    return pairs_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "n_both"
    ).selectExpr(
        "a.product AS product_a",
        "b.product AS product_b",
        "n_both",
        "a.n_picks AS n_a",
        "b.n_picks AS n_b",
        f"double(n_both) * {n_baskets} / (double(a.n_picks) * b.n_picks) AS lift",
    )


def frequent_product_sets(
    lines: DataFrame, min_orders: int = 10, support_denominator: int = 500
) -> DataFrame:
    """Find itemsets of two or more products in at least ``min_orders`` orders, with support >= ``1 / support_denominator``.

    An order's basket contains its products across all of its exports.
    """
    baskets = checkpoint(
        filter_picked_lines(lines)
        .groupBy("order_id")
        .agg(collect_set("product").alias("items"))
        .select("items")
    )
    n_baskets, n_multi_item = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(min_orders, math.ceil(n_baskets / support_denominator))
    if n_multi_item < min_count:
        itemsets_df = baskets.limit(0).selectExpr("items", "0L AS freq")
    else:
        # FP-growth uses ceil(minSupport * basket count); subtracting 0.5 makes that exactly min_count.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / n_multi_item)
        itemsets_df = fp_growth.fit(baskets.filter("size(items) > 1")).freqItemsets
    return itemsets_df.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS products",
        "bigint(size(items)) AS n_products",
        "freq AS n_orders",
        f"freq / {n_baskets} AS support",
    )
