"""Assignment of products to warehouse zones by local search on the product co-occurrence graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.baskets import Baskets
from loadbay.workspace import checkpoint, stage

_UNASSIGNED_ZONE = 0
_REFINEMENT_STEPS = 2


def assign_zones(
    lines: DataFrame, n_zones: int = 6, max_imbalance: float = 0.1
) -> DataFrame:
    """Assign each product a 1-based ``zone`` so that orders span few zones and ``picks`` are balanced.

    Each product goes to the zone with spare capacity where its co-occurrence count most exceeds chance.
    No zone exceeds an even share of picks by more than ``max_imbalance``, unless a product fits nowhere. Products
    are added in descending pick order, doubling in number each step. Assigned products may move again, but steps
    alternate between moves to higher and to lower zones so that two co-occurring products cannot just swap.
    """
    baskets = Baskets.of(lines)
    symmetric_pairs_expr = "inline(array(struct(item_a AS item, item_b AS other), struct(item_b AS item, item_a AS other)))"
    pairs = checkpoint(baskets.pairs().selectExpr(symmetric_pairs_expr, "n_both"))
    degrees = pairs.groupBy("item").agg(F.sum("n_both").alias("degree"))
    products = checkpoint(
        degrees.join(baskets.products, "item", "right")
        .fillna(0)
        .withColumn("zone", lit(_UNASSIGNED_ZONE))
    )
    refinement_step = 0
    for step in count():
        zone_totals = {
            zone: sums
            for zone, *sums in products.groupBy("zone")
            .sum("n_picks", "degree")
            .collect()
        }
        refinement_step += _UNASSIGNED_ZONE not in zone_totals
        if not zone_totals or refinement_step > _REFINEMENT_STEPS:
            return products.selectExpr(
                "product", "bigint(zone) AS zone", "n_picks AS picks"
            )
        candidates = _build_candidate_moves(
            products.filter(f"item < pow(2, {step})"),
            zone_totals,
            n_zones,
            max_imbalance,
        )
        allowed = candidates.filter(
            f"zone = {_UNASSIGNED_ZONE} OR wanted {'<=' if step % 2 else '>='} zone"
        )
        moves = _accept_moves_within_capacity(
            _select_best_moves(allowed, products, pairs)
        )
        reassigned = products.join(moves, "item", "left").withColumn(
            "zone", coalesce("wanted", "zone")
        )
        products = stage(reassigned.drop("wanted"), "zones")


def _build_candidate_moves(
    products: DataFrame,
    zone_totals: dict[int, list[int]],
    n_zones: int,
    max_imbalance: float,
) -> DataFrame:
    """Pair each product with every target zone (``wanted``).

    ``room`` is the zone's remaining capacity and ``expected`` is the co-occurrence count expected by chance.
    Both exclude the product's own contribution to the zone.
    """
    total_picks, total_degree = map(sum, zip(*zone_totals.values()))
    loads, degrees = (
        lit(list(values))
        for values in zip(
            *(zone_totals.get(zone, (0, 0)) for zone in range(n_zones + 1))
        )
    )
    target_zone = col("wanted")
    is_current_zone = (col("zone") == target_zone).cast("int")
    return products.withColumn(
        "wanted", expr(f"explode(sequence(1, {n_zones}))")
    ).withColumns(
        {
            "room": (1 + max_imbalance) * total_picks / n_zones
            - loads[target_zone]
            + is_current_zone * col("n_picks"),
            "expected": col("degree")
            / max(total_degree, 1)
            * (degrees[target_zone] - is_current_zone * col("degree")),
        }
    )


def _select_best_moves(
    candidates: DataFrame, products: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each product's best zone if it differs from the current one. If none fits, use the least loaded."""
    neighbours = pairs.join(
        products.selectExpr("item AS other", "zone AS wanted"), "other"
    )
    cooccurrences = neighbours.groupBy("item", "wanted").agg(
        F.sum("n_both").alias("n_together")
    )
    affinity = expr(
        "if(n_picks <= room OR wanted = zone, coalesce(n_together, 0) - expected, NULL)"
    )
    best = F.max(
        struct(affinity, col("wanted") == col("zone"), "room", "wanted")
    ).alias("best")
    best_moves = (
        candidates.join(cooccurrences, ["item", "wanted"], "left")
        .groupBy("item", "zone", "n_picks")
        .agg(best)
    )
    return checkpoint(
        best_moves.filter("best.wanted != zone").select(
            "item", "n_picks", "best.wanted", "best.room"
        )
    )


def _accept_moves_within_capacity(moves: DataFrame) -> DataFrame:
    """Accept moves into each zone in descending pick order while they fit. The first is always accepted."""
    running_totals = (
        SlicedWindow.over(moves, ["wanted"], ["item"])
        .sum_before("picks_before", "n_picks")
        .rows
    )
    return running_totals.filter(
        "picks_before = 0 OR picks_before + n_picks <= room"
    ).select("item", "wanted")
