"""Order anomaly detection against per-recipient baselines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    percentile_approx,
    struct,
    try_element_at,
)

from loadbay.functions import evaluate_once
from loadbay.layouts import ORDER_KEY
from loadbay.models.rates import median_rate, build_weighed_items
from loadbay.operators.sizing import prepare_lookup_table, hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import build_order_headers, filter_picked_lines
from loadbay.workspace import checkpoint, small_tasks, stage

# Measures are compared on a log scale, so 10x too high is as anomalous as 10x too low.
MEASURES = {
    "cases": "ln(cases)",
    "weight": "ln(if(weight_g <= 0, 1, weight_g) / usual_weight)",
    "amount": "ln(if(cod_account <= 0, 0.01D, cod_account) / usual_amount)",
}

# Histogram bin width, about 5%. Binning bounds the size of a recipient's history regardless of order count.
_LEVEL_STEP = 0.05
# Prior weight, in orders, used to shrink a recipient's spread towards the global spread.
_PRIOR_ORDERS = 3
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread, so small deviations are not flagged for recipients whose orders never vary.
_MIN_SPREAD = 0.25


def detect_anomalous_orders(lines: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the orders to review before picking, with their ``reasons`` and highest anomaly ``score``.

    Weight and amount are normalised by the expected weight and cost of the order's items.

    Scores are robust z-scores based on the median and median absolute deviation (MAD) of all the recipient's other
    order ids, so outliers mask neither themselves nor each other. The global median is added as one extra
    observation when it is closer to the order than the recipient's median, or when there are no other orders.
    The reasons are ``<measure>_high``, ``<measure>_low`` and ``unfamiliar_products``, which means that far more
    products than expected appear in none of the recipient's other orders.
    """
    with small_tasks(lines.sparkSession):
        orders = checkpoint(_with_levels(_compute_order_measures(lines)))
        quartiles = (
            percentile_approx(f"log_{name}", [0.25, 0.5, 0.75], 1000).alias(name)
            for name in MEASURES
        )
        global_stats = orders.select(*_product_total_aggregates(), *quartiles).first()
        global_quartiles = {name: global_stats[name] or [0.0] * 3 for name in MEASURES}
        totals = orders.groupBy("recipient").agg(*_product_total_aggregates())
        recipients = prepare_lookup_table(
            totals.join(
                hint_shuffle_join(
                    _compute_recipient_baselines(orders, global_quartiles)
                ),
                "recipient",
                "left",
            )
        )
    scores = [_deviation_sql(name, global_quartiles[name]) for name in MEASURES]
    scores.append(
        _novelty_sql(
            (global_stats.all_unfamiliar + 1) / (global_stats.all_products + 2)
        )
    )
    baselines = (
        try_element_at(f"habits_{name}", f"level_{name}").alias(name)
        for name in MEASURES
    )
    return (
        orders.join(recipients, "recipient")
        .withColumn("habits", evaluate_once(struct(*baselines)))
        .withColumn(
            "findings",
            expr(
                f"filter(array({', '.join(scores)}), found -> found.score >= {threshold})"
            ),
        )
        .filter("size(findings) > 0")
        .selectExpr(
            *ORDER_KEY,
            "recipient",
            "cases",
            "weight_g",
            "cod_account",
            "round(array_max(findings.score), 2) AS score",
            "array_join(findings.reason, ',') AS reasons",
        )
    )


def _compute_order_measures(lines: DataFrame) -> DataFrame:
    """Compute product counts and log-scaled measures for each order that has a recipient."""
    headers = build_order_headers(
        lines,
        ["recipient", "weight_g", "cod_account"],
        cases=expr("sum(greatest(qty, 0))"),
    )
    return (
        headers.filter("recipient IS NOT NULL")
        .join(hint_shuffle_join(_product_counts(lines)), list(ORDER_KEY), "left")
        .join(
            hint_shuffle_join(_compute_expected_totals(lines)), list(ORDER_KEY), "left"
        )
        .withColumns(
            {f"log_{name}": expr(formula) for name, formula in MEASURES.items()}
        )
        .drop("line_seq", "usual_weight", "usual_amount")
    )


def _with_levels(orders: DataFrame) -> DataFrame:
    """Add each measure's histogram bin (level) and an ``is_counted`` flag that marks one export per order id.

    This also co-locates each recipient's orders, which reduces shuffling in later per-recipient aggregations.
    """
    min_aggs = {f"level_{name}": F.min(f"log_{name}") for name in MEASURES}
    return (
        SlicedWindow.over_stored(orders, ["recipient"], ["order_id", "source_file"])
        .totals(per=["order_id"], counted_file=F.min("source_file"), **min_aggs)
        .rows.withColumns(
            {name: F.round(col(name) / _LEVEL_STEP).cast("int") for name in min_aggs}
        )
        .withColumn("is_counted", expr("source_file = counted_file"))
        .drop("counted_file")
    )


def _compute_expected_totals(lines: DataFrame) -> DataFrame:
    """Compute each order's expected weight and amount from the median rates of its items."""
    items = stage(build_weighed_items(lines, ["weight_g", "cod_account"]), "items")
    rates = items.groupBy("item").agg(
        median_rate("weight_g").alias("grams"),
        median_rate("cod_account").alias("price"),
    )
    return (
        items.join(prepare_lookup_table(rates), "item")
        .groupBy(*ORDER_KEY)
        .agg(
            expr(
                "if(count(grams) = count(*), sum(units * grams), NULL) AS usual_weight"
            ),
            expr(
                "if(count(price) = count(*), sum(units * price), NULL) AS usual_amount"
            ),
        )
    )


def _product_counts(lines: DataFrame) -> DataFrame:
    """Count each order's distinct products, and those that appear under no other order id for its recipient."""
    pick_key = ("product", *ORDER_KEY)
    picks = filter_picked_lines(lines).select("recipient", *pick_key, "line_seq")
    return (
        SlicedWindow.over(picks, ["recipient"], [*pick_key, "line_seq"])
        .previous("before", *pick_key)
        .totals(per=["product"], first_id=F.min("order_id"), last_id=F.max("order_id"))
        .rows.filter(~col("before").eqNullSafe(struct(*pick_key)))
        .groupBy(*ORDER_KEY)
        .agg(
            expr("count(*) AS n_products"),
            expr(
                "count_if(recipient IS NOT NULL AND first_id = last_id) AS n_unfamiliar"
            ),
        )
    )


def _product_total_aggregates() -> list[Column]:
    return [
        expr(f"coalesce(sum(n_{name}), 0) AS all_{name}")
        for name in ("products", "unfamiliar")
    ]


def _compute_recipient_baselines(
    orders: DataFrame, global_quartiles: Mapping[str, Sequence[float]]
) -> DataFrame:
    """For each recipient and measure, map each histogram bin to its leave-one-out median, MAD and ``n_others``.

    Re-exported orders are counted once. All orders in the same bin share the same baseline.
    """
    levels = ", ".join(f"'{name}', level_{name}" for name in MEASURES)
    entries = (
        f"'{name}', collect_list(struct(level, count)) FILTER (WHERE measure = '{name}')"
        for name in MEASURES
    )
    histograms = (
        orders.filter("is_counted")
        .selectExpr("recipient", f"explode(map({levels})) AS (measure, level)")
        .filter("level IS NOT NULL")
        .groupBy("recipient", "measure", "level")
        .count()
        .groupBy("recipient")
        .agg(expr(f"map({', '.join(entries)}) AS histories"))
        .selectExpr("recipient", "explode(histories) AS (measure, history)")
        .withColumn(
            "n_others", expr("aggregate(history.count, -1L, (n, more) -> n + more)")
        )
    )
    global_median = create_map(
        *(lit(part) for name in MEASURES for part in (name, global_quartiles[name][1]))
    )[col("measure")]
    leave_one_out = f"""transform(
        history, held -> struct(held.level * {_LEVEL_STEP}D AS value, held.count - int(held.level = level) AS n))"""
    value = f"level * {_LEVEL_STEP}D"
    prior_count = f"bigint(n_others = 0 OR abs(everyones - {value}) < abs({_median_sql('own', 'n_others')} - {value}))"
    deviations = "transform(others, other -> struct(abs(other.value - usual) AS value, other.n AS n))"
    baselines = (
        histograms.withColumn("level", explode("history.level"))
        .withColumns({"own": expr(leave_one_out), "everyones": global_median})
        .withColumn("n_added", expr(prior_count))
        .withColumn(
            "others",
            expr("array_append(own, struct(everyones AS value, n_added AS n))"),
        )
        .withColumn(
            "usual", evaluate_once(expr(_median_sql("others", "n_others + n_added")))
        )
        .withColumn("distance", expr(_median_sql(deviations, "n_others + n_added")))
        .selectExpr(
            "recipient",
            "measure",
            "level",
            "struct(usual, distance, n_others) AS habit",
        )
    )
    map_template = "map_from_entries(collect_list(struct(level, habit)) FILTER (WHERE measure = '{0}')) AS habits_{0}"
    return baselines.groupBy("recipient").agg(
        *(expr(map_template.format(name)) for name in MEASURES)
    )


def _median_sql(histogram: str, total_count: str) -> str:
    """Build SQL for the median of ``total_count`` observations, given as an array of (``value``, ``n``) structs."""
    middle_positions = (f"({total_count} - 1) DIV 2", f"({total_count}) DIV 2")
    bin_weight = " + ".join(
        f"int(below.n <= {pos} AND {pos} < below.n + one.n)" for pos in middle_positions
    )
    return f"""aggregate(sort_array({histogram}), struct(0L AS n, 0D AS median),
        (below, one) -> struct(below.n + one.n AS n, below.median + one.value * ({bin_weight}) / 2 AS median)).median"""


def _deviation_sql(measure: str, global_quartiles: Sequence[float]) -> str:
    """Build SQL for a measure's absolute z-score against the recipient's baseline, with a high or low reason."""
    value = f"log_{measure}"
    baseline = f"habits.{measure}"
    q1, _, q3 = global_quartiles
    iqr = f"""({baseline}.n_others * 2 * {baseline}.distance + {_PRIOR_ORDERS * (q3 - q1)}D)
        / ({baseline}.n_others + {_PRIOR_ORDERS})"""
    return (
        f"struct(abs({value} - {baseline}.usual) / greatest({iqr} / {_NORMAL_IQR}, {_MIN_SPREAD}) AS score, "
        f"if({value} > {baseline}.usual, '{measure}_high', '{measure}_low') AS reason)"
    )


def _novelty_sql(global_rate: float) -> str:
    """Build SQL that scores an order's unfamiliar product count against the rate in the recipient's other orders."""
    rate = "(all_unfamiliar - n_unfamiliar + 1) / (all_products - n_products + 1)"
    expected = f"n_products * greatest({rate}, {global_rate}D)"
    return f"struct((n_unfamiliar - {expected}) / sqrt({expected}) AS score, 'unfamiliar_products' AS reason)"
