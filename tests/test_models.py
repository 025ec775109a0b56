"""Test the models against simple baselines on held-out weeks and on small synthetic datasets with known results."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from loadbay.models import anomalies, demand, rates, reorders, segments, zones
from loadbay.queries import estimates
from loadbay.queries.estimates import DEFAULT_CUTOFF
from loadbay.queries.sql import EXPORT_DAY, PRODUCT
from loadbay.sources import tables
from tests.comparison import assert_same_table, run_sql
from tests.helpers import make_lines_df, records, values
from tests.odd_tables import START

ORDER_KEY = ["source_file", "order_id"]
AFTER_CUTOFF = START + timedelta(days=10)


def _load_history(data_dir) -> pd.DataFrame:
    statement = f"""
        SELECT source_file, order_id, line_seq, recipient, {PRODUCT} AS item, qty, weight_g,
               cod_account::DOUBLE AS cod, {EXPORT_DAY} - DATE '{DEFAULT_CUTOFF}' AS day
        FROM order_lines ORDER BY line_seq"""
    return run_sql(statement, data_dir).to_pandas()


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def history(large_dir) -> pd.DataFrame:
    return _load_history(large_dir)


def _get_complete_orders(history: pd.DataFrame) -> pd.DataFrame:
    """Return the first line and total cases of each order whose lines all have a product and a positive quantity."""
    lines = history.dropna(subset="order_id").assign(
        usable=lambda pdf: pdf.item.notna() & (pdf.qty > 0)
    )
    totals = lines.groupby(ORDER_KEY).agg(
        all_usable=("usable", "all"), cases=("qty", "sum")
    )
    return (
        lines.drop_duplicates(ORDER_KEY)
        .set_index(ORDER_KEY)
        .join(totals)
        .query("all_usable")
    )


def _filter_purchases(history: pd.DataFrame) -> pd.DataFrame:
    return history.dropna(subset=["recipient", "item"]).query("qty > 0")


def test_learned_case_weights_explain_order_weights(spark, large_dir, history):
    case_weights = (
        estimates.learn_case_weights(spark, large_dir).toPandas().set_index("product")
    )
    orders = _get_complete_orders(history).query("weight_g > 0")
    lines = history.merge(orders[[]], on=ORDER_KEY)
    fitted = (
        lines.assign(g=lines.qty * lines.item.map(case_weights.case_g))
        .groupby(ORDER_KEY)
        .g.sum()
    )
    baseline = orders.cases * orders.weight_g.sum() / orders.cases.sum()
    assert (
        case_weights.n_orders.to_dict()
        == lines.drop_duplicates([*ORDER_KEY, "item"]).item.value_counts().to_dict()
    )
    assert (fitted / orders.weight_g - 1).abs().median() < 0.05 * (
        baseline / orders.weight_g - 1
    ).abs().median()


def test_case_weights_are_recovered_from_multi_product_orders_with_outliers(spark):
    rng = random.Random(7)
    grams = {"A": 1500, "B": 4000, "C": 9000, "D": 16_000}
    rows = []
    for n in range(300):
        basket = {sku: rng.randint(1, 6) for sku in rng.sample(sorted(grams), 2)}
        weight = sum(grams[sku] * qty for sku, qty in basket.items()) * (
            1000 if n % 10 == 0 else 1
        )
        rows += [
            {"order_id": str(n), "sku": sku, "qty": qty, "weight_g": weight}
            for sku, qty in basket.items()
        ]
    case_weights = dict(
        values(rates.learn_case_weights(make_lines_df(spark, rows)), "product case_g")
    )
    assert case_weights == pytest.approx(grams, rel=0.02)


def test_cod_predictions_beat_flat_price_baseline(spark, large_dir, history):
    predicted = (
        estimates.predict_cod_amounts(spark, large_dir).toPandas().set_index(ORDER_KEY)
    )
    orders = _get_complete_orders(history)
    train = orders.query("day < 0 and cod > 0")
    holdout = orders.query("day >= 0")
    assert predicted.cases.to_dict() == holdout.cases.to_dict()
    assert (
        np.isfinite(predicted.predicted_cod).all()
        and (predicted.predicted_cod >= 0).all()
    )
    paid = holdout.query("cod > 0")
    baseline = paid.cases * train.cod.sum() / train.cases.sum()
    assert (predicted.predicted_cod / paid.cod - 1).abs().median() < 0.1 * (
        baseline / paid.cod - 1
    ).abs().median()


def test_weighed_cases_are_priced_by_weight_and_unseen_products_use_typical_price(
    spark,
):
    rows = records(
        "order_id exported_at sku qty cod_account",
        ("1", START, "ZTBAX0002KG200", 1, Decimal(20)),
        ("2", AFTER_CUTOFF, "ZTBAX0002KG300", 2, Decimal(999)),
        ("3", AFTER_CUTOFF, "NEW", 3, None),
    )
    predicted = rates.predict_cod_amounts(make_lines_df(spark, rows), DEFAULT_CUTOFF)
    assert values(predicted, "order_id predicted_cod") == [("2", 60), ("3", 60)]


def test_holdout_amounts_do_not_leak_into_cod_predictions(spark, data_root):
    lines = tables.order_lines(spark, str(data_root / "sf0.01"))
    masked = lines.withColumn(
        "cod_account", when(col("exported_at") < DEFAULT_CUTOFF, col("cod_account"))
    )
    predictions = (
        rates.predict_cod_amounts(df, DEFAULT_CUTOFF).drop("cod_account")
        for df in (lines, masked)
    )
    assert_same_table(*(predicted.toArrow() for predicted in predictions))


def test_demand_forecast_is_competitive_with_eight_week_average(
    spark, large_dir, history
):
    forecast = estimates.forecast_product_demand(spark, large_dir).toPandas()
    lines = history.dropna(subset=["order_id", "item"]).query("qty > 0")
    train_products = set(lines.query("day < 0").item)
    baseline = (
        forecast["product"]
        .map(lines.query("-56 <= day < 0").groupby("item").qty.sum() / 8)
        .fillna(0)
    )
    assert forecast["product"].value_counts().to_dict() == dict.fromkeys(
        train_products, 4
    )
    assert (
        forecast.actual_cases.sum()
        == lines[lines.item.isin(train_products)].query("0 <= day < 28").qty.sum()
    )
    errors = [
        (predicted - forecast.actual_cases).abs().sum()
        for predicted in (forecast.forecast_cases, baseline)
    ]
    assert errors[0] <= 1.05 * errors[1]


def test_constant_demand_gives_constant_forecast(spark):
    weekly_lines = records("sku qty", ("A", 10), ("B", 3))
    rows = [
        {**line, "exported_at": START - timedelta(weeks=n)}
        for n in range(12)
        for line in weekly_lines
    ]
    forecast = demand.forecast_demand(make_lines_df(spark, rows), DEFAULT_CUTOFF)
    assert (
        values(forecast, "product actual_cases forecast_cases")
        == [("A", 0, 10)] * 4 + [("B", 0, 3)] * 4
    )


def test_reorder_probabilities_meet_auc_threshold_and_beat_constant_baseline(
    spark, large_dir, history
):
    result = (
        estimates.predict_reorders(spark, large_dir).toPandas().set_index("recipient")
    )
    lines = history.dropna(subset=["recipient", "order_id"])
    assert (
        result.n_orders.to_dict()
        == lines.query("day < 0").groupby("recipient").order_id.nunique().to_dict()
    )
    assert (
        result.reordered == result.index.isin(lines.query("0 <= day < 28").recipient)
    ).all()
    n_pos = result.reordered.sum()
    n_neg = (~result.reordered).sum()
    roc_auc = (
        result.probability.rank()[result.reordered].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc > 0.78
    assert (
        (result.probability - result.reordered) ** 2
    ).mean() < 0.8 * result.reordered.var(ddof=0)


def _get_validated_suggestions(spark, data_dir, history):
    result = (
        estimates.recommend_products(spark, data_dir).toPandas().sort_values("rank")
    )
    purchased = (
        _filter_purchases(history).query("day < 0").groupby("recipient").item.agg(set)
    )
    catalogue = set().union(*purchased)
    recommendations = result.groupby("recipient").agg(list)
    assert set(recommendations.index) == {
        recipient for recipient, items in purchased.items() if items != catalogue
    }
    for recipient, ranks, products, scores in recommendations.itertuples():
        assert ranks == list(
            range(1, min(5, len(catalogue - purchased[recipient])) + 1)
        )
        assert len(set(products) & (catalogue - purchased[recipient])) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    return purchased, recommendations["product"]


def test_recommendations_beat_popularity_baseline(spark, large_dir, history):
    purchased, recommendations = _get_validated_suggestions(spark, large_dir, history)
    holdout = set(
        _filter_purchases(history)
        .query("day >= 0")[["recipient", "item"]]
        .itertuples(index=False)
    )
    popular = list(purchased.explode().value_counts().index)
    baseline = purchased.map(
        lambda items: [item for item in popular if item not in items][:5]
    )
    hits, baseline_hits = (
        len(holdout & set(top_k.explode().items()))
        for top_k in (recommendations, baseline)
    )
    assert hits > 1.1 * baseline_hits


def test_recommendations_fill_top_k_unless_catalogue_is_exhausted(strained, odd_dir):
    _get_validated_suggestions(strained, odd_dir, _load_history(odd_dir))


def test_recipients_are_assigned_to_nearest_segment_centroid(spark, large_dir, history):
    result = (
        estimates.segment_recipients(spark, large_dir)
        .toPandas()
        .set_index("recipient")
        .sort_index()
    )
    cases = _filter_purchases(history).pivot_table("qty", "recipient", "item", "sum", 0)
    assert result.cases.to_dict() == cases.sum(axis=1).to_dict()
    mixes = cases.div(np.linalg.norm(cases, axis=1), axis=0)
    distances = np.stack(
        [
            ((mixes - mixes[result.segment == s].mean()) ** 2).sum(axis=1)
            for s in range(8)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.85 * ((mixes - mixes.mean()) ** 2).sum().sum()
    )


def test_segmentation_depends_on_product_mix_not_volume(spark):
    rows = records(
        "recipient sku qty",
        ("a", "X", 1),
        ("a", "Y", 2),
        ("b", "X", 7),
        ("b", "Y", 14),
        ("c", "Z", 1),
    )
    a, b, c = values(
        segments.segment_recipients(make_lines_df(spark, rows)), "segment", "recipient"
    )
    assert a == b != c


@pytest.mark.parametrize(
    "model, outcomes",
    [
        (demand.forecast_demand, ["actual_cases"]),
        (reorders.predict_reorders, ["reordered"]),
        (segments.recommend_products, []),
    ],
)
def test_holdout_lines_do_not_leak_into_predictions(spark, data_root, model, outcomes):
    lines = tables.order_lines(spark, str(data_root / "sf0.01"))
    train = lines.where(col("exported_at") < DEFAULT_CUTOFF).repartition(5)
    assert_same_table(
        *(model(df, DEFAULT_CUTOFF).drop(*outcomes).toArrow() for df in (lines, train))
    )


def test_zones_are_balanced_and_reduce_crossings_on_holdout_orders(
    spark, large_dir, history
):
    train = tables.order_lines(spark, large_dir).where(
        col("exported_at") < DEFAULT_CUTOFF
    )
    assignments = zones.assign_zones(train).toPandas().set_index("product")
    picks = history.dropna(subset=["order_id", "item"])
    loads = assignments.groupby("zone").picks.sum()
    assert sorted(assignments.index) == sorted(set(picks.query("day < 0").item))
    assert list(loads.index) == [1, 2, 3, 4, 5, 6] and loads.max() <= 1.1 * loads.mean()

    holdout = picks.query("day >= 0")
    round_robin_zones = assignments.picks.rank(method="first") % 6
    crossings = [
        (
            holdout.assign(zone=holdout.item.map(zone_by_product))
            .groupby(ORDER_KEY)
            .zone.nunique()
            - 1
        ).sum()
        for zone_by_product in (assignments.zone, round_robin_zones)
    ]
    assert crossings[0] < 0.85 * crossings[1]


def test_products_always_ordered_together_share_a_zone(spark):
    rows = [
        {"order_id": f"{basket}{n}", "sku": sku}
        for basket in ("ACE", "BDF")
        for n in range(5)
        for sku in basket
    ]
    assignments = values(
        zones.assign_zones(make_lines_df(spark, rows), n_zones=2), "zone", "product"
    )
    assert assignments in ([1, 2] * 3, [2, 1] * 3)


def test_rare_product_pairs_share_a_zone_despite_many_frequent_products(spark):
    frequent = [
        {"order_id": f"{n}-{i}", "sku": f"busy{n}"}
        for n in range(600)
        for i in range(3)
    ]
    rare = [
        {"order_id": f"pair {n}", "sku": f"{prefix}{n:02}"}
        for n in range(30)
        for prefix in "XY"
    ]
    zone_by_product = dict(
        values(
            zones.assign_zones(make_lines_df(spark, frequent + rare)), "product zone"
        )
    )
    assert len(zone_by_product) == 660
    assert [zone_by_product[f"X{n:02}"] for n in range(30)] == [
        zone_by_product[f"Y{n:02}"] for n in range(30)
    ]


@pytest.mark.parametrize(
    "quantities, flagged",
    [
        ([90] * 4, []),
        ([90, 9000, 90, 90], [9000]),
        ([90] * 4 + [9000], [9000]),
        ([90, 90, 2], [2]),
    ],
)
def test_short_recipient_history_outweighs_global_baseline(spark, quantities, flagged):
    rows = [
        {"order_id": f"s{n}", "recipient": "small", "sku": "A", "qty": 2 + n % 2}
        for n in range(40)
    ]
    rows += [
        {"order_id": f"n{n}", "recipient": "new", "sku": "A", "qty": qty}
        for n, qty in enumerate(quantities)
    ]
    assert (
        values(anomalies.detect_anomalous_orders(make_lines_df(spark, rows)), "cases")
        == flagged
    )


def test_anomaly_detection_uses_per_recipient_baselines(spark):
    def make_order(order_id, recipient, qty, skus="A", grams=5000, price=100):
        totals = {
            "weight_g": qty * len(skus) * grams,
            "cod_account": Decimal(qty * len(skus) * price),
        }
        return [
            {
                "order_id": order_id,
                "recipient": recipient,
                "sku": sku,
                "qty": qty,
                **totals,
            }
            for sku in skus
        ]

    rows = [
        line
        for n in range(40)
        for line in make_order(f"s{n}", "small", 2 + n % 2)
        + make_order(f"l{n}", "large", 80 + n)
    ]
    rows += (
        make_order("big", "small", 90)
        + make_order("heavy", "small", 2, grams=500_000)
        + make_order("free", "large", 90, price=0)
    )
    rows += make_order("strange", "large", 20, skus="VWXYZ")
    assert values(
        anomalies.detect_anomalous_orders(make_lines_df(spark, rows)),
        "order_id reasons",
    ) == [
        ("big", "cases_high"),
        ("free", "amount_low"),
        ("heavy", "weight_high"),
        ("strange", "unfamiliar_products"),
    ]


def test_detects_most_decimal_point_errors_with_few_false_positives(spark, data_root):
    # Inject decimal point errors into the amounts of some orders.
    is_corrupted = "endswith(order_id, '77') AND cod_account > 0"
    lines = tables.order_lines(spark, str(data_root / "sf0.01")).dropna(
        subset=["recipient"]
    )
    lines = lines.withColumn(
        "cod_account", expr(f"if({is_corrupted}, cod_account * 100, cod_account)")
    )
    flagged = set(
        values(anomalies.detect_anomalous_orders(lines), "source_file order_id")
    )
    corrupted = set(values(lines.where(is_corrupted), "source_file order_id"))
    assert len(flagged & corrupted) >= 0.9 * len(corrupted)
    assert (
        len(flagged - corrupted) <= 0.03 * lines.select(*ORDER_KEY).distinct().count()
    )


@pytest.mark.parametrize("n_usual", [2, 3, 7])
def test_two_outliers_do_not_mask_each_other_regardless_of_history_length(
    spark, n_usual
):
    cases = {"A": [9000, 9000] + [2] * n_usual, "B": [1, 2, 3, 4] * 5, "C": [9000] * 4}
    rows = [
        {"recipient": name, "order_id": f"{name}{n}", "qty": qty}
        for name in cases
        for n, qty in enumerate(cases[name])
    ]
    rows += [
        {"recipient": f"D{n}", "order_id": f"D{n}", "qty": 1 + n % 3} for n in range(30)
    ]
    assert values(
        anomalies.detect_anomalous_orders(make_lines_df(spark, rows)),
        "order_id reasons",
    ) == [("A0", "cases_high"), ("A1", "cases_high")]
