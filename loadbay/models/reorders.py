"""Predict the probability that a recipient reorders within a given horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, countDistinct, datediff, exp, expr, lit

from loadbay.functions.clock import utc_day
from loadbay.workspace import checkpoint

# Recency, frequency, and time since the last order relative to the recipient's typical order interval.
FEATURES = (
    "ln(idle)",
    "ln(n_days)",
    "ln(n_days / (known_for + horizon))",
    "ln(1 + n_recent)",
    "ln(1 + n_earlier)",
    "ln(1 + idle * n_days / (known_for - idle + horizon))",
)


def predict_reorders(
    lines: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return each recipient's ``probability`` of ordering within the horizon from ``cutoff``, and the actual outcome.

    A logistic regression is trained on features as of one horizon before the cutoff, labelled by whether the
    recipient then reordered. Data on or after the cutoff is excluded from training to prevent leakage.
    """
    dated_lines = lines.dropna(subset=["recipient", "order_id"]).withColumn(
        "day", datediff(utc_day("exported_at"), lit(cutoff))
    )
    order_days = checkpoint(dated_lines.select("recipient", "day").distinct())
    examples = checkpoint(
        _build_features_as_of(order_days, -horizon_days, horizon_days).selectExpr(
            "features", "double(reordered) label"
        )
    )
    n_examples, n_reordered = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    cutoff_features = _build_features_as_of(order_days, 0, horizon_days)
    if 0 < n_reordered < n_examples:
        # The regularisation corresponds to a fixed prior, so it weakens as the training set grows.
        model = LogisticRegression(regParam=2 / n_examples, tol=1e-5).fit(examples)
        # Score manually: the model holds its session, which Spark 4.1 cannot serialise once it has observed metrics.
        features = vector_to_array(col("features"))
        logit = sum(
            (
                features[i] * float(weight)
                for i, weight in enumerate(model.coefficients)
            ),
            model.intercept,
        )
        scored = cutoff_features.withColumn("probability", 1 / (1 + exp(-logit)))
    else:
        scored = cutoff_features.withColumn(
            "probability", lit((n_reordered + 1) / (n_examples + 2))
        )
    order_counts = (
        dated_lines.filter("day < 0")
        .groupBy("recipient")
        .agg(countDistinct("order_id").alias("n_orders"))
    )
    return order_counts.join(scored, "recipient").selectExpr(
        "recipient", "n_orders", "reordered", "round(probability, 4) AS probability"
    )


def _build_features_as_of(
    order_days: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build ``features`` and the ``reordered`` label for recipients with an order before ``as_of_day``."""
    return (
        order_days.selectExpr(
            "recipient", f"{as_of_day} - day AS age", f"{horizon_days} AS horizon"
        )
        .groupBy("recipient", "horizon")
        .agg(
            expr("count_if(age > 0) AS n_days"),
            expr("min(if(age > 0, age, NULL)) AS idle"),
            expr("max(age) AS known_for"),
            expr("count_if(age BETWEEN 1 AND horizon) AS n_recent"),
            expr("count_if(age BETWEEN horizon + 1 AND 3 * horizon) AS n_earlier"),
            expr("any(age BETWEEN 1 - horizon AND 0) AS reordered"),
        )
        .filter("n_days > 0")
        .select(
            "recipient",
            "reordered",
            array_to_vector(expr(f"array({', '.join(FEATURES)})")).alias("features"),
        )
    )
