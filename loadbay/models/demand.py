"""Weekly demand forecasting, in cases to pick per product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, floor, lit

from loadbay.functions.clock import utc_day
from loadbay.plans.orders import filter_picked_lines
from loadbay.workspace import checkpoint

LEVEL_WEEKS = 8
# Candidate half-lives, in weeks, for the exponential decay applied to sales when computing product shares.
HALF_LIVES = (3, 5, 8, 13)


def forecast_demand(lines: DataFrame, cutoff: date, n_weeks: int = 4) -> DataFrame:
    """Return weekly ``forecast_cases`` and ``actual_cases`` from ``cutoff`` on, training only on earlier lines.

    The warehouse's weekly total is noisy because it depends on export timing, while the product mix drifts
    seasonally. The total is therefore a simple average of recent weeks, allocated to products by their share
    of exponentially decayed sales. The half-life is selected by backtesting on the most recent weeks.
    """
    week = floor(datediff(utc_day("exported_at"), lit(cutoff)) / 7).alias("week")
    weekly = checkpoint(
        filter_picked_lines(lines)
        .filter("qty > 0")
        .groupBy("product", week)
        .agg(F.sum("qty").alias("cases"))
    )
    history = weekly.filter("week < 0")
    decayed_sql = _decayed_cases_sql(_select_half_life(history, n_weeks), before=0)
    decayed_total, level = history.selectExpr(
        decayed_sql, f"sum(if(week >= -{LEVEL_WEEKS}, cases, 0)) / {LEVEL_WEEKS}"
    ).first()
    scale = level / decayed_total if decayed_total else 0.0
    return (
        history.groupBy("product")
        .agg(F.round(expr(decayed_sql) * scale, 3).alias("forecast_cases"))
        .withColumn("week", expr(f"explode(sequence(0, {n_weeks - 1}))"))
        .join(weekly, ["product", "week"], "left")
        .select(
            "product",
            date_add(lit(cutoff), expr("int(7 * week)")).alias("week_start"),
            expr("coalesce(cases, 0) AS actual_cases"),
            "forecast_cases",
        )
    )


def _decayed_cases_sql(half_life: int, before: int) -> str:
    return f"sum(if(week < {before}, cases * pow(2, week / {half_life}), 0))"


def _select_half_life(history: DataFrame, n_weeks: int) -> int:
    """Select the half-life with the lowest absolute error in product shares, holding out the last ``n_weeks``."""
    sums = {
        f"after_{half_life}": _decayed_cases_sql(half_life, before=-n_weeks)
        for half_life in HALF_LIVES
    }
    sums["actual"] = f"sum(if(week >= {-n_weeks}, cases, 0))"
    aggregates = [expr(sql).alias(name) for name, sql in sums.items()]
    totals = history.agg(*aggregates).first()
    if not all(totals):
        return HALF_LIVES[0]
    *predicted, actual = (col(name) / totals[name] for name in sums)
    errors = (
        history.groupBy("product")
        .agg(*aggregates)
        .agg(*(F.sum(F.abs(share - actual)) for share in predicted))
    )
    return min(zip((round(error, 9) for error in errors.first()), HALF_LIVES))[1]
