"""Prediction of which machines are likely to be removed from the floor.

History is split into periods ending on the scoring date. Machines active at the end of each earlier period are the
training examples, labelled as removed if they never report during or after the last week of the next period.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from floorledger.functions.expressions import aliased_exprs
from floorledger.operators.skew import as_lookup
from floorledger.schema import MACHINE_KEY_COLUMNS
from floorledger.sources.scratch import materialize

PERIOD_DAYS = 31
# A machine is considered active if it reported within this many days.
PRESENCE_DAYS = 7

_FEATURES = {
    "weakness": "-ln(least(greatest(coalesce(try_divide(turnover / nullif(readings, 0), venue_mean), 1), 0.05), 20))",
    "days_silent": f"double(days_ago - period * {PERIOD_DAYS})",
}


def predict_removal_risk(
    staged: DataFrame, as_of: date, n_periods: int = 4
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``removed`` label for each machine active just before ``as_of``.

    The risk comes from a logistic regression on the machine's turnover relative to its venue and the days since
    it last reported. Rows on or after ``as_of`` only determine ``removed`` and do not affect the risk.

    ``n_periods`` limits the training set to machines active at the ends of the last ``n_periods - 1`` earlier periods.
    Their features cover all prior history. If all examples have the same label, every machine gets the same risk.
    """
    snapshots = materialize(_build_snapshots(staged, as_of, n_periods))
    venue_means = snapshots.groupBy("venue_code", "period").agg(
        *aliased_exprs(venue_mean="double(sum(turnover)) / nullif(sum(readings), 0)")
    )
    active = materialize(
        snapshots.filter(f"days_ago - period * {PERIOD_DAYS} < {PRESENCE_DAYS}")
        .join(as_lookup(venue_means), ["venue_code", "period"])
        .select(*MACHINE_KEY_COLUMNS, "period", "removed", *aliased_exprs(**_FEATURES))
    )
    intercept, weights = _fit_logistic_regression(active.filter("period > 0"))
    logit = " + ".join(
        [
            f"{intercept}D",
            *(f"{weight}D * {name}" for weight, name in zip(weights, _FEATURES)),
        ]
    )
    return active.filter("period = 0").selectExpr(
        *MACHINE_KEY_COLUMNS, "removed", f"1 / (1 + exp(-({logit}))) AS risk"
    )


def _build_snapshots(staged: DataFrame, as_of: date, n_periods: int) -> DataFrame:
    """Build cumulative statistics and the removal label per machine and period (0 ends just before ``as_of``)."""
    with_days_ago = staged.selectExpr(
        "*", f"datediff(DATE '{as_of}', bus_date) - 1 AS days_ago"
    )
    # A row's slot is its clamped period: the oldest also holds all earlier rows, and -1 holds future rows.
    slot_expr = f"least(greatest(floor(days_ago / {PERIOD_DAYS}), -1), {n_periods - 1})"
    slot_stats = with_days_ago.groupBy(
        *MACHINE_KEY_COLUMNS, *aliased_exprs(slot=slot_expr)
    ).agg(
        *aliased_exprs(
            turnover="sum(turnover_sum)",
            readings="count(turnover_sum)",
            days_ago="min(days_ago)",
        )
    )
    history_filter = "FILTER (WHERE slot >= period)"
    # Exclude future rows from the training labels to prevent data leakage.
    last_seen = "min(days_ago) FILTER (WHERE slot >= 0 OR period = 0)"
    return (
        slot_stats.selectExpr("*", f"explode(sequence(0, {n_periods - 1})) AS period")
        .groupBy(*MACHINE_KEY_COLUMNS, "period")
        .agg(
            *aliased_exprs(
                turnover=f"sum(turnover) {history_filter}",
                readings=f"sum(readings) {history_filter}",
                days_ago=f"min(days_ago) {history_filter}",
                removed=f"{last_seen} >= (period - 1) * {PERIOD_DAYS} + {PRESENCE_DAYS}",
            )
        )
    )


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, tuple[float, ...]]:
    n_removed, n_retained = examples.selectExpr(
        "count_if(removed)", "count_if(NOT removed)"
    ).first()
    if not (n_removed and n_retained):
        return math.log((n_removed + 1) / (n_retained + 1)), ()
    labelled = examples.selectExpr(*_FEATURES, "double(removed) AS label")
    features = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.001).fit(features)
    # Round to six decimal places so that floating-point summation order across tasks does not affect the scores.
    intercept, *weights = (
        float(f"{value:.6f}") for value in (model.intercept, *model.coefficients)
    )
    return intercept, tuple(weights)
