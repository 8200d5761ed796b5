"""Venue segmentation by weekly turnover profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from floorledger.functions.expressions import aliased_exprs
from floorledger.session import run_concurrently
from floorledger.sources.scratch import materialize


def compute_weekly_profiles(staged: DataFrame) -> DataFrame:
    """Return each venue's turnover ``shares`` from Monday to Sunday, and its ``peak_weekday`` (Monday is 1)."""
    weekday_totals = (
        staged.filter("turnover_sum > 0")
        .groupBy("venue_code", *aliased_exprs(weekday="weekday(bus_date)"))
        .agg(*aliased_exprs(turnover="sum(turnover_sum)"))
    )
    pivot_sql = ", ".join(
        f"sum(IF(weekday = {weekday}, turnover, 0))" for weekday in range(7)
    )
    return (
        weekday_totals.groupBy("venue_code")
        .agg(*aliased_exprs(week=f"array({pivot_sql})", total="sum(turnover)"))
        .selectExpr(
            "venue_code",
            "int(array_position(week, array_max(week))) AS peak_weekday",
            "transform(week, day -> double(day) / double(total)) AS shares",
        )
    )


def cluster_venues(
    staged: DataFrame, n_clusters: int = 4, n_init: int = 6
) -> DataFrame:
    """Assign each venue a 1-based ``segment`` by k-means on its weekly profile, independent of venue size.

    K-means only finds a local optimum, so it is run with ``n_init`` seeds and the lowest-cost model is kept.
    """
    profiles = materialize(compute_weekly_profiles(staged)).withColumn(
        "shares", array_to_vector("shares")
    )
    if profiles.isEmpty():
        return profiles.selectExpr("venue_code", "peak_weekday", "1 AS segment")
    fit_tasks = [
        partial(KMeans(k=n_clusters, seed=seed, featuresCol="shares").fit, profiles)
        for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(staged.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles).selectExpr(
        "venue_code", "peak_weekday", "prediction + 1 AS segment"
    )
