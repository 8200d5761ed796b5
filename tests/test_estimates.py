"""Compare sketches with exact results, and models with exact solutions, simple baselines and holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorledger.models import forecast, meters, removal
from floorledger.plans import estimates
from floorledger.plans.estimates import FORECAST_START, HOLDOUT_START
from floorledger.reports import sketches
from floorledger.schema import BUSINESS_COLUMNS, MACHINE_KEY_COLUMNS, MEASURES
from floorledger.sources.datasets import read_dataset
from tests.support import to_multiset, run_duckdb_sql, make_input_df, make_staged_row

POSITIVE_TURNOVER_SUBQUERY = "(FROM egm_staged WHERE turnover_sum > 0)"
VALID_GAMES_PLAYED_SQL = "coalesce(games_played_sum BETWEEN 1 AND 1000000, false)"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def override_turnover_from(staged_df, start_date: date):
    return staged_df.withColumn(
        "turnover_sum", F.expr(f"IF(bus_date >= DATE '{start_date}', 7, turnover_sum)")
    )


def test_approx_profile_is_within_tolerance(spark, data_dir):
    profile = {
        row.column_name: row
        for row in estimates.approx_raw_profile(spark, data_dir).collect()
    }
    for column in BUSINESS_COLUMNS:
        aggregates = f"count(*), count(*) - count({column}), min(length({column})), max(length({column}))"
        ((*exact, distinct_count),) = run_duckdb_sql(
            data_dir, f"SELECT {aggregates}, count(DISTINCT {column}) FROM egm_raw"
        ).fetchall()
        assert list(profile[column][1:5]) == exact and is_within_tolerance(
            profile[column].distinct_estimate, distinct_count
        )


def test_approx_active_machine_counts_are_within_tolerance(spark, data_dir):
    sql = "SELECT bus_date, list((venue_code, egm_description, fp)) FROM egm_staged WHERE turnover_sum > 0 GROUP BY 1"
    active_by_day = {
        day: set(machines) for day, machines in run_duckdb_sql(data_dir, sql).fetchall()
    }
    results = estimates.approx_active_machines(spark, data_dir).collect()

    assert sorted(row.bus_date for row in results) == sorted(active_by_day)
    for day, daily_estimate, rolling_estimate in results:
        active_in_window = set().union(
            *(active_by_day.get(day - timedelta(offset), ()) for offset in range(28))
        )
        assert is_within_tolerance(
            daily_estimate, len(active_by_day[day])
        ) and is_within_tolerance(rolling_estimate, len(active_in_window))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT manufacturer, list({0}) FROM egm_staged WHERE {0} IS NOT NULL GROUP BY 1"
    values = {
        (manufacturer, measure): sorted(group_values)
        for measure in MEASURES
        for manufacturer, group_values in run_duckdb_sql(
            data_dir, sql.format(measure)
        ).fetchall()
    }
    results = estimates.approx_measure_quantiles(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in results) == to_multiset(
        (*group, pct) for group in values for pct in (1, 50, 90, 99)
    )
    for manufacturer, measure, pct, count, estimate in results:
        lower_rank = bisect_left(values[manufacturer, measure], estimate)
        upper_rank = bisect_right(values[manufacturer, measure], estimate)
        assert count == len(values[manufacturer, measure]) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.002) * count + 1
            and upper_rank >= (pct / 100 - 0.002) * count - 1
        )


def test_quantiles_preserve_input_values_beyond_double_precision(spark):
    row = make_staged_row(
        turnover="9999999999999999999999.999999",
        revenue="-123456789012.345678",
        played=2**63 - 1,
    )
    result_df = sketches.estimate_measure_quantiles(
        make_input_df(spark, "egm_staged", [row]), [50]
    )
    assert dict(result_df.select("column_name", "estimate").collect()) == dict(
        zip(MEASURES, row[5:8])
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    sql = f"SELECT venue_code, egm_description, avg(ln(turnover_sum)) FROM {POSITIVE_TURNOVER_SUBQUERY} GROUP BY ALL"
    pairs = run_duckdb_sql(data_dir, sql).fetchall()
    features = sorted(
        {("venue", venue) for venue, _, _ in pairs}
        | {("game", game) for _, game, _ in pairs}
    )
    design_matrix = np.zeros((len(pairs), len(features)))
    targets = np.array([log_turnover for _, _, log_turnover in pairs])
    for i, (venue, game, _) in enumerate(pairs):
        design_matrix[
            i, [features.index(("venue", venue)), features.index(("game", game))]
        ] = 1
    centred_targets = targets - targets.sum() / max(len(pairs), 1)
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + 2 * np.eye(len(features)),
        design_matrix.T @ centred_targets,
    )

    results = sorted(estimates.venue_game_effects(spark, data_dir).collect())
    assert [row[:3] for row in results] == [
        (*feature, count) for feature, count in zip(features, design_matrix.sum(axis=0))
    ]
    assert [row.factor for row in results] == pytest.approx(
        np.exp(coefficients), rel=2e-8
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    weekday_sums_sql = ", ".join(
        f"sum(IF(isodow(bus_date) = {day}, turnover_sum, 0))" for day in range(1, 8)
    )
    weekday_totals = dict(
        run_duckdb_sql(
            data_dir,
            f"SELECT venue_code, [{weekday_sums_sql}] FROM {POSITIVE_TURNOVER_SUBQUERY} GROUP BY 1",
        ).fetchall()
    )
    results = estimates.venue_segments(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in results) == to_multiset(
        (venue, totals.index(max(totals)) + 1)
        for venue, totals in weekday_totals.items()
    )
    assert {row.segment for row in results} <= {1, 2, 3, 4}

    shares = np.array(
        [
            [
                float(total / sum(weekday_totals[row.venue_code]))
                for total in weekday_totals[row.venue_code]
            ]
            for row in results
        ]
    )

    def compute_inertia(labels):
        clusters = [shares[labels == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    def compute_kmeans_inertia(rng):
        centroids = shares[rng.choice(len(shares), 4)]
        for _ in range(20):
            labels = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [shares[labels == label].mean(axis=0) for label in set(labels)]
            )
        return compute_inertia(labels)

    if results:
        best_inertia = min(
            compute_kmeans_inertia(np.random.default_rng(seed)) for seed in range(500)
        )
        assert (
            compute_inertia(np.array([row.segment for row in results]))
            <= 1.5 * best_inertia + 1e-12
        )


def test_forecast_covers_venues_with_enough_history(spark, data_dir):
    daily_subquery = "(SELECT venue_code, bus_date, sum(turnover_sum) AS turnover FROM egm_staged GROUP BY ALL)"
    sql = f"""
        SELECT venue_code, bus_date, turnover
        FROM (SELECT venue_code, DATE '{FORECAST_START}' + unnest(range(28))::INT AS bus_date FROM {daily_subquery}
            WHERE bus_date < '{FORECAST_START}' GROUP BY venue_code HAVING count(turnover) >= 28)
        LEFT JOIN {daily_subquery} USING (venue_code, bus_date)"""
    results = estimates.venue_turnover_forecast(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in results) == to_multiset(
        run_duckdb_sql(data_dir, sql).fetchall()
    )
    assert all(0 <= row.forecast_turnover < math.inf for row in results)


def test_forecast_beats_weekday_mean_baseline_without_data_leakage(
    spark, large_sample_dir
):
    staged_df = read_dataset(spark, large_sample_dir, "egm_staged")
    results, masked_results = (
        sorted(forecast.forecast_turnover(df, FORECAST_START).collect())
        for df in (staged_df, override_turnover_from(staged_df, FORECAST_START))
    )
    sql = f"""
        SELECT (venue_code, isodow(bus_date)), avg(turnover)
        FROM (SELECT venue_code, bus_date, sum(turnover_sum) AS turnover FROM egm_staged GROUP BY ALL)
        WHERE bus_date < '{FORECAST_START}' GROUP BY 1"""
    weekday_means = dict(run_duckdb_sql(large_sample_dir, sql).fetchall())
    eval_rows = [
        (float(actual), predicted, weekday_means[venue, day.isoweekday()])
        for venue, day, actual, predicted in results
        if actual is not None
    ]

    assert sum(abs(actual - predicted) for actual, predicted, _ in eval_rows) < sum(
        abs(actual - baseline) for actual, _, baseline in eval_rows
    )
    assert [predicted for *_, predicted in masked_results] == pytest.approx(
        [predicted for *_, predicted in results], rel=1e-12
    )


def test_games_played_is_imputed_for_all_non_training_rows(spark, data_dir):
    sql = f"""
        SELECT bus_date, venue_code, egm_description, fp, turnover_sum, games_played_sum,
            IF({VALID_GAMES_PLAYED_SQL}, 'holdout', 'repair')
        FROM egm_staged WHERE turnover_sum > 0 AND NOT ({VALID_GAMES_PLAYED_SQL} AND bus_date < '{HOLDOUT_START}')"""
    results = estimates.games_played_repair(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        run_duckdb_sql(data_dir, sql).fetchall()
    )
    assert all(0 <= row.predicted_games <= 1_000_000 for row in results)


def test_imputed_games_played_has_low_holdout_error(spark, sample_dir):
    holdout_df = estimates.games_played_repair(spark, sample_dir).where(
        "row_role = 'holdout'"
    )
    assert (
        holdout_df.selectExpr(
            "median(abs(predicted_games / games_played_sum - 1))"
        ).first()[0]
        < 0.08
    )


def test_unseen_game_falls_back_to_name_variants_or_global_rate(spark):
    rows = [
        make_staged_row(game="Comet", played=400),
        make_staged_row(game="Reef", played=25),
    ]
    rows += [
        make_staged_row(HOLDOUT_START, game, played=1)
        for game in ("Reef", " COMET", "Unheard of")
    ]
    result_df = meters.impute_games_played(
        make_input_df(spark, "egm_staged", rows), HOLDOUT_START
    )
    predicted = dict(result_df.select("egm_description", "predicted_games").collect())
    assert predicted == pytest.approx({"Reef": 25, " COMET": 400, "Unheard of": 100})


def test_removal_risk_covers_recently_reporting_machines(spark, data_dir):
    sql = """
        SELECT venue_code, egm_description, fp, max(bus_date) < '2024-03-25' FROM egm_staged
        GROUP BY ALL HAVING bool_or(bus_date BETWEEN '2024-02-23' AND '2024-02-29')"""
    results = estimates.machine_removal_risk(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in results) == to_multiset(
        run_duckdb_sql(data_dir, sql).fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in results)


def test_removal_risk_beats_relative_turnover_baseline_without_data_leakage(
    spark, large_sample_dir
):
    staged_df = read_dataset(spark, large_sample_dir, "egm_staged")
    result_df = removal.predict_removal_risk(staged_df, HOLDOUT_START)
    history_only_df = removal.predict_removal_risk(
        staged_df.where(F.col("bus_date") < HOLDOUT_START), HOLDOUT_START
    )
    sql = f"""
        SELECT DISTINCT venue_code, egm_description, fp, -coalesce(
            avg(turnover_sum) OVER (PARTITION BY venue_code, egm_description, fp)
            / nullif(avg(turnover_sum) OVER (PARTITION BY venue_code), 0), 1) AS weakness
        FROM egm_staged WHERE bus_date < '{HOLDOUT_START}'"""
    baseline_pdf = pd.DataFrame(
        run_duckdb_sql(large_sample_dir, sql).fetchall(),
        columns=[*MACHINE_KEY_COLUMNS, "weakness"],
    )
    scored_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns).merge(
        baseline_pdf
    )

    mean_rank_of_removed = (
        scored_pdf[["risk", "weakness"]].rank()[scored_pdf.removed].mean()
    )
    assert mean_rank_of_removed.risk > mean_rank_of_removed.weakness
    assert to_multiset(history_only_df.drop("removed")) == to_multiset(
        result_df.drop("removed")
    )


def test_removal_risk_is_learned_from_single_removal(spark):
    # The highest-turnover machine is removed, so a fixed rule that penalises low turnover would get the order wrong.
    turnovers = {"weak": 10, "middling": 100, "strong": 300, "strongest": 900}
    rows = [
        make_staged_row(date(2024, 1, 28), game, turnover)
        for game, turnover in turnovers.items()
    ]
    rows += [
        make_staged_row(date(2024, 2, 28), game, turnovers[game])
        for game in list(turnovers)[:3]
    ]
    results = (
        removal.predict_removal_risk(
            make_input_df(spark, "egm_staged", rows), HOLDOUT_START
        )
        .orderBy("risk")
        .collect()
    )
    assert [row.egm_description for row in results] == ["weak", "middling", "strong"]


def test_every_machine_day_has_anomaly_score_and_rank(spark, data_dir):
    results = estimates.meter_anomaly_scores(spark, data_dir).collect()
    keys = run_duckdb_sql(
        data_dir,
        "SELECT DISTINCT bus_date, venue_code, egm_description, fp FROM egm_staged",
    ).fetchall()
    assert to_multiset(row[:4] for row in results) == to_multiset(keys)
    assert all(0 <= row.anomaly_score < math.inf for row in results)

    ranked = sorted((row.audit_rank, row.anomaly_score) for row in results)
    assert ranked == list(
        enumerate(sorted((row.anomaly_score for row in results), reverse=True), 1)
    )


def test_meter_faults_that_pass_range_checks_rank_first(spark):
    rng, rows = random.Random(1), []
    for game, rate in (("Comet", 2), ("Reef", 0.1)):
        for offset in range(100):
            turnover = rng.randrange(500, 5_000)
            measures = int(turnover * rng.uniform(0, 0.2)), int(
                turnover * rate * rng.uniform(0.9, 1.1)
            )
            rows.append(
                make_staged_row(
                    date(2023, 1, 1) + timedelta(offset), game, turnover, *measures
                )
            )
    # Inject synthetic faults: a play count typical of another game, revenue above turnover, and a null play count.
    rows += [make_staged_row(game="Reef", turnover=1_000, revenue=100, played=2_000)]
    rows += [make_staged_row(game="Comet", turnover=1_000, revenue=1_100, played=2_000)]
    rows += [
        make_staged_row(date(2024, 1, 2), turnover=1_000, revenue=100, played=None)
    ]

    flagged_df = meters.compute_anomaly_scores(
        make_input_df(spark, "egm_staged", rows)
    ).where("worth_audit")
    assert to_multiset(
        flagged_df.select("bus_date", "egm_description", "suspect_meter")
    ) == to_multiset(
        [
            (date(2024, 1, 1), "Reef", "games"),
            (date(2024, 1, 1), "Comet", "revenue"),
            (date(2024, 1, 2), "Comet", "games"),
        ]
    )
