"""Estimation queries: bounded-error sketches, and models evaluated against later holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorledger.models import effects, forecast, meters, removal, segments
from floorledger.plans.workspace import create_warehouse
from floorledger.reports import sketches
from floorledger.sources.datasets import read_dataset

HOLDOUT_START = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, lengths and approximate distinct count of each raw string column in one scan."""
    return sketches.profile_columns(read_dataset(spark, data_dir, "egm_raw"))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 28-day counts of machines that took bets, using stored daily sketches."""
    table = create_warehouse(spark).table(sketches.ACTIVE_MACHINE_SKETCHES)
    table.replace(sketches.build_daily_machine_sketches(_read_staged(spark, data_dir)))
    return sketches.estimate_active_machines(table.read())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the measures per manufacturer, for choosing range check bounds."""
    return sketches.estimate_measure_quantiles(_read_staged(spark, data_dir))


def venue_game_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate venue and game effects, so that games can be compared while controlling for venue."""
    return effects.fit_venue_game_effects(_read_staged(spark, data_dir))


def venue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster venues into four segments by their day-of-week turnover distribution."""
    return segments.cluster_venues(_read_staged(spark, data_dir))


def venue_turnover_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return each venue's forecast and actual daily turnover for the four weeks from ``start``."""
    return forecast.forecast_turnover(_read_staged(spark, data_dir), start)


def games_played_repair(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Impute missing and invalid games-played counts, and predict the valid counts in the holdout set."""
    return meters.impute_games_played(_read_staged(spark, data_dir), holdout_start)


def machine_removal_risk(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Return each machine's predicted probability of removal in the month from ``as_of``, with the actual outcome."""
    return removal.predict_removal_risk(_read_staged(spark, data_dir), as_of)


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machine-days for a meter audit by how inconsistent their turnover, revenue and games played are."""
    return meters.compute_anomaly_scores(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "egm_staged")
