"""Venue, machine and game reports on ``egm_staged``, and year-over-year growth on ``egm_history``."""

from pyspark.sql import DataFrame, SparkSession

from floorledger.jobs.staging import split_castable_rows
from floorledger.reports import games, growth, machines, venues
from floorledger.sources.datasets import read_dataset


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no data for each venue, including venues that have stopped reporting."""
    return venues.find_reporting_gaps(_read_staged(spark, data_dir))


def partial_venue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a venue reported only some of its machines, which silently understates mart totals."""
    return venues.find_partial_days(_read_staged(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from business date to latest ingestion, to show when totals stabilize."""
    return venues.summarize_late_arrivals(_read_staged(spark, data_dir))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much outlier game counts, which only trigger a warning, distort each venue's published total."""
    return venues.compute_outlier_impact(_read_staged(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and subtotals by venue and manufacturer in one table for drill-down."""
    return venues.compute_revenue_rollup(_read_staged(spark, data_dir))


def venue_turnover_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's daily turnover with rolling totals and the week-over-week change."""
    return venues.compute_turnover_trend(_read_staged(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue year over year for the venues and days present in both years."""
    typed_df, _ = split_castable_rows(read_dataset(spark, data_dir, "egm_history"))
    return growth.compute_like_for_like_growth(typed_df)


def machine_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's hold rate and its daily revenue relative to the venue average."""
    return machines.compute_performance_index(_read_staged(spark, data_dir))


def position_game_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games installed at each floor position and the date range of each installation."""
    return machines.find_game_spells(_read_staged(spark, data_dir))


def idle_machine_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that reported zero turnover for three or more consecutive days."""
    return machines.find_idle_streaks(_read_staged(spark, data_dir))


def machine_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when turnover is far from the machine's own median, which a fixed threshold would miss."""
    return machines.find_outlier_days(_read_staged(spark, data_dir))


def top_games_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's top five machine mart rows by revenue."""
    return games.get_top_games(_read_staged(spark, data_dir))


def manufacturer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that the machine mart splits across multiple manufacturers within one venue."""
    return games.find_manufacturer_conflicts(_read_staged(spark, data_dir))


def game_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the name variants that split a game's revenue and map each to a canonical name."""
    return games.group_name_variants(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "egm_staged")
