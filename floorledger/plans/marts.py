"""Queries that publish the marts of ``egm_staged``, by full refresh or incrementally from new rows in ``egm_raw``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.jobs import marts, staging
from floorledger.jobs.marts import (
    DAILY_SUMMARY,
    EGM_REVENUE_BY_VENUE,
    VENUE_TURNOVER,
    Mart,
)
from floorledger.plans.workspace import create_warehouse
from floorledger.reports import reconciliation
from floorledger.session import run_concurrently


def venue_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the venue mart: all-time turnover, games and active days per venue."""
    return VENUE_TURNOVER.publish(create_warehouse(spark, staging_from=data_dir))


def egm_revenue_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the machine mart: revenue, turnover and games per venue, game and manufacturer."""
    return EGM_REVENUE_BY_VENUE.publish(create_warehouse(spark, staging_from=data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the daily mart: turnover, revenue, games and reporting venues, returned in date order."""
    return DAILY_SUMMARY.publish(
        create_warehouse(spark, staging_from=data_dir)
    ).orderBy(F.asc_nulls_last("bus_date"))


def incremental_venue_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the venue mart, updating only the venues affected by new and corrected rows."""
    return _refresh_mart_incrementally(spark, data_dir, VENUE_TURNOVER)


def incremental_egm_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the affected groups of the machine mart. A corrected manufacturer moves totals between groups."""
    return _refresh_mart_incrementally(spark, data_dir, EGM_REVENUE_BY_VENUE)


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily mart, updating only the days affected by new, late-arriving and corrected rows."""
    return _refresh_mart_incrementally(spark, data_dir, DAILY_SUMMARY)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three marts and reconcile their totals against staging."""
    warehouse = create_warehouse(spark, staging_from=data_dir)
    marts.refresh_all(warehouse)
    return reconciliation.reconcile_mart_totals(warehouse)


def _refresh_mart_incrementally(
    spark: SparkSession, data_dir: str, mart: Mart
) -> DataFrame:
    """Partition staging by month, build the mart, merge the pending raw rows, and update the mart incrementally."""
    warehouse = create_warehouse(spark, raw_from=data_dir, staging_from=data_dir)
    warehouse.staging.compact()
    _, change = run_concurrently(
        spark,
        [
            lambda: mart.rebuild(warehouse),
            lambda: staging.compute_pending_change(warehouse, set_aside=True),
        ],
    )
    change.publish()
    mart.adjust(warehouse)
    return mart.read_with_flags(warehouse)
