"""Queries that cast and merge the string data in ``egm_raw`` into the typed rows in ``egm_staged``."""

from pyspark.sql import DataFrame, SparkSession

from floorledger.jobs import staging
from floorledger.jobs.stamps import MIN_WATERMARK
from floorledger.plans.workspace import create_warehouse
from floorledger.reports import raw_quality, reconciliation
from floorledger.sources.datasets import read_dataset


def safe_cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the raw and load rows. Invalid strings yield null instead of an error."""
    raw_df, load_rows_df = (
        read_dataset(spark, data_dir, name).select("bus_date")
        for name in ("egm_raw", "egm_load_rows")
    )
    return raw_quality.date_spellings(raw_df.union(load_rows_df))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid date string in raw with its strictly cast date and row count."""
    return raw_quality.typed_values(
        read_dataset(spark, data_dir, "egm_raw"), ["bus_date"]
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable monetary amount in raw with its exact decimal value and row count."""
    return raw_quality.typed_values(
        read_dataset(spark, data_dir, "egm_raw"), ["turnover_sum", "gmp_sum"]
    )


def cast_rounded_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable game count in raw with the rounded integer used in staging and its row count."""
    return raw_quality.typed_values(
        read_dataset(spark, data_dir, "egm_raw"), ["games_played_sum"]
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, latest ``ingested_at`` and pending row count for raw and staging."""
    return reconciliation.get_high_water_marks(*_read_raw_and_staged(spark, data_dir))


def incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows ingested after staging's high-water mark, which the next build must stage."""
    return reconciliation.get_pending_rows(*_read_raw_and_staged(spark, data_dir))


def staging_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging from the entire raw table, quarantining rows that cannot be cast."""
    warehouse = create_warehouse(spark, raw_from=data_dir)
    staging.full_refresh(warehouse, set_aside=True)
    return warehouse.staging.read()


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows newer than the high-water mark into staging and return the table."""
    warehouse = create_warehouse(spark, raw_from=data_dir, staging_from=data_dir)
    staging.merge_pending(warehouse, set_aside=True, mark_if_empty=MIN_WATERMARK)
    return warehouse.staging.read()


def month_scoped_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition staging by business month, merge the new raw rows, and summarize the changes per partition."""
    warehouse = create_warehouse(spark, raw_from=data_dir, staging_from=data_dir)
    before_df = warehouse.staging.compact().rows()
    change = staging.merge_pending(warehouse, set_aside=True)
    return reconciliation.summarize_merge_by_month(
        before_df, change, warehouse.staging.read()
    )


def raw_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows at or before the high-water mark that are missing or have different values in staging."""
    return reconciliation.find_unstaged_rows(*_read_raw_and_staged(spark, data_dir))


def _read_raw_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "egm_raw"), read_dataset(
        spark, data_dir, "egm_staged"
    )
