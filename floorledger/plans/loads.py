"""Queries on the network-wide loads in ``egm_loads`` and ``egm_load_rows``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floorledger.jobs import backfill
from floorledger.operators import deliveries
from floorledger.plans.workspace import create_warehouse
from floorledger.reports import load_history
from floorledger.sources.datasets import read_dataset
from floorledger.sources.warehouse import RAW

RESTORE_POINT = datetime(2024, 5, 20)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that cause a load to be rejected, so the sender can fix them."""
    return deliveries.find_key_violations(
        read_dataset(spark, data_dir, "egm_load_rows"), "load_id"
    )


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the loads in ``egm_loads``, with its load timestamp as ``ingested_at``."""
    return backfill.stamped_rows(*_read_loads_and_rows(spark, data_dir))


def raw_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw namespace and an empty table, backfill all loads, and read the table by its catalog name."""
    warehouse = create_warehouse(spark)
    table_name = warehouse.register(RAW)
    backfill.upsert_loads(warehouse, *_read_loads_and_rows(spark, data_dir))
    return spark.table(table_name)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted loads into the raw table by key and return the table."""
    warehouse = create_warehouse(spark, raw_from=data_dir)
    backfill.upsert_loads(warehouse, *_read_loads_and_rows(spark, data_dir))
    return warehouse.raw.read()


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load is accepted and how many raw rows it inserts and updates."""
    return backfill.load_statistics(
        read_dataset(spark, data_dir, "egm_raw"), *_read_loads_and_rows(spark, data_dir)
    )


def raw_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the raw table from the loads up to ``as_of``, rolling back any later bad loads."""
    warehouse = create_warehouse(spark)
    backfill.restore_raw(warehouse, *_read_loads_and_rows(spark, data_dir), as_of)
    return warehouse.raw.read()


def raw_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each row, with validity ranges expressed as load IDs."""
    history_table = create_warehouse(spark).table(load_history.VERSION_HISTORY)
    history_table.replace(
        load_history.build_version_history(_read_accepted_rows(spark, data_dir))
    )
    return history_table.read()


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged rows in each accepted load."""
    return load_history.summarize_changes(_read_accepted_rows(spark, data_dir))


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in turnover and revenue caused by resent rows, per load and business day."""
    return load_history.compute_restatements(_read_accepted_rows(spark, data_dir))


def full_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine-days where a full refresh of staging would differ from the incrementally built table."""
    return load_history.find_full_refresh_drift(_read_accepted_rows(spark, data_dir))


def _read_loads_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "egm_loads"), read_dataset(
        spark, data_dir, "egm_load_rows"
    )


def _read_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.get_accepted_rows(
        read_dataset(spark, data_dir, "egm_load_rows"), "load_id"
    )
