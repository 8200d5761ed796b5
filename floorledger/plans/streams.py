"""Queries that read an input table as a stream, process all available data, and return the stored result.

Each stream checkpoints to its warehouse, so a restart in the same warehouse processes only new data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorledger.jobs.marts import DAILY_SUMMARY
from floorledger.jobs.watch import read_run_history
from floorledger.plans.workspace import create_warehouse
from floorledger.schema import DELIVERY_ID_COLUMN, COLUMNS_WITH_INGESTED_AT
from floorledger.sources.datasets import stream_dataset
from floorledger.streaming import ingest, monitors, staging

# Larger backlogs are split into multiple micro-batches, so only one batch is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 1024**3


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return the raw table with each row's source file ID."""
    warehouse = create_warehouse(spark)
    _process_backlog(
        ingest.ingest_file_stream,
        warehouse,
        _read_rate_limited_stream(spark, data_dir, "egm_csv_files"),
    )
    return (
        warehouse.raw.current()
        .rows()
        .selectExpr(*COLUMNS_WITH_INGESTED_AT, f"{DELIVERY_ID_COLUMN} AS file_id")
    )


def watched_folder_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each CSV arrival date; report what each run loaded and published, and whether it failed."""
    warehouse = create_warehouse(spark)
    # No rate limit: the table's files are not aligned to days, and a day must not be split across micro-batches.
    _process_backlog(
        ingest.run_file_stream,
        warehouse,
        stream_dataset(spark, data_dir, "egm_csv_files"),
    )
    return read_run_history(warehouse)


def stream_load_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and build each load as it arrives, and return the last published daily mart."""
    warehouse = create_warehouse(spark)
    # No rate limit: a load may span several files and must not be split across micro-batches.
    _process_backlog(
        ingest.run_load_stream,
        warehouse,
        stream_dataset(spark, data_dir, "egm_load_rows"),
    )
    return DAILY_SUMMARY.read(warehouse)


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and stage raw rows as they arrive, keeping the latest version of each machine-day."""
    warehouse = create_warehouse(spark)
    _process_backlog(
        staging.stage_stream,
        warehouse,
        _read_rate_limited_stream(spark, data_dir, "egm_raw"),
    )
    return warehouse.staging.read()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mart of ``egm_staged`` as raw rows arrive, including corrections to any past date."""
    warehouse = create_warehouse(spark, staging_from=data_dir)
    _process_backlog(
        staging.stage_stream,
        warehouse,
        _read_rate_limited_stream(spark, data_dir, "egm_raw"),
        [DAILY_SUMMARY],
    )
    DAILY_SUMMARY.refresh(warehouse)
    return DAILY_SUMMARY.read(warehouse)


def stream_venue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly totals per venue as staged rows arrive, with no cutoff for late data."""
    warehouse = create_warehouse(spark)
    _process_backlog(
        monitors.total_venue_weeks,
        warehouse,
        _read_rate_limited_stream(spark, data_dir, "egm_staged"),
    )
    return warehouse.table(monitors.VENUE_WEEKLY).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per load as its rows arrive."""
    warehouse = create_warehouse(spark)
    _process_backlog(
        monitors.monitor_load_quality,
        warehouse,
        _read_rate_limited_stream(spark, data_dir, "egm_load_rows"),
    )
    return warehouse.table(monitors.LOAD_QUALITY).read()


def _read_rate_limited_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return stream_dataset(spark, data_dir, name, maxBytesPerTrigger=MAX_BATCH_BYTES)


def _process_backlog(start_query: Callable[..., StreamingQuery], *args: object) -> None:
    """Work off the backlog, then restart from the saved progress for whatever arrived in the meantime."""
    for _ in range(2):
        start_query(*args).awaitTermination()
