"""Queries on the incoming CSV files in ``egm_csv_files``."""

from pyspark.sql import DataFrame, SparkSession

from floorledger.jobs import file_ingest, runs
from floorledger.jobs.marts import VENUE_TURNOVER
from floorledger.plans.workspace import create_warehouse
from floorledger.sources import csv_files
from floorledger.sources.datasets import read_dataset

CONCURRENT_WRITERS = 3


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for the eight required columns, and list any missing or extra columns."""
    return csv_files.check_headers(_files(spark, data_dir).select("file_id", "content"))


def header_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header spelling with its trimmed column name and file count."""
    return csv_files.header_spellings(_files(spark, data_dir))


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV records as strings, keyed by file and record number. Unreadable files are logged to an audit table."""
    return file_ingest.read_records(create_warehouse(spark), _files(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that the loader parses as null in each column, with field and file counts."""
    return csv_files.missing_value_counts(_files(spark, data_dir))


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files in arrival order and return the raw table. Each file is accepted or rejected as a whole."""
    warehouse = create_warehouse(spark)
    file_ingest.ingest_files(warehouse, _files(spark, data_dir))
    return warehouse.raw.read()


def ingest_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status or rejection reason, with its inserted and updated row counts."""
    report = file_ingest.validate_files(
        create_warehouse(spark), _files(spark, data_dir)
    ).report()
    return report.select(
        "file_id", "status", "csv_rows", "inserted", "updated", "total_in_table"
    )


def concurrent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files, split across concurrent writers, and return the raw table.

    The result matches :func:`ingest_csv` regardless of how the writes interleave.
    """
    warehouse = create_warehouse(spark)
    file_ingest.ingest_files_concurrently(
        warehouse, _files(spark, data_dir), CONCURRENT_WRITERS
    )
    return warehouse.raw.read()


def csv_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from CSV files through to all marts and return the venue mart.

    If a quality gate fails, an error is logged and the result is empty.
    """
    warehouse = create_warehouse(spark)
    runs.run_files(warehouse, _files(spark, data_dir))
    return VENUE_TURNOVER.read(warehouse)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "egm_csv_files")
