"""Ingest CSV files from a drop folder into the raw table.

The input is a DataFrame of ``file_id``, ``file_name``, ``arrived_at`` and ``content``. All files are
parsed once, validated as a batch and committed atomically. The result is equivalent to loading them
sequentially in arrival order.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.csv_text import MISSING_VALUE_TOKENS
from floorledger.jobs import raw_table
from floorledger.operators import deliveries
from floorledger.operators.deliveries import LOADED
from floorledger.schema import (
    BUSINESS_COLUMNS,
    DELIVERY_ID_COLUMN,
    TIMESTAMP_NTZ,
    INGESTED_AT_COLUMN,
    STRING,
    BIGINT,
    build_schema,
)
from floorledger.session import run_concurrently
from floorledger.sources import csv_files
from floorledger.sources.drop_folder import read_drop_folder
from floorledger.sources.scratch import materialize
from floorledger.sources.table import Version, collect_partition_values
from floorledger.sources.warehouse import RAW, RAW_PARTITION_SQL, TableSpec, Warehouse

REJECTED = "rejected"

# Audit log of every file received. The status is either "loaded" or the rejection reason.
FILE_LOG = TableSpec(
    "audit",
    "file_log",
    build_schema(
        file_id=BIGINT,
        file_name=STRING,
        arrived_at=TIMESTAMP_NTZ,
        status=STRING,
        missing_columns=STRING,
        csv_rows=BIGINT,
    ),
    f"IF(status = '{LOADED}', '{LOADED}', '{REJECTED}')",
)
UNREADABLE_FILES = TableSpec(
    "audit",
    "unreadable_files",
    build_schema(file_id=BIGINT, file_name=STRING, problem=STRING),
)

BY_ARRIVAL = ("arrived_at", "file_id")
BY_ARRIVAL_AND_NAME = ("arrived_at", "file_name", "file_id")


@dataclass(frozen=True)
class Ingest:
    """A validated batch: per-file validation results, accepted records, and the raw version before the load."""

    verdicts: DataFrame
    accepted: DataFrame
    order: Sequence[str]
    raw_before: Version

    @property
    def rejected(self) -> DataFrame:
        """The rejected files, with the rejection reason in ``status``."""
        return self.verdicts.filter(f"status != '{LOADED}'")

    @property
    def rows(self) -> DataFrame:
        """The latest accepted record per key, with its file's arrival time as the ingestion timestamp."""
        latest_df = deliveries.get_latest_per_key(self.accepted, self.order)
        return latest_df.withColumnsRenamed(
            {"arrived_at": INGESTED_AT_COLUMN, "file_id": DELIVERY_ID_COLUMN}
        ).drop("file_name")

    def only(self, condition: str) -> "Ingest":
        """Filter the batch by a SQL condition on its ordering columns."""
        return replace(
            self,
            verdicts=self.verdicts.filter(condition),
            accepted=self.accepted.filter(condition),
        )

    def file_counts(self) -> tuple[int, int]:
        """Return the accepted and rejected file counts."""
        accepted_count, total_count = self.verdicts.selectExpr(
            f"count_if(status = '{LOADED}')", "count(*)"
        ).first()
        return accepted_count, total_count - accepted_count

    def report(self) -> DataFrame:
        """Return each file's validation result, insert and update counts, and the resulting table row count."""
        raw = self.raw_before
        months = ()
        initial_row_count = 0
        if raw.folders:
            months = collect_partition_values(self.accepted, RAW_PARTITION_SQL)
            initial_row_count = raw.rows().count()
        return deliveries.compute_upsert_statistics(
            self.verdicts,
            self.accepted,
            self.order,
            raw.rows(months),
            initial_row_count,
        )


def read_records(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse records as strings without loading them. Unreadable files are recorded in an audit table."""
    unreadable_df = (
        warehouse.table(UNREADABLE_FILES)
        .replace(csv_files.unreadable_files(files))
        .rows()
    )
    readable_df = deliveries.drop_rejected_deliveries(
        files, unreadable_df.withColumnRenamed("problem", "status"), "file_id"
    )
    return csv_files.get_data_records(
        csv_files.scan(csv_files.select_with_file_id(readable_df), judge=False)
    )


def validate_files(
    warehouse: Warehouse,
    files: DataFrame,
    order_by: Sequence[str] = BY_ARRIVAL,
    missing_values: Sequence[str] = MISSING_VALUE_TOKENS,
) -> Ingest:
    """Validate every file without modifying any table.

    A file's status is the first match among ``hidden_name``, ``malformed``, ``missing_columns``, ``null_key``,
    ``repeated_key`` and ``loaded``.
    """
    scanned_df = materialize(csv_files.scan(files, missing_values))
    records_df = csv_files.get_data_records(scanned_df)
    validation_df = materialize(
        scanned_df.filter("record_no = 0")
        .select("file_id", "file_name", "arrived_at", "problem", "missing_columns")
        .join(
            deliveries.validate_delivery_keys(records_df, "file_id"), "file_id", "left"
        )
        .withColumns(
            {
                "status": F.expr(f"coalesce(problem, status, '{LOADED}')"),
                "csv_rows": F.expr("IF(problem IS NULL, coalesce(csv_rows, 0), NULL)"),
            }
        )
        .select(*FILE_LOG.schema.names)
    )
    accepted_df = deliveries.drop_rejected_deliveries(
        records_df.select(*order_by, *BUSINESS_COLUMNS), validation_df, "file_id"
    )
    return Ingest(validation_df, accepted_df, order_by, warehouse.raw.current())


def load_validated(
    warehouse: Warehouse,
    ingest: Ingest,
    upsert: Callable[[Warehouse, DataFrame], Version] = raw_table.upsert_newest,
    run_name: str | None = None,
) -> Ingest:
    """Upsert the accepted files and record every file in the file log under ``run_name``.

    Rejections are logged immediately. A file is logged as loaded only after its rows are committed to raw.
    """
    file_log, run_name = warehouse.table(FILE_LOG), run_name or uuid.uuid4().hex
    folders_by_status: dict[str, str] = {}

    def commit_log_entry(status: str) -> None:
        if status in folders_by_status:
            file_log.enter({f"{run_name}-{status}": folders_by_status[status]})

    def log_rejections() -> None:
        warehouse.register(RAW)
        folders_by_status.update(file_log.write(ingest.verdicts, gather=False).folders)
        commit_log_entry(REJECTED)

    run_concurrently(
        warehouse.spark, [log_rejections, lambda: upsert(warehouse, ingest.rows)]
    )
    commit_log_entry(LOADED)
    return ingest


def ingest_files(
    warehouse: Warehouse, files: DataFrame, run_name: str | None = None
) -> Ingest:
    """Load files using their arrival time as the ingestion timestamp, keeping the latest arrival per key.

    The load is idempotent, independent of load order and safe for concurrent writers.
    """
    return load_validated(
        warehouse, validate_files(warehouse, files), run_name=run_name
    )


def ingest_files_concurrently(
    warehouse: Warehouse, files: DataFrame, num_writers: int
) -> list[Ingest]:
    """Shard the files across concurrent ingests. Each ingest is atomic, and no updates are lost.

    The writers share only the stored tables, so they could also run as separate applications.
    """
    shards = [
        files.filter(F.pmod(F.xxhash64("file_id"), F.lit(num_writers)) == writer_id)
        for writer_id in range(num_writers)
    ]
    return run_concurrently(
        warehouse.spark, [partial(ingest_files, warehouse, shard) for shard in shards]
    )


def ingest_csv(
    warehouse: Warehouse,
    path: str,
    missing_values: Sequence[str] = MISSING_VALUE_TOKENS,
) -> Ingest:
    """Load the CSV file, folder or glob at ``path``. A missing path raises an error.

    Rows are timestamped with the load time, so they overwrite existing rows with the same key.
    A rejected file does not block the others; see :attr:`Ingest.rejected`.
    """
    return ingest_with_current_timestamp(
        warehouse, read_drop_folder(warehouse.spark, path), missing_values
    )


def ingest_with_current_timestamp(
    warehouse: Warehouse,
    files: DataFrame,
    missing_values: Sequence[str] = MISSING_VALUE_TOKENS,
) -> Ingest:
    """Load files like :func:`ingest_csv`. Ties on arrival time go to the file name that sorts last."""
    ingest = validate_files(warehouse, files, BY_ARRIVAL_AND_NAME, missing_values)
    return load_validated(warehouse, ingest, raw_table.upsert_now)
