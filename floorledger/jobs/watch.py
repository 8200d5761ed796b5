"""Unattended runs from the drop folder to the marts. Each run is logged and reports its status to the caller."""

import logging
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from floorledger.jobs.build import STEP_WITH_METRICS_TYPES, Builder, BuildReport, build
from floorledger.jobs.figures import compute_table_metrics
from floorledger.jobs.file_ingest import FILE_LOG, ingest_with_current_timestamp
from floorledger.jobs.marts import VENUE_TURNOVER
from floorledger.schema import DATE, BOOLEAN, MONEY_TOTAL, BIGINT, build_schema
from floorledger.session import create_local_dataframe
from floorledger.sources import drop_folder
from floorledger.sources.scratch import scratch_scope
from floorledger.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

RUN_TYPES = {
    "run_date": DATE,
    "files_loaded": BIGINT,
    "files_rejected": BIGINT,
    "raw_rows": BIGINT,
    "staged_rows": BIGINT,
    "published": BOOLEAN,
    "mart_turnover": MONEY_TOTAL,
    "failed": BOOLEAN,
}
# One row per run and build step, with steps numbered from 1. Row counts are taken after the run.
WATCH_LOG = TableSpec(
    "audit",
    "watch_log",
    build_schema(**RUN_TYPES, step_no=BIGINT, **STEP_WITH_METRICS_TYPES),
)

_RAW_VERSION_KEY = "raw_version_built"


@dataclass(frozen=True)
class FileRunResult:
    """A run's loaded and rejected file counts, and its build report."""

    files_loaded: int
    files_rejected: int
    report: BuildReport

    @property
    def ok(self) -> bool:
        """Whether every file was loaded and the marts were published. Warnings do not fail the run."""
        return self.report.ok and not self.files_rejected


def process_new_files(
    warehouse: Warehouse, folder: str, builder: Builder = build
) -> FileRunResult:
    """Ingest the files in a folder that are not yet in the file log, oldest first, then run one build.

    Files are identified by path, modification time and size, so a corrected file may reuse its name. Move files
    into the folder only once they are fully written. A run with no new files still builds, and therefore fails
    for as long as publishing the marts is blocked, but it is not logged again.
    """
    files_loaded = files_rejected = 0
    with scratch_scope(warehouse.spark):
        for files in drop_folder.iter_new_file_batches(
            warehouse.spark, folder, warehouse.table(FILE_LOG).read()
        ):
            batch_loaded, batch_rejected = ingest_with_current_timestamp(
                warehouse, files
            ).file_counts()
            files_loaded, files_rejected = (
                files_loaded + batch_loaded,
                files_rejected + batch_rejected,
            )
        run = FileRunResult(files_loaded, files_rejected, builder(warehouse))
        if (
            files_rejected
            or warehouse.table(WATCH_LOG).current().notes.get(_RAW_VERSION_KEY)
            != warehouse.raw.current().number
        ):
            run.report.save_offending_rows(warehouse)
            log_run(warehouse, run, uuid.uuid4().hex, datetime.now(UTC).date())
    return run


def watch(
    warehouse: Warehouse, folder: str, interval: timedelta, builder: Builder = build
) -> Iterator[FileRunResult]:
    """Poll a folder and process new files. Polling continues after a failed run, since a later file may fix it."""
    while True:
        yield process_new_files(warehouse, folder, builder)
        time.sleep(interval.total_seconds())


def log_run(
    warehouse: Warehouse, run: FileRunResult, name: str, run_date: date, **notes: Any
) -> None:
    """Write a run's outcome, build report and post-run table metrics to the watch log under ``name``."""
    raw, staged, venues = compute_table_metrics(
        warehouse, ["raw", "staging", VENUE_TURNOVER.name]
    ).values()
    counts = (run.files_loaded, run.files_rejected, raw.row_count, staged.row_count)
    outcome = (run_date, *counts, run.report.ok, venues.turnover, not run.ok)
    rows = [
        (*outcome, step_no, *step) for step_no, step in enumerate(run.report.steps, 1)
    ]
    log_df = create_local_dataframe(warehouse.spark, rows, WATCH_LOG.schema).coalesce(1)
    warehouse.table(WATCH_LOG).put(
        name, log_df, **notes, **{_RAW_VERSION_KEY: warehouse.raw.current().number}
    )
    log.log(
        logging.INFO if run.ok else logging.ERROR,
        "Run finished: %s",
        dict(zip(RUN_TYPES, outcome)),
    )


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one summary row per logged run."""
    return warehouse.table(WATCH_LOG).read().filter("step_no = 1").select(*RUN_TYPES)
