"""Check that streaming results do not depend on input order, micro-batch boundaries, restarts or replays."""

import random
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from floorledger.jobs.file_ingest import FILE_LOG
from floorledger.jobs.marts import DAILY_SUMMARY, MARTS
from floorledger.jobs.runs import RUN_LOG
from floorledger.jobs.staging import CAST_FAILURES
from floorledger.jobs.watch import WATCH_LOG, read_run_history
from floorledger.plans import builds_sql, files_sql, streams_sql
from floorledger.plans import streams as ready_made
from floorledger.plans.shared_sql import validated_rows_sql
from floorledger.schema import DELIVERY_ID_COLUMN, COLUMNS_WITH_INGESTED_AT
from floorledger.sources.datasets import dataset_path, stream_dataset
from floorledger.sources.warehouse import Warehouse
from floorledger.streaming import batches, ingest, monitors
from floorledger.streaming.staging import stage_stream
from tests import awkward_data
from tests.support import (
    SimulatedCrash,
    to_multiset,
    crash_before_publishing,
    run_duckdb_sql,
)


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: to_multiset(run_duckdb_sql(awkward_dir, sql).fetchall())


@pytest.fixture
def arrivals(spark, tmp_path, awkward_dir):
    """Return a helper that writes a table as three files, yielding a stream over the folder after each write."""

    def write_batches(table: str, get_batch_id=None):
        rows = run_duckdb_sql(awkward_dir, f"FROM {table}").fetchall()
        rng = random.Random(7)
        row_batch_ids = [
            get_batch_id(row) if get_batch_id else rng.randrange(3) for row in rows
        ]
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        for batch_id in range(3):
            batch_rows = [
                row
                for row, row_batch_id in zip(rows, row_batch_ids)
                if row_batch_id == batch_id
            ]
            awkward_data.write_rows(folder / f"{batch_id}.parquet", table, batch_rows)
            yield stream_dataset(spark, tmp_path, table)

    return write_batches


@pytest.fixture
def run_with_restarts(spark, warehouse):
    """Return a helper that restarts a job for each batch, crashing after the second is written so Spark replays it."""

    @contextmanager
    def crash_on_exit(_spark):
        yield
        raise SimulatedCrash

    def run(job, streams):
        for batch_id, stream in enumerate(streams):
            if batch_id == 1:
                with patch.object(
                    batches, "scratch_scope", crash_on_exit
                ), pytest.raises(StreamingQueryException):
                    job(warehouse, stream).awaitTermination()
            job(Warehouse(spark, warehouse.root), stream).awaitTermination()

    return run


def test_file_stream(warehouse, arrivals, run_with_restarts, expected):
    run_with_restarts(ingest.ingest_file_stream, arrivals("egm_csv_files"))
    raw_df = (
        warehouse.raw.current()
        .rows()
        .select(*COLUMNS_WITH_INGESTED_AT, DELIVERY_ID_COLUMN)
    )
    assert to_multiset(raw_df) == expected(files_sql.RAW_FROM_FILES_WITH_FILE_ID)
    log_df = warehouse.table(FILE_LOG).read()
    assert to_multiset(log_df.select("file_id", "status")) == expected(
        f"SELECT file_id, status FROM ({files_sql.FILE_REPORT})"
    )


def test_load_stream(warehouse, arrivals, run_with_restarts, expected):
    run_with_restarts(
        ingest.run_load_stream, arrivals("egm_load_rows", lambda row: (row[0] + 1) // 4)
    )
    assert to_multiset(DAILY_SUMMARY.read(warehouse)) == expected(
        builds_sql.LAST_PUBLISHED_DAILY_MART
    )
    assert (
        warehouse.raw.current().number,
        warehouse.table(RUN_LOG).current().number,
    ) == (8, 10)


def test_staging_stream(warehouse, arrivals, run_with_restarts, expected):
    run_with_restarts(stage_stream, arrivals("egm_raw"))
    assert to_multiset(warehouse.staging.read()) == expected(
        streams_sql.LATEST_STAGED_ROWS
    )
    cast_failures_df = warehouse.table(CAST_FAILURES).read()
    assert to_multiset(cast_failures_df) == expected(
        f"SELECT {', '.join(cast_failures_df.columns)} FROM {validated_rows_sql('egm_raw')} WHERE untypable"
    )


def test_live_marts_recover_from_crash_between_staging_and_mart_writes(
    warehouse, arrivals, awkward_dir, expected
):
    warehouse.staging.adopt(dataset_path(awkward_dir, "egm_staged"))
    for batch_id, stream in enumerate(arrivals("egm_raw")):
        if batch_id == 1:
            with crash_before_publishing(
                warehouse.table(DAILY_SUMMARY.spec)
            ), pytest.raises(StreamingQueryException):
                stage_stream(warehouse, stream, MARTS).awaitTermination()
        stage_stream(warehouse, stream, MARTS).awaitTermination()

    assert to_multiset(DAILY_SUMMARY.read(warehouse)) == expected(
        streams_sql.LIVE_DAILY_MART
    )
    for mart in MARTS:
        assert mart.read_with_flags(warehouse).filter("refreshed").count()
        assert to_multiset(mart.read(warehouse)) == to_multiset(mart.publish(warehouse))


def test_weekly_totals(warehouse, arrivals, run_with_restarts, expected):
    run_with_restarts(monitors.total_venue_weeks, arrivals("egm_staged"))
    assert to_multiset(warehouse.table(monitors.VENUE_WEEKLY).read()) == expected(
        streams_sql.VENUE_WEEKS
    )


def test_quality_monitor(warehouse, arrivals, run_with_restarts, expected):
    run_with_restarts(monitors.monitor_load_quality, arrivals("egm_load_rows"))
    assert to_multiset(warehouse.table(monitors.LOAD_QUALITY).read()) == expected(
        streams_sql.LOAD_ERROR_COUNTS
    )


def test_large_backlog_is_processed_in_multiple_batches(
    spark, arrivals, expected, tmp_path, monkeypatch
):
    list(arrivals("egm_raw"))
    monkeypatch.setattr(ready_made, "MAX_BATCH_BYTES", 1)
    with patch.object(batches, "Batch", wraps=batches.Batch) as batch_spy:
        assert to_multiset(ready_made.stream_staging(spark, str(tmp_path))) == expected(
            streams_sql.LATEST_STAGED_ROWS
        )
    assert batch_spy.call_count == 3


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    warehouse, arrivals, tmp_path, monkeypatch
):
    streams = arrivals("egm_staged")
    monitors.total_venue_weeks(warehouse, next(streams)).awaitTermination()
    monkeypatch.setattr(
        warehouse, "checkpoint_path", lambda stream: str(tmp_path / "no progress here")
    )
    with pytest.raises(StreamingQueryException, match="saved progress"):
        monitors.total_venue_weeks(warehouse, next(streams)).awaitTermination()


def test_daily_runs_resume_mid_batch_and_report_each_outcome(
    spark, warehouse, awkward_dir, expected
):
    file_stream = stream_dataset(spark, awkward_dir, "egm_csv_files")
    reported_runs = []
    with crash_before_publishing(warehouse.table(WATCH_LOG), after=1), pytest.raises(
        StreamingQueryException
    ):
        ingest.run_file_stream(
            warehouse, file_stream, on_run=reported_runs.append
        ).awaitTermination()
    ingest.run_file_stream(
        Warehouse(spark, warehouse.root), file_stream, on_run=reported_runs.append
    ).awaitTermination()

    history = read_run_history(warehouse).orderBy("run_date").collect()
    assert to_multiset(history) == expected(files_sql.RUNS_PER_ARRIVAL_DATE)
    assert [run.ok for run in reported_runs] == [not row.failed for row in history]
    assert to_multiset(warehouse.table(FILE_LOG).read().select("file_id")) == expected(
        "SELECT file_id FROM egm_csv_files"
    )
