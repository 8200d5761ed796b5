"""Streaming ingestion of files and loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorledger.functions.expressions import aliased_exprs
from floorledger.jobs.build import Builder, build
from floorledger.jobs.file_ingest import ingest_files, load_validated, validate_files
from floorledger.jobs.runs import LoadOutcome, iter_load_outcomes
from floorledger.jobs.watch import WATCH_LOG, FileRunResult, log_run
from floorledger.operators.deliveries import LOADED
from floorledger.sources.warehouse import Warehouse
from floorledger.streaming.batches import Batch, start_stream

_ARRIVAL_DATE = "CAST(arrived_at AS DATE)"
_LAST_RUN_KEY = "last_streamed_run"


def ingest_file_stream(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into the raw table from a stream with one row per file. Rejected files go to the file log.

    The latest arrival is kept for each key, so out-of-order or replayed batches do not affect the result.
    """
    return start_stream(
        warehouse,
        "files",
        files,
        lambda batch: ingest_files(warehouse, batch.rows, batch.name),
        every,
    )


def run_file_stream(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    builder: Builder = build,
    on_run: Callable[[FileRunResult], object] = lambda result: None,
) -> StreamingQuery:
    """Ingest a stream of files and build the marts, with one run per arrival date in each batch.

    Each result is written to the watch log and then passed to ``on_run``, so a scheduler can detect failures.
    A failed run does not stop the stream, and a replayed batch skips its completed runs.
    """

    def process_batch(batch: Batch) -> None:
        last_batch_name, last_date = (
            warehouse.table(WATCH_LOG).current().notes.get(_LAST_RUN_KEY, (None, None))
        )
        validated = validate_files(warehouse, batch.rows)
        if last_batch_name == batch.name:
            validated = validated.only(f"{_ARRIVAL_DATE} > DATE '{last_date}'")
        count_exprs = aliased_exprs(
            loaded=f"count_if(status = '{LOADED}')",
            rejected=f"count_if(status != '{LOADED}')",
        )
        daily_counts = (
            validated.verdicts.groupBy(*aliased_exprs(day=_ARRIVAL_DATE))
            .agg(*count_exprs)
            .collect()
        )
        for arrival_date, loaded_count, rejected_count in sorted(daily_counts):
            run_name = f"{batch.name}-{arrival_date}"
            load_validated(
                warehouse,
                validated.only(f"{_ARRIVAL_DATE} = DATE '{arrival_date}'"),
                run_name=run_name,
            )
            result = FileRunResult(loaded_count, rejected_count, builder(warehouse))
            log_run(
                warehouse,
                result,
                run_name,
                arrival_date,
                **{_LAST_RUN_KEY: [batch.name, str(arrival_date)]},
            )
            on_run(result)

    return start_stream(warehouse, "file_runs", files, process_batch, every)


def run_load_stream(
    warehouse: Warehouse,
    load_rows: DataFrame,
    every: str | None = None,
    builder: Builder = build,
    on_load: Callable[[LoadOutcome], object] = lambda outcome: None,
) -> StreamingQuery:
    """Ingest and build each incoming load. Its outcome is written to the run log and then passed to ``on_load``.

    A batch may contain any number of loads. On replay, the run log identifies the completed ones. Loads should
    arrive complete and in ``load_id`` order; rows that do not are quarantined with the outcome ``late``.
    """

    def process_batch(batch: Batch) -> None:
        for outcome in iter_load_outcomes(warehouse, batch.rows, builder=builder):
            on_load(outcome)

    return start_stream(warehouse, "loads", load_rows, process_batch, every)
