"""Orchestrate recurring pipeline runs: ingest a delivery, then build."""

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from floorledger.jobs.build import MEASURED_STEP_TYPES, Builder, BuildReport, build
from floorledger.jobs.file_ingest import Ingest, ingest_csv, ingest_files
from floorledger.jobs.raw_table import Upsert
from floorledger.operators.deliveries import LOADED, validate_delivery_keys
from floorledger.operators.paging import iter_pages
from floorledger.schema import (
    DELIVERY_ID_COLUMN,
    STRING,
    STRING_COLUMN_TYPES,
    BIGINT,
    build_schema,
)
from floorledger.session import create_local_dataframe, run_concurrently
from floorledger.sources.scratch import materialize
from floorledger.sources.table import Table
from floorledger.sources.warehouse import RAW, TableSpec, Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
BLOCKED = "blocked"
LATE = "late"

# Maximum number of load validation results collected to the driver at once. Longer queues are paginated.
LOADS_PER_PAGE = 10_000

# One row per completed load and build step. A load that triggered no build has a single row with a null step.
RUN_LOG = TableSpec(
    "audit",
    "run_log",
    build_schema(
        load_id=BIGINT,
        outcome=STRING,
        csv_rows=BIGINT,
        **MEASURED_STEP_TYPES,
        _digest=BIGINT,
    ),
)
# Late-arriving rows, stored unchanged. Resubmit them as a new load to apply them.
LATE_ROWS = TableSpec(
    "audit", "late_rows", build_schema(load_id=BIGINT, **STRING_COLUMN_TYPES)
)

_LAST_LOAD_KEY = "last_load_id"
_LAST_UPSERT_KEY = "last_load_upserted"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of a load: ``published``, ``blocked`` by its build, ``late``, or a rejection reason."""

    load_id: int
    outcome: str
    csv_rows: int
    report: BuildReport | None

    @property
    def ok(self) -> bool:
        """Whether the load was published to the marts."""
        return self.outcome == PUBLISHED


def run_files(
    warehouse: Warehouse, files: DataFrame | str, builder: Builder = build
) -> tuple[Ingest, BuildReport]:
    """Run the pipeline end to end: ingest a CSV path or a DataFrame of files, then build once."""
    ingest = (
        ingest_files(warehouse, files)
        if isinstance(files, DataFrame)
        else ingest_csv(warehouse, files)
    )
    return ingest, builder(warehouse)


def run_loads(
    warehouse: Warehouse,
    records_df: DataFrame,
    loads_df: DataFrame | None = None,
    builder: Builder = build,
    stop_before_build: Callable[[int], bool] = lambda load_id: False,
) -> list[LoadOutcome]:
    """Run :func:`iter_load_outcomes` to completion and return the outcomes."""
    return list(
        iter_load_outcomes(warehouse, records_df, loads_df, builder, stop_before_build)
    )


def iter_load_outcomes(
    warehouse: Warehouse,
    records_df: DataFrame,
    loads_df: DataFrame | None = None,
    builder: Builder = build,
    stop_before_build: Callable[[int], bool] = lambda load_id: False,
) -> Iterator[LoadOutcome]:
    """Process loads in ``load_id`` order: validate, upsert into raw, build, then log and yield the outcome.

    ``loads_df`` lists the loads and their ``loaded_at``, including empty loads. It defaults to the loads in
    ``records_df``. A rejected load changes no data and triggers no build. Neither a rejected load nor a
    blocked build stops later loads. ``stop_before_build`` is called after each upsert and ends the run if true.

    Checkpoints are committed with the data. Rerunning after a stop or a crash therefore skips completed
    loads, builds a load that was only upserted into raw, and gives the same result as an uninterrupted run.

    Rows for a load at or before the checkpoint are skipped only if they exactly match a run log entry. Otherwise
    they could overwrite later corrections, so they are written to ``LATE_ROWS`` with the outcome ``late``.
    """
    warehouse.register(RAW)
    # Materialize by load_id so that each upsert reads only its own rows.
    by_load, pending_loads_df = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(warehouse.raw.with_part(records_df), "load_id"),
            lambda: materialize(
                _validate_pending_loads(warehouse, records_df, loads_df)
            ),
        ],
    )
    for page in iter_pages(pending_loads_df, "load_id", LOADS_PER_PAGE):
        upserts = _UpsertQueue(warehouse.raw, by_load, page)
        for load in page:
            if upserts.publish(load.load_id) and stop_before_build(load.load_id):
                return
            finalize = partial(_finalize_load, warehouse, load, by_load, builder)
            yield run_concurrently(warehouse.spark, [finalize, upserts.write_ahead])[0]


def read_build_history(warehouse: Warehouse) -> DataFrame:
    """Return the step results of every load-triggered build, with metrics where they were collected."""
    return (
        warehouse.table(RUN_LOG)
        .read()
        .filter("step IS NOT NULL")
        .select("load_id", *MEASURED_STEP_TYPES)
    )


def _validate_pending_loads(
    warehouse: Warehouse, records_df: DataFrame, loads_df: DataFrame | None
) -> DataFrame:
    """Validate all loads that have no matching run log entry, in a single pass over the records."""
    validation_df = validate_delivery_keys(records_df, "load_id", with_digest=True)
    if loads_df is None:
        validation_df = validation_df.withColumn(
            "loaded_at", F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
        )
    else:
        validation_df = loads_df.join(validation_df, "load_id", "left").fillna(
            {"status": LOADED, "csv_rows": 0, "digest": 0}
        )
    run_log = warehouse.table(RUN_LOG).current()
    if (last_load_id := run_log.notes.get(_LAST_LOAD_KEY)) is None:
        return validation_df
    logged_df = run_log.rows().selectExpr("load_id", "csv_rows", "_digest AS digest")
    pending_df = validation_df.join(logged_df, logged_df.columns, "left_anti").filter(
        f"load_id > {last_load_id} OR csv_rows > 0"
    )
    return pending_df.withColumn(
        "status", F.expr(f"IF(load_id > {last_load_id}, status, '{LATE}')")
    )


class _UpsertQueue:
    """An ordered queue of accepted loads not yet committed to raw.

    The next load is written while the current one builds, but committed only after that one completes. Raw is
    therefore at most one load ahead of the run log, so a restart can resume from the exact position.
    """

    def __init__(self, raw: Table, by_load: DataFrame, loads: list[Row]):
        self._raw = raw
        self._by_load = by_load
        self._waiting = deque(load for load in loads if load.status == LOADED)
        if self._waiting and raw.current().notes.get(
            _LAST_UPSERT_KEY
        ) == _log_entry_name(self._waiting[0]):
            self._waiting.popleft()
        self._next: Upsert | None = None

    def write_ahead(self) -> None:
        if self._waiting and not self._next:
            load = self._waiting[0]
            records_df = self._by_load.filter(
                f"load_id = {load.load_id}"
            ).withColumnRenamed("load_id", DELIVERY_ID_COLUMN)
            self._next = Upsert.stamped_now(
                self._raw,
                records_df,
                load.loaded_at,
                **{_LAST_UPSERT_KEY: _log_entry_name(load)},
            )
            self._next.draft(self._raw.current())

    def publish(self, load_id: int) -> bool:
        """Commit the load to raw if it is next in the queue. Return whether it was committed."""
        if not self._waiting or self._waiting[0].load_id != load_id:
            return False
        self.write_ahead()
        self._next.publish()
        self._waiting.popleft()
        self._next = None
        return True


def _log_entry_name(load: Row) -> str:
    return f"load-{load.load_id}-{load.csv_rows}-{load.digest}"


def _finalize_load(
    warehouse: Warehouse, load: Row, by_load: DataFrame, builder: Builder
) -> LoadOutcome:
    """Build an accepted load or store a late load's rows, then record the outcome in the run log."""
    outcome, report, steps = load.status, None, [(None,) * len(MEASURED_STEP_TYPES)]
    checkpoint = {_LAST_LOAD_KEY: load.load_id}
    if load.status == LOADED:
        report = builder(warehouse)
        outcome, steps = PUBLISHED if report.ok else BLOCKED, report.measured_steps
    elif load.status == LATE:
        warehouse.table(LATE_ROWS).put(
            _log_entry_name(load), by_load.filter(f"load_id = {load.load_id}")
        )
        checkpoint = {}
    log_rows = [
        (load.load_id, outcome, load.csv_rows, *step, load.digest) for step in steps
    ]
    log_df = create_local_dataframe(warehouse.spark, log_rows, RUN_LOG.schema).coalesce(
        1
    )
    warehouse.table(RUN_LOG).put(_log_entry_name(load), log_df, **checkpoint)
    log.log(
        logging.INFO if outcome == PUBLISHED else logging.ERROR,
        "Load %s: %s",
        load.load_id,
        outcome,
    )
    return LoadOutcome(load.load_id, outcome, load.csv_rows, report)
