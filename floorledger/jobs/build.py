"""The quality-gated build from raw through staging to the marts.

It has five stages: raw checks, the staging model, staging checks, the mart models and mart checks. Each
layer is validated in full after it is written and before it is used. An error skips all downstream steps and
leaves their tables unchanged; warnings do not block. The marts are independent of each other.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorledger.functions.casts import Typing
from floorledger.jobs import staging
from floorledger.jobs.figures import METRIC_TYPES, TableMetrics, compute_table_metrics
from floorledger.jobs.marts import MARTS, ChecksFailedError, Mart, SharedSubtotals
from floorledger.jobs.quality import CheckFailures, Gates, count_check_failures
from floorledger.operators.checks import (
    ERROR,
    LABEL_COLUMNS,
    PASS,
    WARN,
    Check,
    offending_rows,
)
from floorledger.schema import STRING, BIGINT, build_schema
from floorledger.session import create_local_dataframe, run_concurrently
from floorledger.sources.table import Version
from floorledger.sources.warehouse import RAW, STAGING, TableSpec, Warehouse

log = logging.getLogger(__name__)

SKIP = "skip"
MODEL = "model"

STEP_WITH_METRICS_TYPES = {
    "table_name": STRING,
    "step": STRING,
    "column_name": STRING,
    "failures": BIGINT,
    "status": STRING,
}
MEASURED_STEP_TYPES = STEP_WITH_METRICS_TYPES | METRIC_TYPES

# Rows that failed a check in the most recently saved build, stored as JSON because table schemas differ.
OFFENDING_ROWS = TableSpec(
    "audit",
    "offending_rows",
    build_schema(
        table_name=STRING,
        check_name=STRING,
        column_name=STRING,
        severity=STRING,
        offending_row=STRING,
    ),
)

# Exceptions a model can raise on bad data. Others, such as a cluster failure, propagate instead of being reported.
_DATA_ERRORS = (staging.RowCastError, ArithmeticException, SparkRuntimeException)


class StepResult(NamedTuple):
    """The outcome of one check or model. ``failures`` is ``None`` for models and skipped checks."""

    table_name: str
    step: str
    column_name: str | None = None
    failures: int | None = None
    status: str = SKIP


def tally(statuses: Iterable[str]) -> dict[str, int]:
    """Count the steps that passed, warned, failed and were skipped."""
    counts = Counter(statuses)
    return {status: counts[status] for status in (PASS, WARN, ERROR, SKIP)}


@dataclass
class BuildReport:
    """A build's step results, plus the checked version and failures for each table with failed checks."""

    steps: list[StepResult] = field(default_factory=list)
    failed_checks: dict[str, tuple[Version, list[CheckFailures]]] = field(
        default_factory=dict
    )
    figures: dict[str, TableMetrics] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        """True if no step has an error. Warnings are allowed."""
        return all(step.status != ERROR for step in self.steps)

    @property
    def tally(self) -> dict[str, int]:
        """The number of steps by status."""
        return tally(step.status for step in self.steps)

    @property
    def measured_steps(self) -> list[tuple]:
        """Step results with table metrics appended. Metrics are ``None`` except for models that have them."""
        metrics_by_step = {
            (name, MODEL): metrics for name, metrics in self.figures.items()
        }
        return [
            (*step, *metrics_by_step.get((step.table_name, step.step), TableMetrics()))
            for step in self.steps
        ]

    def raise_on_error(self) -> None:
        """Raise :class:`ChecksFailedError` unless the build is :attr:`ok`."""
        if not self.ok:
            raise ChecksFailedError(
                [step for step in self.steps if step.status == ERROR]
            )

    def offending_rows(self, table_name: str) -> DataFrame:
        """Return the rows that caused a table's warnings and errors, from the version that was checked."""
        return _get_offending_rows(*self.failed_checks[table_name])

    def save_offending_rows(
        self, warehouse: Warehouse, severities: Collection[str] = (ERROR,)
    ) -> None:
        """Overwrite the audit table with this build's offending rows so they can be reviewed and fixed.

        Warnings are excluded by default: they persist, so every build would scan the full history for them.
        """
        audit_df = create_local_dataframe(warehouse.spark, [], OFFENDING_ROWS.schema)
        for name, (version, check_failures) in self.failed_checks.items():
            if selected_failures := [
                failures
                for failures in check_failures
                if failures.check.severity in severities
            ]:
                offending_df = _get_offending_rows(version, selected_failures)
                row_json = F.to_json(
                    F.struct(*offending_df.drop(*LABEL_COLUMNS).columns)
                )
                audit_df = audit_df.union(
                    offending_df.select(F.lit(name), *LABEL_COLUMNS, row_json)
                )
        warehouse.table(OFFENDING_ROWS).replace(audit_df)

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per step."""
        return create_local_dataframe(
            spark, self.steps, build_schema(**STEP_WITH_METRICS_TYPES)
        )


Builder = Callable[[Warehouse], BuildReport]


def register_tables(warehouse: Warehouse) -> dict[str, str]:
    """Register raw, staging and the marts in the catalog. Tables that were never written are registered as empty.

    Later writes keep the catalog entries up to date. Return a mapping from build report table name to catalog name.
    """
    specs = {"raw": RAW, "staging": STAGING, **{mart.name: mart.spec for mart in MARTS}}
    return {name: warehouse.register(spec) for name, spec in specs.items()}


def build(
    warehouse: Warehouse,
    gates: Gates = Gates(),
    full_refresh: bool = False,
    incremental: bool = True,
    typing: Typing | None = None,
) -> BuildReport:
    """Run one build from the current raw table version. Check ``ok`` on the result, or call ``raise_on_error``.

    Staging loads only raw rows written since its last update, unless ``full_refresh`` is set. Checks and mart
    updates process only the months that changed, so the cost does not grow with the history.
    With ``incremental=False`` both do a full scan and produce the same result.

    ``typing`` sets the date formats and money precision for checks, staging and marts. The warehouse
    persists it for later builds, and changing it triggers a full refresh of staging.
    A build interrupted at any point is safe to rerun.
    """
    runner = _BuildRunner(warehouse, incremental)
    # Pin the raw version so that a concurrently committed load is not staged without being checked.
    raw_version = warehouse.raw.current()
    previous_typing = staging.get_type_config(warehouse)
    typing = typing or previous_typing

    runner.check("raw", raw_version, gates.following(typing).raw)
    if full_refresh or typing != previous_typing:
        runner.write(
            "staging",
            partial(staging.full_refresh, warehouse, raw=raw_version, typing=typing),
        )
    else:
        runner.write(
            "staging", partial(staging.merge_pending, warehouse, raw=raw_version)
        )
    runner.check("staging", warehouse.staging.current(), gates.staging)
    runner.publish(MARTS)

    log.log(
        logging.INFO if runner.report.ok else logging.ERROR,
        "Build finished: %s",
        runner.report.tally,
    )
    return runner.report


def build_with_metrics(warehouse: Warehouse, builder: Builder = build) -> BuildReport:
    """Run a build and add row count and turnover metrics to the report for every table whose model passed."""
    report = builder(warehouse)
    table_names = [
        step.table_name
        for step in report.steps
        if (step.step, step.status) == (MODEL, PASS)
    ]
    report.figures = compute_table_metrics(warehouse, table_names)
    return report


def _get_offending_rows(
    version: Version, check_failures: Sequence[CheckFailures]
) -> DataFrame:
    partitions = {
        partition for failures in check_failures for partition in failures.parts
    }
    return offending_rows(
        version.rows(partitions), [failures.check for failures in check_failures]
    )


class _BuildRunner:
    """Runs build steps in sequence and records all steps after a failure as skipped."""

    def __init__(self, warehouse: Warehouse, incremental: bool, blocked: bool = False):
        self.warehouse = warehouse
        self.incremental = incremental
        self.report = BuildReport()
        self._blocked_upstream = blocked

    @property
    def blocked(self) -> bool:
        return self._blocked_upstream or not self.report.ok

    def check(self, name: str, version: Version, checks: Sequence[Check]) -> None:
        if self.blocked:
            self.report.steps += [
                StepResult(name, check.name, check.column) for check in checks
            ]
            return
        check_results = count_check_failures(
            self.warehouse, name, version, checks, self.incremental
        )
        for check, count, _ in check_results:
            self.report.steps.append(
                StepResult(
                    name,
                    check.name,
                    check.column,
                    count,
                    check.severity if count else PASS,
                )
            )
        if check_failures := [result for result in check_results if result.total]:
            self.report.failed_checks[name] = (version, check_failures)

    def write(self, name: str, model: Callable[[], object]) -> None:
        status = SKIP
        if not self.blocked:
            try:
                model()
                status = PASS
            except _DATA_ERRORS as error:
                log.error("Model %s failed: %s", name, error)
                status = ERROR
        self.report.steps.append(StepResult(name, MODEL, status=status))

    def publish(self, marts: Sequence[Mart]) -> None:
        """Write and check the marts concurrently, each with its own runner."""
        subtotals = SharedSubtotals()
        reports = run_concurrently(
            self.warehouse.spark,
            [partial(self._publish, mart, subtotals) for mart in marts],
        )
        self.report.steps += [report.steps[0] for report in reports]
        for report in reports:
            self.report.steps += report.steps[1:]
            self.report.failed_checks |= report.failed_checks

    def _publish(self, mart: Mart, subtotals: SharedSubtotals) -> BuildReport:
        runner = _BuildRunner(self.warehouse, incremental=False, blocked=self.blocked)
        runner.write(
            mart.name,
            partial(
                mart.refresh if self.incremental else mart.rebuild,
                self.warehouse,
                subtotals,
            ),
        )
        runner.check(mart.name, self.warehouse.table(mart.spec).current(), mart.checks)
        return runner.report
