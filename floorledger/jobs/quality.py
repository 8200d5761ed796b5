"""Standard data quality checks for each layer, plus user-defined declarative rules. All checks are read-only."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from floorledger.functions.casts import Typing
from floorledger.jobs.marts import MARTS
from floorledger.jobs.part_totals import aggregate_by_partition
from floorledger.operators.checks import (
    ERROR,
    WARN,
    Check,
    accepted_range,
    split_checks_by_type,
    not_null,
    run_checks,
    unique,
    valid_date,
)
from floorledger.operators.paging import iter_pages
from floorledger.schema import (
    MAX_PLAUSIBLE_GAMES,
    NOT_NULL_COLUMNS,
    STRING,
    BIGINT,
    build_schema,
)
from floorledger.session import create_local_dataframe
from floorledger.sources.table import Version
from floorledger.sources.warehouse import Warehouse

# Rules are evaluated in a single aggregation, which must stay small enough to compile. Larger sets take more passes.
RULES_PER_PASS = 500

INVALID = "invalid"

NOT_NULL_CHECKS = tuple(map(not_null, NOT_NULL_COLUMNS))
VALID_DATE_CHECK = valid_date("bus_date")
# Revenue has no lower bound: a machine can pay out more than it takes.
NON_NEGATIVE_CHECKS = (
    accepted_range("turnover_sum", minimum=0),
    accepted_range("games_played_sum", minimum=0),
)
PLAUSIBLE_GAMES_CHECK = accepted_range(
    "games_played_sum", maximum=MAX_PLAUSIBLE_GAMES, severity=WARN
)

RAW_CHECKS = (*NOT_NULL_CHECKS, VALID_DATE_CHECK)
STAGING_CHECKS = (*NOT_NULL_CHECKS, *NON_NEGATIVE_CHECKS, PLAUSIBLE_GAMES_CHECK)

_RULE_OUTCOMES = build_schema(rule_id=BIGINT, failures=BIGINT, status=STRING)


@dataclass(frozen=True)
class Gates:
    """Quality gates for a build. Extend either suite to add custom checks."""

    raw: Sequence[Check] = RAW_CHECKS
    staging: Sequence[Check] = STAGING_CHECKS

    def following(self, typing: Typing) -> "Gates":
        """Return a copy whose standard date check uses the date formats in ``typing``."""
        date_check = valid_date("bus_date", formats=typing.date_formats)
        return replace(
            self,
            raw=[
                date_check if check == VALID_DATE_CHECK else check for check in self.raw
            ],
        )


class CheckFailures(NamedTuple):
    """A check's failure count on a stored table, and the partitions to scan for failing rows."""

    check: Check
    total: int
    parts: Collection[str]


def check_layers(
    raw: DataFrame,
    staging_df: DataFrame,
    marts: dict[str, DataFrame] | None = None,
    gates: Gates = Gates(),
) -> DataFrame:
    """Run all checks on all layers, skipping none. If ``marts`` is omitted, derive their keys from ``staging_df``."""
    suites = [("raw", raw, gates.raw), ("staging", staging_df, gates.staging)]
    suites += [(mart.name, marts[mart.name], mart.checks) for mart in MARTS if marts]
    reports = [
        run_checks(df, checks).selectExpr(f"'{name}' AS table_name", "*")
        for name, df, checks in suites
    ]
    return reduce(
        DataFrame.union, reports if marts else [*reports, _check_mart_keys(staging_df)]
    )


def count_check_failures(
    warehouse: Warehouse,
    table_name: str,
    version: Version,
    checks: Sequence[Check],
    incremental: bool,
) -> list[CheckFailures]:
    """Count each check's failures across an entire stored table.

    With ``incremental``, row-level checks scan only partitions without cached counts. Other checks always
    scan the full table.
    """
    incremental_checks, full_scan_checks = (
        split_checks_by_type(checks) if incremental else ([], list(checks))
    )
    failures_by_check: dict[Check, CheckFailures] = {}
    if incremental_checks:
        counts = aggregate_by_partition(
            warehouse,
            table_name,
            version,
            [f"count_if({check.fails})" for check in incremental_checks],
        )
        for check, total in zip(incremental_checks, counts):
            failures_by_check[check] = CheckFailures(
                check, int(total.value or 0), total.parts
            )
    if full_scan_checks:
        totals = {
            row[:3]: row.failures
            for row in run_checks(version.rows(), full_scan_checks).collect()
        }
        for check in full_scan_checks:
            failures_by_check[check] = CheckFailures(
                check, totals[check.name, check.column, check.severity], version.folders
            )
    return [failures_by_check[check] for check in checks]


def run_declared_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate any number of rules against ``df``, returning ``failures`` and ``status`` per ``rule_id``.

    A rule has a ``column_name``, a ``check_name`` (``not_null``, ``unique`` or ``accepted_range``), bounds
    ``min_value`` and ``max_value``, and a ``severity``. A rule that cannot be applied is reported as ``invalid``
    and does not stop the others.
    """
    reports = [create_local_dataframe(df.sparkSession, [], _RULE_OUTCOMES)]
    for page in iter_pages(rules_df, "rule_id", RULES_PER_PASS):
        checks = {
            rule.rule_id: _build_check_from_rule(rule, df.schema) for rule in page
        }
        invalid_results = [
            (rule_id, None, INVALID)
            for rule_id, check in checks.items()
            if check is None
        ]
        reports.append(
            create_local_dataframe(df.sparkSession, invalid_results, _RULE_OUTCOMES)
        )
        if valid_checks := [
            replace(check, name=str(rule_id))
            for rule_id, check in checks.items()
            if check is not None
        ]:
            reports.append(
                run_checks(df, valid_checks).select(
                    F.col("check_name").cast(BIGINT), "failures", "status"
                )
            )
    return reduce(DataFrame.union, reports)


def _check_mart_keys(staging_df: DataFrame) -> DataFrame:
    """Run the mart checks from staging. They only involve keys, so one grouping sets query covers all three marts."""
    columns = list(dict.fromkeys(name for mart in MARTS for name in mart.totals.grain))
    grains = [mart.totals.grain for mart in MARTS]
    keys_df = staging_df.groupingSets(grains, *columns).agg(
        F.grouping_id().alias("left_out")
    )
    checks = []
    for mart in MARTS:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in mart.totals.grain
        )
        scoped_checks = [
            check.within(f"left_out = {grouping_id}") for check in mart.checks
        ]
        checks += [
            replace(check, name=f"{mart.name} {check.name}") for check in scoped_checks
        ]
    report_df = run_checks(keys_df, checks)
    label_exprs = [
        "split_part(check_name, ' ', 1) AS table_name",
        "split_part(check_name, ' ', 2) AS check_name",
    ]
    return report_df.selectExpr(*label_exprs, *report_df.columns[1:])


def _build_check_from_rule(rule: Row, schema: StructType) -> Check | None:
    column = rule.column_name
    severity = WARN if rule.severity == WARN else ERROR
    if column not in schema.names:
        return None
    match rule.check_name:
        case "not_null":
            return not_null(column, severity)
        case "unique":
            return unique(column, severity=severity)
        case "accepted_range" if isinstance(schema[column].dataType, NumericType):
            return accepted_range(column, rule.min_value, rule.max_value, severity)
    return None
