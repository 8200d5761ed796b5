"""Define data-quality checks, list their violations and count their failures.

A :class:`RowCheck` is a row-level predicate, and all row checks on a table are evaluated in one scan.
All :class:`Unique` checks share a second scan. A :class:`TableCheck` wraps any function that takes a table
and columns and returns the violating rows. Custom checks can be combined with the built-in ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import DATE_FORMATS, date_sql
from floorledger.functions.expressions import sql_string

PASS = "pass"
WARN = "warn"
ERROR = "error"

# The columns that identify a check in the results.
LABEL_COLUMNS = ("check_name", "column_name", "severity")


@dataclass(frozen=True)
class RowCheck:
    """A check that fails for each row where the SQL predicate ``fails`` is true. A null result passes."""

    name: str
    column: str
    fails: str
    severity: str = ERROR

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the failing rows unchanged."""
        return df.filter(self.fails)

    def within(self, scope: str) -> "RowCheck":
        """Return a copy of this check restricted to rows matching the SQL predicate ``scope``."""
        return replace(self, fails=f"({scope}) AND ({self.fails})")


@dataclass(frozen=True)
class Unique:
    """A check that fails for each duplicated combination of ``columns`` among the rows matching ``scope``."""

    name: str
    columns: tuple[str, ...]
    scope: str
    severity: str = ERROR

    @property
    def column(self) -> str:
        """The comma-separated column names shown in reports."""
        return ",".join(self.columns)

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the duplicated values with their ``row_count``."""
        counts = (
            df.filter(self.scope)
            .groupBy(*self.columns)
            .agg(F.expr("count(*) AS row_count"))
        )
        return counts.filter("row_count > 1")

    def within(self, scope: str) -> "Unique":
        """Return a copy of this check restricted to rows matching the SQL predicate ``scope``."""
        return replace(self, scope=f"({scope}) AND ({self.scope})")


@dataclass(frozen=True)
class TableCheck:
    """A check that fails for each row returned by ``find(df, column)``."""

    name: str
    column: str
    find: Callable[[DataFrame, str], DataFrame]
    severity: str = ERROR

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the violations reported by ``find``."""
        return self.find(df, self.column)


Check = RowCheck | Unique | TableCheck
Bound = int | Decimal | None


def not_null(column: str, severity: str = ERROR) -> RowCheck:
    """Require the column to be non-null. Empty strings pass."""
    return RowCheck("not_null", column, f"`{column}` IS NULL", severity)


def valid_date(
    column: str, severity: str = ERROR, formats: Sequence[str] = DATE_FORMATS
) -> RowCheck:
    """Require the column to parse as a calendar date. Nulls fail."""
    return RowCheck(
        "valid_date", column, f"{date_sql(f'`{column}`', formats)} IS NULL", severity
    )


def accepted_range(
    column: str, minimum: Bound = None, maximum: Bound = None, severity: str = ERROR
) -> RowCheck:
    """Require the column to be within the given inclusive bounds. Nulls pass."""
    failure_conditions = {
        name: f"`{column}` {operator} {Decimal(bound):f}"
        for name, operator, bound in (
            ("range_min", "<", minimum),
            ("range_max", ">", maximum),
        )
        if bound is not None
    }
    name = (
        next(iter(failure_conditions))
        if len(failure_conditions) == 1
        else "accepted_range"
    )
    return RowCheck(
        name, column, " OR ".join(failure_conditions.values()) or "false", severity
    )


def unique(*columns: str, severity: str = ERROR) -> Unique:
    """Require each combination of ``columns`` to be unique. Each duplicated value counts as one failure; nulls pass."""
    return Unique(
        "unique",
        columns,
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns),
        severity,
    )


def offending_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per violation: ``check_name``, ``column_name``, ``severity``, then the violating row's columns."""
    row_checks, table_checks = split_checks_by_type(checks)
    violations = [
        check.offenders(df).selectExpr(*_build_label_exprs(check), "*")
        for check in table_checks
    ]
    if row_checks:
        labels_sql = ", ".join(
            f"IF({check.fails}, struct({', '.join(_build_label_exprs(check))}), NULL)"
            for check in row_checks
        )
        failing_rows = df.filter(
            " OR ".join(f"({check.fails})" for check in row_checks)
        )
        violations.insert(
            0,
            failing_rows.selectExpr(f"inline(array_compact(array({labels_sql})))", "*"),
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violations,
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``column_name``, ``severity``, ``failures`` and ``status``."""
    row_checks, table_checks = split_checks_by_type(checks)
    custom_checks = [check for check in table_checks if not isinstance(check, Unique)]
    counts = [
        check.offenders(df).selectExpr(
            *_build_label_exprs(check), "count(*) AS failures"
        )
        for check in custom_checks
    ]
    if unique_checks := [check for check in table_checks if isinstance(check, Unique)]:
        counts.append(_count_duplicates(df, unique_checks))
    if row_checks:
        counts.append(_count_matches(df, {check: check.fails for check in row_checks}))
    return reduce(DataFrame.union, counts).selectExpr(
        "*", f"IF(failures = 0, '{PASS}', severity) AS status"
    )


def _count_matches(df: DataFrame, conditions: dict[Check, str]) -> DataFrame:
    result_exprs = [
        f"struct({', '.join(_build_label_exprs(check))}, count_if({sql}) AS failures)"
        for check, sql in conditions.items()
    ]
    return df.selectExpr(f"array({', '.join(result_exprs)}) AS results").selectExpr(
        "inline(results)"
    )


def _count_duplicates(df: DataFrame, checks: Sequence[Unique]) -> DataFrame:
    """Count the duplicated values for all checks in a single aggregation.

    Each row is expanded once per distinct (columns, scope) constraint, with unrelated columns set to null.
    """
    constraints = list(dict.fromkeys((check.columns, check.scope) for check in checks))
    checked_columns = list(
        dict.fromkeys(name for check in checks for name in check.columns)
    )

    def build_key_struct(index: int, columns: tuple[str, ...], scope: str) -> str:
        values = ", ".join(
            f"IF({name in columns}, `{name}`, NULL) AS value_{i}"
            for i, name in enumerate(checked_columns)
        )
        return f"struct(IF({scope}, {index}, NULL) AS test, {values})"

    keys = df.selectExpr(
        f"inline(array({', '.join(build_key_struct(index, *constraint) for index, constraint in enumerate(constraints))}))"
    )
    duplicates = (
        keys.filter("test IS NOT NULL")
        .groupBy(*keys.columns)
        .count()
        .filter("count > 1")
    )
    return _count_matches(
        duplicates,
        {
            check: f"test = {constraints.index((check.columns, check.scope))}"
            for check in checks
        },
    )


def split_checks_by_type(
    checks: Sequence[Check],
) -> tuple[list[RowCheck], list[TableCheck]]:
    """Split a suite into row-level and table-level checks."""
    if not checks or len(
        {(check.name, check.column, check.severity) for check in checks}
    ) < len(checks):
        raise ValueError(
            "A suite needs at least one check, and no two with the same name, column and severity."
        )
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    return row_checks, [check for check in checks if not isinstance(check, RowCheck)]


def _build_label_exprs(check: Check) -> list[str]:
    return [
        f"{sql_string(value)} AS {name}"
        for name, value in zip(
            LABEL_COLUMNS, (check.name, check.column, check.severity)
        )
    ]
