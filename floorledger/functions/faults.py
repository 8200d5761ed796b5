"""Row-level data quality violations, defined as predicates on the raw string columns.

Each value is validated independently, so a row can have several violations. No predicate evaluates to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import DEFAULT_TYPE_CONFIG, Typing
from floorledger.schema import MAX_PLAUSIBLE_GAMES, MEASURES, NOT_NULL_COLUMNS

_VIOLATION_CONDITIONS = {
    "null_value": " OR ".join(f"{name} IS NULL" for name in NOT_NULL_COLUMNS),
    "null_maker": "manufacturer IS NULL",
    "invalid_date": "_typed_bus_date IS NULL",
    "unreadable_measure": " OR ".join(
        f"{name} IS NOT NULL AND _typed_{name} IS NULL" for name in MEASURES
    ),
    "negative_measure": "(_typed_turnover_sum < 0 OR _typed_games_played_sum < 0) IS TRUE",
    "outlier": f"(_typed_games_played_sum > {MAX_PLAUSIBLE_GAMES}) IS TRUE",
}

# Raw row violations that fail a build. Outliers only warn, and the raw table never contains null keys.
BLOCKING_VIOLATIONS = (
    "null_maker",
    "invalid_date",
    "unreadable_measure",
    "negative_measure",
)


def with_violation_flags(
    df: DataFrame, typing: Typing = DEFAULT_TYPE_CONFIG
) -> DataFrame:
    """Add one boolean column per violation, casting each value only once."""
    typed_df = df.selectExpr(
        "*", *[f"{sql} AS _typed_{name}" for name, sql in typing.sql.items()]
    )
    flags = [
        F.expr(condition).alias(violation)
        for violation, condition in _VIOLATION_CONDITIONS.items()
    ]
    return typed_df.select(*df.columns, *flags)


def unreadable_sql(name: str, typing: Typing = DEFAULT_TYPE_CONFIG) -> str:
    """Return a SQL predicate that is true when the column is non-null and fails to cast."""
    return f"{name} IS NOT NULL AND {typing.sql[name]} IS NULL"


def has_cast_failure(typing: Typing = DEFAULT_TYPE_CONFIG) -> Column:
    """Return whether the row has an invalid date or an unparseable measure, and so cannot be staged."""
    measure_conditions = [unreadable_sql(name, typing) for name in MEASURES]
    return F.expr(
        " OR ".join([f"{typing.sql['bus_date']} IS NULL", *measure_conditions])
    )
