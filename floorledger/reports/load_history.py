"""Per-key change history across loads, which the raw table does not retain.

All functions take the rows of accepted loads. A key appears at most once per load, so every
window partition in this module is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorledger.functions.casts import ISO_DATE, decimal_sql, safe_cast
from floorledger.functions.expressions import aliased_exprs
from floorledger.functions.faults import unreadable_sql
from floorledger.schema import (
    BUSINESS_COLUMNS,
    NON_KEY_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    STRING_COLUMN_TYPES,
    BIGINT,
    build_schema,
)
from floorledger.sources.scratch import materialize
from floorledger.sources.warehouse import TableSpec

VERSION_HISTORY = TableSpec(
    "audit",
    "version_history",
    build_schema(
        **STRING_COLUMN_TYPES, version_no=BIGINT, from_load_id=BIGINT, to_load_id=BIGINT
    ),
)

_CHANGE_COUNTS = dict(
    zip(
        ("maker_changes", "turnover_changes", "revenue_changes", "games_changes"),
        NON_KEY_COLUMNS,
    )
)
_IS_UNCHANGED = "previous IS NOT NULL AND " + " AND ".join(
    f"{name} <=> previous.{name}" for name in NON_KEY_COLUMNS
)


def build_version_history(accepted_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each version's start and end load IDs. Unchanged resends add no version."""
    return (
        _with_previous_values(accepted_rows)
        .filter(f"NOT ({_IS_UNCHANGED})")
        .select(
            *BUSINESS_COLUMNS,
            F.row_number().over(_key_history_window()).cast(BIGINT).alias("version_no"),
            F.col("load_id").alias("from_load_id"),
            F.lead("load_id").over(_key_history_window()).alias("to_load_id"),
        )
    )


def summarize_changes(accepted_rows: DataFrame) -> DataFrame:
    """Count each load's new, changed and unchanged rows and its changes per column, comparing values as strings."""
    change_exprs = {
        alias: f"count_if(previous IS NOT NULL AND NOT {name} <=> previous.{name})"
        for alias, name in _CHANGE_COUNTS.items()
    }
    count_exprs = aliased_exprs(
        new_rows="count_if(previous IS NULL)",
        changed_rows=f"count_if(previous IS NOT NULL AND NOT ({_IS_UNCHANGED}))",
        unchanged_rows=f"count_if({_IS_UNCHANGED})",
        **change_exprs,
    )
    return _with_previous_values(accepted_rows).groupBy("load_id").agg(*count_exprs)


def compute_restatements(accepted_rows: DataFrame) -> DataFrame:
    """Sum the turnover and revenue deltas of resent rows per load and business day. Unparseable amounts count as 0."""

    delta_exprs = {
        name: f"sum(coalesce({decimal_sql(measure)}, 0) - coalesce({decimal_sql(f'previous.{measure}')}, 0))"
        for name, measure in (
            ("turnover_change", "turnover_sum"),
            ("revenue_change", "gmp_sum"),
        )
    }
    return (
        _with_previous_values(accepted_rows, ("turnover_sum", "gmp_sum"))
        .filter("previous IS NOT NULL")
        .withColumn("bus_date", safe_cast("bus_date"))
        .groupBy("load_id", "bus_date")
        .agg(*aliased_exprs(rows_resent="count(bus_date)", **delta_exprs))
        .filter("rows_resent > 0")
    )


def find_full_refresh_drift(accepted_rows: DataFrame) -> DataFrame:
    """Find machine-days for which a full refresh of staging would produce more rows than incremental builds did.

    A row resent with a different date format replaces the staged row, but has a new key in the raw table.
    """
    parsed_rows = accepted_rows.withColumns(
        {"spelling": F.col("bus_date"), "bus_date": safe_cast("bus_date")}
    )
    # A key with multiple date formats must have a non-ISO row. Such keys are rare, so cast measures only for them.
    non_iso_keys = materialize(
        parsed_rows.filter(~F.col("spelling").rlike(ISO_DATE))
        .select(*KEY_COLUMNS)
        .distinct()
    )
    castable_rows = (
        materialize(parsed_rows.join(non_iso_keys, list(KEY_COLUMNS), "left_semi"))
        .filter(f"NOT ({' OR '.join(map(unreadable_sql, MEASURES))})")
        .withColumn("turnover", safe_cast("turnover_sum"))
    )
    latest_per_raw_key = castable_rows.groupBy(
        F.xxhash64(*KEY_COLUMNS), *KEY_COLUMNS, "spelling"
    ).agg(*aliased_exprs(load_id="max(load_id)", turnover="max_by(turnover, load_id)"))
    load_totals = latest_per_raw_key.groupBy(*KEY_COLUMNS, "load_id").agg(
        *aliased_exprs(
            incremental_rows="count(*)", incremental_turnover="sum(turnover)"
        )
    )
    key_window = Window.partitionBy(*KEY_COLUMNS)
    return (
        load_totals.withColumns(
            {
                "last_load_id": F.max("load_id").over(key_window),
                "full_rows": F.sum("incremental_rows").over(key_window),
                "full_turnover": F.sum("incremental_turnover").over(key_window),
            }
        )
        .filter("load_id = last_load_id AND full_rows != incremental_rows")
        .select(
            *KEY_COLUMNS,
            "incremental_rows",
            "full_rows",
            "incremental_turnover",
            "full_turnover",
        )
    )


def _key_history_window() -> WindowSpec:
    """Return a per-key window in load order. The hash comes first because keys with long common prefixes sort slowly."""
    return Window.partitionBy("_key_hash", *KEY_COLUMNS).orderBy("load_id")


def _with_previous_values(
    accepted_rows: DataFrame, columns: tuple[str, ...] = NON_KEY_COLUMNS
) -> DataFrame:
    hashed_rows = accepted_rows.withColumn("_key_hash", F.xxhash64(*KEY_COLUMNS))
    return hashed_rows.withColumn(
        "previous", F.lag(F.struct(*columns)).over(_key_history_window())
    )
