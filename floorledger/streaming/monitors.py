"""Running aggregates over append-only streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorledger.functions.expressions import sum_measures, aliased_exprs, sum_subtotals
from floorledger.functions.faults import with_violation_flags
from floorledger.operators.checks import ERROR, PASS, WARN
from floorledger.schema import DATE, MONEY_TOTAL, STRING, BIGINT, build_schema
from floorledger.sources.scratch import materialize
from floorledger.sources.table import collect_partition_values
from floorledger.sources.warehouse import TableSpec, Warehouse, month_start_sql
from floorledger.streaming.batches import Batch, start_stream

_ERROR_COUNTS = {
    "null_rows": "count_if(null_value)",
    "invalid_dates": "count_if(invalid_date)",
    "unreadable_rows": "count_if(unreadable_measure)",
    "negative_rows": "count_if(negative_measure)",
}
_COUNTS = {
    "row_count": "count(*)",
    **_ERROR_COUNTS,
    "outlier_rows": "count_if(outlier)",
}

LOAD_QUALITY = TableSpec(
    "audit",
    "load_quality",
    build_schema(load_id=BIGINT, **dict.fromkeys(_COUNTS, BIGINT), status=STRING),
)

VENUE_WEEKLY = TableSpec(
    "marts",
    "venue_weekly",
    build_schema(
        venue_code=STRING,
        week_start=DATE,
        row_count=BIGINT,
        turnover=MONEY_TOTAL,
        revenue=MONEY_TOTAL,
        games=BIGINT,
        days_active=BIGINT,
        _weekdays=BIGINT,
    ),
    month_start_sql("week_start"),
)


def monitor_load_quality(
    warehouse: Warehouse, load_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each load's data quality violations as its rows arrive, and report whether they will warn or block.

    The counts are kept in Spark's streaming state, one row per load, and each batch rewrites the full table.
    """
    status_sql = (
        f"CASE WHEN {' + '.join(_ERROR_COUNTS)} > 0 THEN '{ERROR}' "
        f"WHEN outlier_rows > 0 THEN '{WARN}' ELSE '{PASS}' END AS status"
    )
    counts_df = (
        with_violation_flags(load_rows)
        .groupBy("load_id")
        .agg(*aliased_exprs(**_COUNTS))
        .selectExpr("*", status_sql)
    )
    table = warehouse.table(LOAD_QUALITY)
    return start_stream(
        warehouse,
        "load_quality",
        counts_df,
        lambda batch: table.replace(batch.rows),
        every,
        "complete",
    )


def total_venue_weeks(
    warehouse: Warehouse, staged_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate incoming rows by venue and week. Weeks start on Monday.

    Weeks are never finalized, so streaming state would grow without bound. Instead, each batch is merged into
    the affected month partitions of the stored table. A weekday bitmask keeps the distinct day count exact.
    """
    table = warehouse.table(VENUE_WEEKLY)
    group_keys = ("venue_code", "week_start")

    def merge_batch(batch: Batch) -> None:
        if batch.is_in(table):
            return
        batch_totals_df = materialize(
            batch.rows.selectExpr(
                "*", "date_sub(bus_date, weekday(bus_date)) AS week_start"
            )
            .groupBy(*group_keys)
            .agg(
                *sum_measures(),
                *aliased_exprs(
                    row_count="count(*)",
                    _weekdays="bit_or(shiftleft(1L, weekday(bus_date)))",
                ),
            )
        )
        snapshot = table.current()
        affected_months = collect_partition_values(
            batch_totals_df, VENUE_WEEKLY.part_sql
        )
        totals_df = (
            snapshot.rows(affected_months)
            .drop("days_active")
            .unionByName(batch_totals_df)
            .groupBy(*group_keys)
            .agg(
                *sum_subtotals(),
                *aliased_exprs(
                    row_count="sum(row_count)", _weekdays="bit_or(_weekdays)"
                ),
            )
        )
        table.rewrite(
            snapshot,
            affected_months,
            totals_df.selectExpr("*", "bigint(bit_count(_weekdays)) AS days_active"),
            **batch.note,
        )

    return start_stream(warehouse, "venue_weekly", staged_rows, merge_batch, every)
