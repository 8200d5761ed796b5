"""Reconciliation reports across the raw, staging and mart layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.casts import TYPED_SQL, timestamp_ntz_lit
from floorledger.functions.expressions import aliased_exprs
from floorledger.functions.faults import has_cast_failure
from floorledger.jobs.marts import MARTS
from floorledger.jobs.staging import StagingChange
from floorledger.jobs.stamps import (
    MIN_WATERMARK,
    get_max_timestamp,
    filter_after_watermark,
)
from floorledger.operators.bloom import split_by_bloom_filter
from floorledger.schema import (
    BUSINESS_COLUMNS,
    NON_KEY_COLUMNS,
    BOOLEAN,
    KEY_COLUMNS,
    MEASURES,
    TIMESTAMP_NTZ,
    MONEY_TOTAL,
    INGESTED_AT_COLUMN,
    STRING,
    BIGINT,
    build_schema,
)
from floorledger.session import create_local_dataframe, run_concurrently
from floorledger.sources.scratch import materialize
from floorledger.sources.warehouse import STAGED_PARTITION_SQL, Warehouse


def get_pending_rows(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the raw rows that the next build must stage, regardless of business date."""
    return filter_after_watermark(raw, get_max_timestamp(staged) or MIN_WATERMARK)


def get_high_water_marks(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the row count, latest ingestion timestamp and pending row count for the raw and staging tables."""
    staged_count, watermark = staged.selectExpr(
        "count(*)", f"max({INGESTED_AT_COLUMN})"
    ).first()
    watermark = watermark or MIN_WATERMARK
    schema = build_schema(
        table_name=STRING,
        row_count=BIGINT,
        high_water_mark=TIMESTAMP_NTZ,
        pending_rows=BIGINT,
    )
    raw_stats = raw.select(
        F.lit("raw"),
        F.count("*"),
        F.coalesce(F.max(INGESTED_AT_COLUMN), timestamp_ntz_lit(MIN_WATERMARK)),
        F.count_if(F.col(INGESTED_AT_COLUMN) > timestamp_ntz_lit(watermark)),
    )
    return raw_stats.toDF(*schema.names).union(
        create_local_dataframe(
            raw.sparkSession, [("staging", staged_count, watermark, 0)], schema
        )
    )


def find_unstaged_rows(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Find raw rows at or before the watermark that are missing from staging or staged with different values.

    Incremental builds will not reprocess these rows. ``problem`` is ``untypable``, ``missing`` or ``differs``.
    """
    watermark = get_max_timestamp(staged)
    processed_raw = materialize(
        raw.filter(
            F.col(INGESTED_AT_COLUMN) <= timestamp_ntz_lit(watermark)
            if watermark
            else F.lit(False)
        ).select(
            F.struct(*KEY_COLUMNS, INGESTED_AT_COLUMN).alias("raw_row"),
            has_cast_failure().alias("untypable"),
            *aliased_exprs(
                **{
                    f"raw_{name}": TYPED_SQL.get(name, name)
                    for name in BUSINESS_COLUMNS
                }
            ),
        )
    )
    # Staging may hold far more history than raw, so prefilter it to avoid shuffling rows that cannot match.
    candidates, _ = split_by_bloom_filter(
        staged,
        processed_raw.selectExpr(*[f"raw_{name} AS {name}" for name in KEY_COLUMNS]),
        processed_raw.count(),
    )
    # Unlike an outer join, an inner join can broadcast the raw rows or split the partition of a skewed staging key.
    values_match_sql = " AND ".join(
        f"{name} <=> raw_{name}" for name in NON_KEY_COLUMNS
    )
    matches = candidates.join(
        processed_raw,
        F.expr(" AND ".join(f"{name} = raw_{name}" for name in KEY_COLUMNS)),
    )
    comparisons = matches.selectExpr(
        "raw_row", "untypable", f"{values_match_sql} AS agrees"
    ).union(processed_raw.selectExpr("raw_row", "untypable", "NULL"))
    problem_sql = "CASE WHEN untypable THEN 'untypable' WHEN agrees IS NULL THEN 'missing' ELSE 'differs' END"
    return (
        comparisons.groupBy("raw_row", "untypable")
        .agg(*aliased_exprs(agrees="bool_or(agrees)"))
        .filter("untypable OR agrees IS NOT TRUE")
        .selectExpr("raw_row.*", f"{problem_sql} AS problem")
    )


def summarize_merge_by_month(
    before: DataFrame, change: StagingChange | None, after: DataFrame
) -> DataFrame:
    """Count the staged rows before and after a merge, and the rows it removed and added, per business month."""
    removed, added = (
        (change.merge.removed, change.merge.added)
        if change
        else (before.limit(0), before.limit(0))
    )
    dfs_by_label = {
        "rows_before": before,
        "rows_removed": removed,
        "rows_added": added,
        "rows_after": after,
    }
    labeled_dfs = [
        df.selectExpr(
            STAGED_PARTITION_SQL,
            f"'{label}'",
            "turnover_sum" if df is after else "NULL",
        )
        for label, df in dfs_by_label.items()
    ]
    count_exprs = {label: f"count_if(side = '{label}')" for label in dfs_by_label}
    return (
        reduce(DataFrame.union, labeled_dfs)
        .toDF("month_start", "side", "turnover")
        .groupBy("month_start")
        .agg(*aliased_exprs(**count_exprs, turnover_after="sum(turnover)"))
        .selectExpr("*", "rows_added > 0 AS rewritten")
    )


def reconcile_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Compute grand totals for staging and each stored mart; ``agrees`` flags whether they match staging."""
    staging_action = partial(
        _compute_grand_totals, warehouse.staging.read(), dict(zip(MEASURES, MEASURES))
    )
    mart_actions = {
        mart.name: partial(
            _compute_grand_totals, mart.read(warehouse), mart.totals.sums
        )
        for mart in MARTS
    }
    results_by_table = dict(
        zip(
            ["staging", *mart_actions],
            run_concurrently(warehouse.spark, [staging_action, *mart_actions.values()]),
        )
    )
    _, expected_totals = results_by_table["staging"]
    report_rows = [
        (
            name,
            row_count,
            *map(totals.get, MEASURES),
            totals.items() <= expected_totals.items(),
        )
        for name, (row_count, totals) in results_by_table.items()
    ]
    schema = build_schema(
        table_name=STRING,
        row_count=BIGINT,
        turnover=MONEY_TOTAL,
        revenue=MONEY_TOTAL,
        games=BIGINT,
        agrees=BOOLEAN,
    )
    return create_local_dataframe(warehouse.spark, report_rows, schema)


def _compute_grand_totals(
    table: DataFrame, measures: dict[str, str]
) -> tuple[int, dict]:
    """Return a table's row count and the total of each measure. ``measures`` maps column names to measure names."""
    row_count, *totals = table.selectExpr(
        "count(*)", *[f"sum({column})" for column in measures]
    ).first()
    return row_count, dict(zip(measures.values(), totals))
