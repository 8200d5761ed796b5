"""DuckDB reference SQL for the build queries."""

from floorledger.plans.shared_sql import (
    ACCEPTED_ROWS,
    COLUMNS,
    IS_PENDING,
    KEY_COLUMNS,
    MART_CHECKS,
    MART_GRAINS,
    MERGED_STAGING,
    RAW_CHECKS,
    REJECTED_LOADS,
    STAGING_CHECKS,
    TYPED_COLUMNS,
    daily_mart_sql,
    parse_date_sql,
    validated_rows_sql,
    machine_mart_sql,
    table_snapshots_sql,
)


def _failure_counts_sql(
    stage: int, table_name: str, checks: list[tuple[str, str, str]]
) -> list[str]:
    return [
        f"SELECT build, {stage}, '{table_name}', '{step}', '{column}', "
        f"(SELECT count(*) FROM {table_name} t WHERE t.build = builds.build AND {failure_condition}) FROM builds"
        for step, column, failure_condition in checks
    ]


def _report_sql(pending_condition: str) -> str:
    """Return SQL that reports the steps of all ``builds`` from their ``raw`` and ``staging`` snapshots.

    ``pending_condition`` selects the pending raw rows.
    """
    marts = dict.fromkeys(mart for mart, _, _ in MART_CHECKS)
    steps = [
        *_failure_counts_sql(1, "raw", RAW_CHECKS),
        "SELECT build, 2, 'staging', 'model', NULL, "
        f"(SELECT count(*) FROM raw WHERE raw.build = builds.build AND unreadable AND {pending_condition}) FROM builds",
        *_failure_counts_sql(3, "staging", STAGING_CHECKS),
        *(f"SELECT build, 4, '{mart}', 'model', NULL, 0 FROM builds" for mart in marts),
        *(
            f"SELECT build, 5, '{mart}', '{step}', '{column}', 0 FROM builds"
            for mart, step, column in MART_CHECKS
        ),
    ]
    return f"""(
    SELECT build, table_name, step, column_name, CASE WHEN step <> 'model' AND NOT skipped THEN found END AS failures,
        CASE WHEN skipped THEN 'skip' WHEN found = 0 THEN 'pass' WHEN step = 'range_max' THEN 'warn'
            ELSE 'error' END AS status
    FROM (
        SELECT *, coalesce(stage > min(stage) FILTER (found > 0 AND step <> 'range_max') OVER (PARTITION BY build),
            false) AS skipped
        FROM ({" UNION ALL ".join(steps)}) steps(build, stage, table_name, step, column_name, found)))"""


def _build_history_ctes(loads_table: str) -> str:
    return f"""
WITH builds AS (SELECT DISTINCT load_id AS build FROM {loads_table} WHERE load_id NOT IN {REJECTED_LOADS}),
delivered AS MATERIALIZED (SELECT *, load_id AS turn FROM {validated_rows_sql(ACCEPTED_ROWS)} WHERE load_id IN (FROM builds)),
{table_snapshots_sql("turn DESC")},
published AS (FROM summed WHERE build = (SELECT max(build) FROM builds))"""


def _table_metrics_sql(
    table_name: str,
    source: str,
    row_count_sql: str,
    turnover: str = "sum(turnover_sum)",
    venue_days: str = "NULL",
) -> str:
    return f"""
    SELECT build, '{table_name}' AS table_name, {row_count_sql} FILTER (bus_date IS NOT NULL) AS row_count,
        {turnover}::DECIMAL(38,6) AS turnover, ({venue_days})::BIGINT AS venue_days
    FROM builds LEFT JOIN {source} USING (build) GROUP BY build"""


_VENUE_DAY_COUNT = (
    "count(DISTINCT (venue_code, bus_date)) FILTER (bus_date IS NOT NULL)"
)
_TABLE_METRICS = " UNION ALL ".join(
    [
        _table_metrics_sql("raw", "raw", "count(*)", turnover="NULL"),
        _table_metrics_sql("staging", "staging", "count(*)"),
        *(
            _table_metrics_sql(
                mart,
                "summed",
                f"count(DISTINCT ({grain}))",
                venue_days="NULL" if "," in grain else _VENUE_DAY_COUNT,
            )
            for mart, grain in MART_GRAINS.items()
        ),
    ]
)
# `turn` is the load sequence number: 0 for the historical data, then 1 onwards for the listed daily loads.
_DAILY_LOAD_CTES = f"""
WITH turns AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS turn FROM egm_daily_loads),
given AS (
    SELECT {COLUMNS}, 0 AS turn FROM egm_history
    UNION ALL SELECT {COLUMNS}, turn FROM egm_daily_rows JOIN turns USING (load_id)
), delivered AS MATERIALIZED {validated_rows_sql("given")}"""

BUILD_REPORT = f"""
WITH builds AS (SELECT 1 AS build), raw AS MATERIALIZED (SELECT 1 AS build, * FROM {validated_rows_sql("egm_raw")}),
staging AS MATERIALIZED (SELECT 1 AS build, * FROM {MERGED_STAGING})
SELECT * EXCLUDE (build) FROM {_report_sql(IS_PENDING)}"""

REPORT_PER_LOAD = f"{_build_history_ctes('egm_loads')} SELECT build AS load_id, * EXCLUDE (build) FROM {_report_sql('true')}"

REPORT_WITH_METRICS_PER_DAILY_LOAD = f"""{_DAILY_LOAD_CTES},
builds AS (SELECT 0 AS build UNION ALL SELECT turn FROM turns), {table_snapshots_sql("turn DESC")}
SELECT load_id, table_name, step, column_name, failures, status, row_count, turnover, venue_days
FROM {_report_sql("true")} LEFT JOIN turns ON turn = build
LEFT JOIN (SELECT *, 'model' AS step, 'pass' AS status FROM ({_TABLE_METRICS})) USING (build, table_name, step, status)"""

METRICS_AFTER_EACH_LOAD = f"""{_build_history_ctes("egm_loads")}
SELECT load_id, table_name, coalesce(row_count, 0) AS row_count, turnover
FROM (SELECT load_id, (SELECT max(build) FROM builds WHERE build <= load_id) AS build,
    unnest({["raw", "staging", *MART_GRAINS]}) AS table_name FROM egm_loads)
LEFT JOIN ({_TABLE_METRICS}) USING (build, table_name)"""

DAILY_MART_WITHOUT_SECOND_LOAD = f"""{_DAILY_LOAD_CTES},
raw AS (FROM delivered WHERE turn != 2 QUALIFY turn = max(turn) OVER (PARTITION BY {KEY_COLUMNS}))
{daily_mart_sql(f"(SELECT {TYPED_COLUMNS} FROM raw WHERE NOT untypable)")}"""

LAST_PUBLISHED_MACHINE_MART = (
    f"{_build_history_ctes('egm_load_rows')} {machine_mart_sql('published')}"
)

LAST_PUBLISHED_DAILY_MART = (
    f"{_build_history_ctes('egm_load_rows')} {daily_mart_sql('published')}"
)

STAGING_AFTER_ALL_LOADS = f"""{_build_history_ctes("egm_load_rows")}
SELECT {COLUMNS}, turn AS load_id FROM staging WHERE build = (SELECT max(build) FROM builds)"""

_IS_VALID_ROW = "NOT (manufacturer IS NULL OR untypable OR negative)"

DAILY_MART_AFTER_QUARANTINE = daily_mart_sql(
    f"(SELECT {TYPED_COLUMNS} FROM {validated_rows_sql('egm_raw')} WHERE {_IS_VALID_ROW})"
)

DAILY_MART_WITH_DAY_FIRST = daily_mart_sql(
    f"(SELECT {TYPED_COLUMNS} FROM {validated_rows_sql('egm_raw', day_first=True, money='DECIMAL(28,14)')} WHERE {_IS_VALID_ROW})"
)

RAW_AFTER_PURGE = (
    f"SELECT * FROM egm_raw WHERE {parse_date_sql('bus_date')} IS NOT NULL"
)
