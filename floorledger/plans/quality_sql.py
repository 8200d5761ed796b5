"""DuckDB reference SQL for the data quality queries."""

from floorledger.plans.shared_sql import (
    COLUMNS,
    KEY_COLUMNS,
    MACHINE_KEY_COLUMNS,
    MART_CHECKS,
    RAW_CHECKS,
    NOT_NULL_COLUMNS,
    STAGING_CHECKS,
    count,
    parse_date_sql,
    is_number_sql,
    validated_rows_sql,
)

_TYPED_COLUMN_NAMES = {
    "bus_date": "day",
    "turnover_sum": "turnover",
    "gmp_sum": "revenue",
    "games_played_sum": "games",
}
_CHECK_COUNTS = [
    f"SELECT '{layer}', '{check_name}', '{column}', {count(failure_condition)} FROM {table}"
    for layer, table, checks in (
        ("raw", "raw", RAW_CHECKS),
        ("staging", "egm_staged", STAGING_CHECKS),
    )
    for check_name, column, failure_condition in checks
] + [
    f"SELECT '{mart}', '{check_name}', '{column}', 0"
    for mart, check_name, column in MART_CHECKS
]


def _rule_cases_sql(column: str) -> str:
    violations_by_check = {
        "not_null": f"egm_staged WHERE {column} IS NULL",
        "unique": f"(SELECT 1 FROM egm_staged WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)",
    }
    if column.endswith("_sum"):
        violations_by_check["accepted_range"] = (
            f"egm_staged WHERE {column} < min_value OR {column} > max_value"
        )
    return " ".join(
        f"WHEN column_name = '{column}' AND check_name = '{check_name}' THEN (SELECT count(*) FROM {violations_sql})"
        for check_name, violations_sql in violations_by_check.items()
    )


CHECK_RESULTS = f"""
WITH raw AS MATERIALIZED {validated_rows_sql("egm_raw")}
SELECT table_name, check_name, column_name, CASE WHEN check_name = 'range_max' THEN 'warn' ELSE 'error' END AS severity,
    failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM ({" UNION ALL ".join(_CHECK_COUNTS)}) counts(table_name, check_name, column_name, failures)"""

NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM egm_load_rows WHERE {column} IS NULL"
    for column in NOT_NULL_COLUMNS
)

DUPLICATE_KEYS = f"SELECT {KEY_COLUMNS}, count(*) AS row_count FROM egm_staged GROUP BY ALL HAVING count(*) > 1"

NEGATIVE_ROWS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM egm_staged WHERE {column} < 0"
    for column in ("turnover_sum", "games_played_sum")
)

OUTLIER_ROWS = (
    "SELECT *, 'warn' AS severity FROM egm_staged WHERE games_played_sum > 1000000"
)

INVALID_DATE_ROWS = f"SELECT * FROM egm_raw WHERE {parse_date_sql('bus_date')} IS NULL"

PADDED_VALUES = " UNION ALL ".join(
    rf"""SELECT {KEY_COLUMNS}, '{column}' AS column_name, {column} AS bad_value FROM egm_raw
    WHERE regexp_matches({column}, '^[ \t\r\n]|[ \t\r\n]$')"""
    for column in NOT_NULL_COLUMNS
)

RULE_RESULTS = f"""
SELECT rule_id, failures, CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass'
    WHEN severity = 'warn' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT *, CASE {" ".join(map(_rule_cases_sql, [*COLUMNS.split(", "), "ingested_at"]))} END AS failures
    FROM egm_check_rules)"""

CAST_FAILURES = f"WITH raw AS MATERIALIZED {validated_rows_sql('egm_raw')} " + " UNION ALL ".join(
    f"""SELECT {KEY_COLUMNS}, '{column}' AS column_name, {column} AS bad_value, CASE WHEN column_name = 'bus_date'
        THEN 'invalid_date' WHEN {is_number_sql(column)} THEN 'out_of_range' ELSE 'not_a_number' END AS reason
    FROM raw WHERE {column} IS NOT NULL AND {typed_column} IS NULL"""
    for column, typed_column in _TYPED_COLUMN_NAMES.items()
)

VENUE_SCORECARD = f"""
SELECT venue_code, count(*) AS row_count, {count("day IS NULL")} AS invalid_dates,
    {count("manufacturer IS NULL")} AS null_makers, {count("unreadable")} AS unreadable_rows,
    {count("negative")} AS negative_rows, {count("outlier")} AS outlier_rows,
    {count("untypable OR negative OR manufacturer IS NULL")} AS blocking_rows
FROM {validated_rows_sql("egm_raw")} GROUP BY venue_code"""

DATE_FORMAT_COLLISIONS = f"""
SELECT day AS bus_date, {MACHINE_KEY_COLUMNS}, count(*) AS spellings,
    first(raw.bus_date ORDER BY ingested_at DESC, raw.bus_date) AS latest_spelling,
    count(DISTINCT [manufacturer, turnover_sum, gmp_sum, games_played_sum]) = 1 AS values_agree
FROM {validated_rows_sql("egm_raw")} raw WHERE day IS NOT NULL GROUP BY day, {MACHINE_KEY_COLUMNS} HAVING count(*) > 1"""
