"""DuckDB reference SQL for the staging queries."""

from floorledger.plans.shared_sql import (
    DELTA,
    KEY_COLUMNS,
    MACHINE_KEY_COLUMNS,
    HIGH_WATER_MARK,
    TYPED_RAW,
    count,
    parse_date_sql,
    validated_rows_sql,
    merged_staging_sql,
)


def _typed_values_sql(column: str, typed_column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, {column} AS value_text, {typed_column} AS typed_value, count(*) AS row_count
    FROM {validated_rows_sql("egm_raw")} WHERE {typed_column} IS NOT NULL GROUP BY ALL"""


PARSED_DATE_STRINGS = f"""
SELECT date_text, {parse_date_sql("date_text")} AS parsed_date, row_count
FROM (SELECT bus_date AS date_text, count(*) AS row_count
    FROM (SELECT bus_date FROM egm_raw UNION ALL SELECT bus_date FROM egm_load_rows) GROUP BY bus_date)"""

TYPED_DATES = _typed_values_sql("bus_date", "day")

TYPED_AMOUNTS = f"{_typed_values_sql('turnover_sum', 'turnover')} UNION ALL {_typed_values_sql('gmp_sum', 'revenue')}"

TYPED_COUNTS = _typed_values_sql("games_played_sum", "games")

HIGH_WATER_MARKS = " UNION ALL ".join(f"""
    SELECT '{layer}' AS table_name, count(*) AS row_count,
        coalesce(max(ingested_at), TIMESTAMP '1900-01-01') AS high_water_mark,
        {count(f"ingested_at > {HIGH_WATER_MARK}")} AS pending_rows
    FROM {table}""" for layer, table in (("raw", "egm_raw"), ("staging", "egm_staged")))

PENDING_ROWS = f"SELECT * FROM egm_raw WHERE ingested_at > {HIGH_WATER_MARK}"

STAGING_AFTER_FULL_REFRESH = f"SELECT * FROM {TYPED_RAW}"

STAGING_AFTER_MERGE = f"SELECT * FROM {merged_staging_sql(f'(FROM {TYPED_RAW} WHERE ingested_at > {HIGH_WATER_MARK})')}"

MERGE_BY_MONTH = f"""
WITH delta AS {DELTA}
SELECT date_trunc('month', bus_date)::DATE AS month_start, {count("fate <> 'added'")} AS rows_before,
    {count("fate = 'removed'")} AS rows_removed, {count("fate = 'added'")} AS rows_added,
    {count("fate <> 'removed'")} AS rows_after, sum(turnover_sum) FILTER (fate <> 'removed') AS turnover_after,
    rows_added > 0 AS rewritten
FROM (
    SELECT *, 'kept' AS fate FROM egm_staged ANTI JOIN delta USING ({KEY_COLUMNS})
    UNION ALL SELECT *, 'removed' FROM egm_staged SEMI JOIN delta USING ({KEY_COLUMNS})
    UNION ALL SELECT *, 'added' FROM delta)
GROUP BY 1"""

_KEY_JOIN_CONDITION = " AND ".join(
    [
        "s.bus_date = r.day",
        *(f"s.{name} = r.{name}" for name in MACHINE_KEY_COLUMNS.split(", ")),
    ]
)

UNSTAGED_ROWS = f"""
SELECT * FROM (
    SELECT {KEY_COLUMNS}, ingested_at, CASE
        WHEN untypable THEN 'untypable'
        WHEN NOT EXISTS (FROM egm_staged s WHERE {_KEY_JOIN_CONDITION}) THEN 'missing'
        WHEN NOT EXISTS (FROM egm_staged s WHERE {_KEY_JOIN_CONDITION} AND s.manufacturer IS NOT DISTINCT FROM r.manufacturer
            AND s.turnover_sum IS NOT DISTINCT FROM r.turnover AND s.gmp_sum IS NOT DISTINCT FROM r.revenue
            AND s.games_played_sum IS NOT DISTINCT FROM r.games) THEN 'differs' END AS problem
    FROM {validated_rows_sql("egm_raw")} r WHERE ingested_at <= (SELECT max(ingested_at) FROM egm_staged))
WHERE problem IS NOT NULL"""
