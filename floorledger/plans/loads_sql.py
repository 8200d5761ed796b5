"""DuckDB reference SQL for the load queries."""

from floorledger.plans.shared_sql import (
    ACCEPTED_ROWS,
    COLUMNS,
    KEY_COLUMNS,
    MACHINE_KEY_COLUMNS,
    HAS_NULL_KEY,
    REJECTED_LOADS,
    count,
    validated_rows_sql,
)

_KEY_HISTORY_WINDOW = f"(PARTITION BY {KEY_COLUMNS} ORDER BY load_id)"
_WITH_PREVIOUS = f"""(
    SELECT *, lag(held) OVER {_KEY_HISTORY_WINDOW} AS previous
    FROM (SELECT *, [manufacturer, turnover_sum, gmp_sum, games_played_sum] AS held FROM {ACCEPTED_ROWS}))"""


def _raw_from_loads_sql(condition: str) -> str:
    return f"""
    SELECT {COLUMNS}, loaded_at AS ingested_at FROM {ACCEPTED_ROWS} JOIN egm_loads USING (load_id) WHERE {condition}
    QUALIFY load_id = max(load_id) OVER (PARTITION BY {KEY_COLUMNS})"""


def _change_count_sql(index: int) -> str:
    return count(
        f"previous IS NOT NULL AND held[{index}] IS DISTINCT FROM previous[{index}]"
    )


KEY_VIOLATIONS = f"""
SELECT load_id, {KEY_COLUMNS}, CASE WHEN {HAS_NULL_KEY} THEN 'null_key' ELSE 'repeated_key' END AS reason, count(*) AS row_count
FROM egm_load_rows GROUP BY load_id, {KEY_COLUMNS} HAVING count(*) > 1 OR {HAS_NULL_KEY}"""

ROWS_WITH_INGESTED_AT = f"SELECT load_id, {COLUMNS}, loaded_at AS ingested_at FROM egm_load_rows JOIN egm_loads USING (load_id)"

RAW_FROM_LOADS = _raw_from_loads_sql("true")

RAW_AS_OF = _raw_from_loads_sql("loaded_at <= TIMESTAMP '2024-05-20'")

RAW_AFTER_UPSERT = f"""
WITH incoming AS ({RAW_FROM_LOADS})
SELECT * FROM egm_raw ANTI JOIN incoming USING ({KEY_COLUMNS}) UNION ALL SELECT * FROM incoming"""

LOAD_STATISTICS = f"""
WITH firsts AS (
    SELECT min(load_id) AS load_id
    FROM {ACCEPTED_ROWS} SEMI JOIN egm_loads USING (load_id) ANTI JOIN egm_raw USING ({KEY_COLUMNS}) GROUP BY {KEY_COLUMNS}
)
SELECT *, CASE WHEN accepted THEN csv_rows - inserted ELSE 0 END AS updated,
    ((SELECT count(*) FROM egm_raw) + sum(inserted) OVER (ORDER BY load_id))::BIGINT AS total_in_table
FROM (
    SELECT load_id, load_id NOT IN {REJECTED_LOADS} AS accepted,
        (SELECT count(*) FROM egm_load_rows r WHERE r.load_id = l.load_id) AS csv_rows,
        (SELECT count(*) FROM firsts f WHERE f.load_id = l.load_id) AS inserted
    FROM egm_loads l)"""

VERSION_HISTORY = f"""
SELECT {COLUMNS}, row_number() OVER {_KEY_HISTORY_WINDOW} AS version_no, load_id AS from_load_id,
    lead(load_id) OVER {_KEY_HISTORY_WINDOW} AS to_load_id
FROM {_WITH_PREVIOUS} WHERE held IS DISTINCT FROM previous"""

CHANGE_SUMMARY = f"""
SELECT load_id, {count("previous IS NULL")} AS new_rows,
    {count("previous IS NOT NULL AND held IS DISTINCT FROM previous")} AS changed_rows,
    {count("held IS NOT DISTINCT FROM previous")} AS unchanged_rows,
    {_change_count_sql(1)} AS maker_changes, {_change_count_sql(2)} AS turnover_changes,
    {_change_count_sql(3)} AS revenue_changes, {_change_count_sql(4)} AS games_changes
FROM {_WITH_PREVIOUS} GROUP BY load_id"""

RESTATEMENTS = f"""
SELECT load_id, day AS bus_date, count(*) AS rows_resent, sum(turnover_move) AS turnover_change,
    sum(revenue_move) AS revenue_change
FROM (
    SELECT load_id, day,
        coalesce(turnover, 0) - lag(coalesce(turnover, 0)) OVER {_KEY_HISTORY_WINDOW} AS turnover_move,
        coalesce(revenue, 0) - lag(coalesce(revenue, 0)) OVER {_KEY_HISTORY_WINDOW} AS revenue_move
    FROM {validated_rows_sql(ACCEPTED_ROWS)} WHERE day IS NOT NULL)
WHERE turnover_move IS NOT NULL GROUP BY ALL"""

FULL_REFRESH_DRIFT = f"""
SELECT day AS bus_date, {MACHINE_KEY_COLUMNS}, {count("in_incremental")} AS incremental_rows, {count("in_full")} AS full_rows,
    sum(turnover) FILTER (in_incremental) AS incremental_turnover, sum(turnover) FILTER (in_full) AS full_turnover
FROM (
    SELECT *, load_id = max(load_id) OVER (PARTITION BY day, {MACHINE_KEY_COLUMNS}) AS in_incremental,
        load_id = max(load_id) OVER (PARTITION BY {KEY_COLUMNS}) AS in_full
    FROM {validated_rows_sql(ACCEPTED_ROWS)} WHERE NOT untypable)
GROUP BY ALL HAVING incremental_rows <> full_rows"""
