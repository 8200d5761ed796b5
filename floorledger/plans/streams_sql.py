"""DuckDB reference SQL for final streaming results. Those that match a batch result are defined with the batch SQL."""

from floorledger.plans.shared_sql import (
    DELTA,
    KEY_COLUMNS,
    HAS_NULL_KEY,
    TYPED_RAW,
    count,
    daily_mart_sql,
    validated_rows_sql,
)

_QUALIFY_LATEST = (
    f"QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY {KEY_COLUMNS})"
)

LATEST_STAGED_ROWS = f"SELECT * FROM {TYPED_RAW} {_QUALIFY_LATEST}"

LIVE_DAILY_MART = daily_mart_sql(
    f"(FROM egm_staged ANTI JOIN {DELTA} USING ({KEY_COLUMNS}) UNION ALL (FROM {DELTA} {_QUALIFY_LATEST}))"
)

VENUE_WEEKS = """
SELECT venue_code, date_trunc('week', bus_date)::DATE AS week_start, count(*) AS row_count,
    sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue, sum(games_played_sum)::BIGINT AS games,
    count(DISTINCT bus_date) AS days_active
FROM egm_staged GROUP BY ALL"""

LOAD_ERROR_COUNTS = f"""
SELECT load_id, count(*) AS row_count, {count(f"{HAS_NULL_KEY} OR manufacturer IS NULL")} AS null_rows,
    {count("day IS NULL")} AS invalid_dates, {count("unreadable")} AS unreadable_rows,
    {count("negative")} AS negative_rows, {count("outlier")} AS outlier_rows,
    CASE WHEN null_rows + invalid_dates + unreadable_rows + negative_rows > 0 THEN 'error'
        WHEN outlier_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM {validated_rows_sql("egm_load_rows")} GROUP BY load_id"""
