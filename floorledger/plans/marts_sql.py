"""DuckDB reference SQL for the mart queries."""

from floorledger.plans.shared_sql import (
    DELTA,
    KEY_COLUMNS,
    MERGED_STAGING,
    daily_mart_sql,
    machine_mart_sql,
    venue_mart_sql,
)


def _flag_affected_groups_sql(mart_sql: str, *grain: str) -> str:
    join_condition = " AND ".join(
        f"touched.{column} IS NOT DISTINCT FROM mart.{column}" for column in grain
    )
    return f"""
    WITH delta AS {DELTA}, touched AS (FROM delta UNION ALL FROM egm_staged SEMI JOIN delta USING ({KEY_COLUMNS}))
    SELECT *, EXISTS (FROM touched WHERE {join_condition}) AS refreshed FROM ({mart_sql}) mart"""


VENUE_MART = venue_mart_sql("egm_staged")

MACHINE_MART = machine_mart_sql("egm_staged")

DAILY_MART = f"{daily_mart_sql('egm_staged')} ORDER BY bus_date"

VENUE_MART_AFTER_MERGE = _flag_affected_groups_sql(
    venue_mart_sql(MERGED_STAGING), "venue_code"
)

MACHINE_MART_AFTER_MERGE = _flag_affected_groups_sql(
    machine_mart_sql(MERGED_STAGING), "venue_code", "egm_description", "manufacturer"
)

DAILY_MART_AFTER_MERGE = _flag_affected_groups_sql(
    daily_mart_sql(MERGED_STAGING), "bus_date"
)

MART_TOTALS = f"""
SELECT 'staging' AS table_name, count(*) AS row_count, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
    sum(games_played_sum)::BIGINT AS games, true AS agrees FROM egm_staged
UNION ALL SELECT 'venue_turnover', count(*), sum(total_turnover), NULL, sum(total_games_played)::BIGINT, true
FROM ({VENUE_MART})
UNION ALL SELECT 'egm_revenue_by_venue', count(*), sum(total_turnover), sum(total_revenue),
    sum(total_games_played)::BIGINT, true FROM ({MACHINE_MART})
UNION ALL SELECT 'daily_summary', count(*), sum(daily_turnover), sum(daily_revenue),
    sum(daily_games_played)::BIGINT, true FROM ({DAILY_MART})"""
