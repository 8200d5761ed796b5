"""DuckDB reference SQL for the table queries."""

from floorledger.plans.shared_sql import KEY_COLUMNS
from floorledger.sources.datasets import SCHEMAS

FIRST_RAW_ROWS = f"SELECT * FROM egm_raw ORDER BY {KEY_COLUMNS} LIMIT 5"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

STAGED_ROWS = "SELECT * FROM egm_staged"

VENUE_DAY_TOTALS = """
SELECT venue_code, bus_date, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue,
    sum(games_played_sum)::BIGINT AS games
FROM egm_staged GROUP BY ALL"""

DELIVERED_ROWS = "SELECT * FROM egm_load_rows"
