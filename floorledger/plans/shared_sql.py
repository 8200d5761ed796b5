"""DuckDB SQL fragments shared by the reference queries."""

KEY_COLUMNS = "bus_date, venue_code, egm_description, fp"
MACHINE_KEY_COLUMNS = "venue_code, egm_description, fp"
COLUMNS = "bus_date, venue_code, egm_description, manufacturer, fp, turnover_sum, gmp_sum, games_played_sum"
NOT_NULL_COLUMNS = ("bus_date", "venue_code", "egm_description", "manufacturer", "fp")
HAS_NULL_KEY = (
    "(bus_date IS NULL OR venue_code IS NULL OR egm_description IS NULL OR fp IS NULL)"
)

_DATE_FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
    r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
    r"\d{8}": "%Y%m%d",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?-[A-Za-z]{3}-\d{4}": "%d-%b-%Y",
    r"[A-Za-z]{3} \d\d?, \d{4}": "%b %d, %Y",
}


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def parse_date_sql(expr: str, day_first: bool = False) -> str:
    """Return SQL that parses a string expression as a date, yielding null if it is invalid."""
    date_expr = rf"regexp_replace({_trim_sql(expr)}, '[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?$', '')"
    cases = " ".join(
        f"WHEN regexp_full_match({date_expr}, '{pattern}') THEN try_strptime({date_expr}, '{fmt}')::DATE"
        for pattern, fmt in (
            _DATE_FORMATS_BY_PATTERN
            | ({r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y"} if day_first else {})
        ).items()
    )
    return f"list_filter([CASE {cases} END], lambda day: day >= DATE '0001-01-01')[1]"


def is_number_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether a string expression is numeric."""
    return rf"regexp_full_match({_trim_sql(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def _parse_number_sql(expr: str, decimal_type: str) -> str:
    return f"CASE WHEN {is_number_sql(expr)} THEN try_cast({_trim_sql(expr)} AS {decimal_type}) END"


def validated_rows_sql(
    table: str, day_first: bool = False, money: str = "DECIMAL(28,6)"
) -> str:
    """Return SQL that adds typed columns (day, turnover, revenue, games) and validation flags to raw rows."""
    return f"""(
    SELECT *,
        (turnover_sum IS NOT NULL AND turnover IS NULL) OR (gmp_sum IS NOT NULL AND revenue IS NULL)
            OR (games_played_sum IS NOT NULL AND games IS NULL) AS unreadable,
        day IS NULL OR unreadable AS untypable,
        coalesce(turnover < 0 OR games < 0, false) AS negative,
        coalesce(games > 1000000, false) AS outlier
    FROM (
        SELECT *, {parse_date_sql("bus_date", day_first)} AS day,
            {_parse_number_sql("turnover_sum", money)} AS turnover,
            {_parse_number_sql("gmp_sum", money)} AS revenue,
            try_cast({_parse_number_sql("games_played_sum", "DECIMAL(19,0)")} AS BIGINT) AS games
        FROM {table}))"""


def count(condition: str) -> str:
    """Return SQL that counts the rows matching a condition, yielding 0 if there are none."""
    return f"count(*) FILTER ({condition})"


TYPED_COLUMNS = """day AS bus_date, venue_code, egm_description, manufacturer, fp,
    turnover AS turnover_sum, revenue AS gmp_sum, games AS games_played_sum"""

HIGH_WATER_MARK = (
    "(SELECT coalesce(max(ingested_at), TIMESTAMP '1900-01-01') FROM egm_staged)"
)
TYPED_RAW = f"(SELECT {TYPED_COLUMNS}, ingested_at FROM {validated_rows_sql('egm_raw')} WHERE NOT untypable)"
IS_PENDING = "coalesce(ingested_at > (SELECT max(ingested_at) FROM egm_staged), true)"
DELTA = f"(FROM {TYPED_RAW} WHERE {IS_PENDING})"


def merged_staging_sql(delta: str) -> str:
    """Return SQL for the staging table after upserting the typed rows in ``delta`` by key."""
    return f"(FROM egm_staged ANTI JOIN {delta} USING ({KEY_COLUMNS}) UNION ALL FROM {delta})"


MERGED_STAGING = merged_staging_sql(DELTA)

REJECTED_LOADS = f"(SELECT load_id FROM egm_load_rows GROUP BY load_id, {KEY_COLUMNS} HAVING count(*) > 1 OR {HAS_NULL_KEY})"
ACCEPTED_ROWS = f"(FROM egm_load_rows WHERE load_id NOT IN {REJECTED_LOADS})"


def venue_mart_sql(source: str) -> str:
    """Return SQL that aggregates the typed rows in ``source`` into the venue mart."""
    return f"""
    SELECT venue_code, sum(turnover_sum) AS total_turnover, sum(games_played_sum)::BIGINT AS total_games_played,
        count(DISTINCT bus_date) AS days_active
    FROM {source} GROUP BY venue_code"""


def machine_mart_sql(source: str) -> str:
    """Return SQL that aggregates the typed rows in ``source`` into the machine mart."""
    return f"""
    SELECT venue_code, egm_description, manufacturer, sum(gmp_sum) AS total_revenue,
        sum(turnover_sum) AS total_turnover, sum(games_played_sum)::BIGINT AS total_games_played
    FROM {source} GROUP BY venue_code, egm_description, manufacturer"""


def daily_mart_sql(source: str) -> str:
    """Return SQL that aggregates the typed rows in ``source`` into the daily mart."""
    return f"""
    SELECT bus_date, sum(turnover_sum) AS daily_turnover, sum(gmp_sum) AS daily_revenue,
        sum(games_played_sum)::BIGINT AS daily_games_played, count(DISTINCT venue_code) AS venues_reporting
    FROM {source} GROUP BY bus_date"""


def table_snapshots_sql(order_by: str) -> str:
    """Return CTEs that compute a snapshot of each table at each build.

    Expects the relations ``builds`` (build numbers) and ``delivered`` (validated rows, with their build in ``turn``).

    No recursion is needed. Raw depends only on the deliveries, deduplicated to the first row per key by ``order_by``.
    Raw then determines which builds update staging, and the staged rows for each typed key come from the latest
    update that contains it.
    """
    return f"""
raw AS MATERIALIZED (
    FROM builds JOIN delivered ON turn <= build
    QUALIFY row_number() OVER (PARTITION BY build, {KEY_COLUMNS} ORDER BY {order_by}) = 1
), advances AS (
    SELECT build, lag(build) OVER (ORDER BY build) AS previous FROM builds
    WHERE build NOT IN (SELECT build FROM raw WHERE manufacturer IS NULL OR untypable)
), deltas AS (
    SELECT build AS advance, {TYPED_COLUMNS}, turn FROM raw JOIN advances USING (build)
    WHERE previous IS NULL OR turn > previous
), staging AS MATERIALIZED (
    FROM builds JOIN deltas ON advance <= build QUALIFY advance = max(advance) OVER (PARTITION BY build, {KEY_COLUMNS})
), publishes AS (
    SELECT build FROM advances
    WHERE build NOT IN (SELECT build FROM staging WHERE turnover_sum < 0 OR games_played_sum < 0)
), summed AS (
    SELECT builds.build, staging.* EXCLUDE (build)
    FROM builds ASOF JOIN publishes ON builds.build >= publishes.build JOIN staging ON staging.build = publishes.build
)"""


MART_GRAINS = {
    "venue_turnover": "venue_code",
    "egm_revenue_by_venue": "venue_code, egm_description, manufacturer",
    "daily_summary": "bus_date",
}
RAW_CHECKS = [
    *(("not_null", name, f"{name} IS NULL") for name in NOT_NULL_COLUMNS),
    ("valid_date", "bus_date", "day IS NULL"),
]
STAGING_CHECKS = [
    *(("not_null", name, f"{name} IS NULL") for name in NOT_NULL_COLUMNS),
    ("range_min", "turnover_sum", "turnover_sum < 0"),
    ("range_min", "games_played_sum", "games_played_sum < 0"),
    ("range_max", "games_played_sum", "games_played_sum > 1000000"),
]
# Marts are grouped by staging key columns, which are never null, so these checks always pass.
MART_CHECKS = [
    ("venue_turnover", "unique", "venue_code"),
    ("venue_turnover", "not_null", "venue_code"),
    ("egm_revenue_by_venue", "not_null", "venue_code"),
    ("egm_revenue_by_venue", "not_null", "egm_description"),
    ("daily_summary", "unique", "bus_date"),
    ("daily_summary", "not_null", "bus_date"),
]
