"""DuckDB reference SQL for the reports."""

from string import ascii_lowercase, ascii_uppercase

from floorledger.plans.shared_sql import (
    KEY_COLUMNS,
    MACHINE_KEY_COLUMNS,
    count,
    validated_rows_sql,
)

_IS_OUTLIER = "games_played_sum > 1000000"
_MONTH = "date_trunc('month', bus_date)::DATE"

REPORTING_GAPS = """
WITH calendar AS (
    SELECT venue_code, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS bus_date
    FROM (SELECT venue_code, min(bus_date) AS first_day, (SELECT max(bus_date) FROM egm_staged) AS last_day
        FROM egm_staged GROUP BY venue_code)
), missing AS (
    SELECT *, bus_date - (row_number() OVER (PARTITION BY venue_code ORDER BY bus_date))::INT AS run
    FROM calendar ANTI JOIN egm_staged USING (venue_code, bus_date)
)
SELECT venue_code, min(bus_date) AS gap_start, max(bus_date) AS gap_end, count(*)::INT AS missing_days,
    bool_or(bus_date = last_day) AS still_open
FROM missing GROUP BY venue_code, run"""

PARTIAL_DAYS = f"""
SELECT venue_code, bus_date, count(*) AS machines_expected, machines_reported
FROM (SELECT venue_code, bus_date, count(DISTINCT [egm_description, fp]) AS machines_reported
    FROM egm_staged GROUP BY ALL)
JOIN (SELECT {MACHINE_KEY_COLUMNS}, min(bus_date) AS first_day, max(bus_date) AS last_day FROM egm_staged GROUP BY ALL)
    USING (venue_code)
WHERE bus_date BETWEEN first_day AND last_day GROUP BY ALL HAVING count(*) > machines_reported"""

LATE_ARRIVALS = """
SELECT *, sum(row_count) OVER (ORDER BY lag_days) / (SELECT count(*) FROM egm_staged) AS settled_share
FROM (SELECT (ingested_at::DATE - bus_date)::INT AS lag_days, count(*) AS row_count,
    count(DISTINCT venue_code) AS venues, sum(turnover_sum) AS turnover FROM egm_staged GROUP BY 1)"""

OUTLIER_IMPACT = f"""
SELECT venue_code, {count(_IS_OUTLIER)} AS outlier_rows,
    count(DISTINCT [egm_description, fp]) FILTER ({_IS_OUTLIER}) AS machines_affected,
    sum(games_played_sum)::BIGINT AS total_games_played,
    (sum(games_played_sum) - sum(games_played_sum) FILTER ({_IS_OUTLIER}))::BIGINT AS games_without_outliers
FROM egm_staged GROUP BY venue_code HAVING outlier_rows > 0"""

REVENUE_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level_name, {_MONTH if "month" in level else "NULL::DATE"} AS month_start,
        {"s.venue_code" if "venue" in level else "NULL::VARCHAR"} AS venue_code,
        {"s.manufacturer" if "maker" in level else "NULL::VARCHAR"} AS manufacturer,
        sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue, sum(games_played_sum)::BIGINT AS games,
        count(DISTINCT [s.venue_code, egm_description, fp]) AS machines
    FROM egm_staged s GROUP BY 1, 2, 3, 4 HAVING count(*) > 0"""
    for level in ("month_venue_maker", "month_venue", "month_maker", "month", "total")
)

TURNOVER_TREND = """
WITH days AS (SELECT venue_code, bus_date, sum(turnover_sum) AS turnover FROM egm_staged GROUP BY ALL)
SELECT d.venue_code, d.bus_date, d.turnover, sum(e.turnover) FILTER (d.bus_date - e.bus_date < 7) AS turnover_7d,
    sum(e.turnover) AS turnover_28d, d.turnover - sum(e.turnover) FILTER (d.bus_date - e.bus_date = 7) AS week_change
FROM days d JOIN days e ON d.venue_code = e.venue_code AND d.bus_date - e.bus_date BETWEEN 0 AND 27
GROUP BY d.venue_code, d.bus_date, d.turnover"""

PERFORMANCE_INDEX = f"""
SELECT *, revenue::DOUBLE / nullif(turnover::DOUBLE, 0) AS hold_rate, revenue::DOUBLE / days_active AS revenue_per_day,
    revenue_per_day / nullif((sum(revenue) OVER venue)::DOUBLE / sum(days_active) OVER venue, 0) AS venue_index
FROM (SELECT {MACHINE_KEY_COLUMNS}, count(DISTINCT bus_date) AS days_active, sum(turnover_sum) AS turnover, sum(gmp_sum) AS revenue
    FROM egm_staged GROUP BY ALL)
WINDOW venue AS (PARTITION BY venue_code)"""

GAME_SPELLS = f"""
WITH days AS (
    SELECT {KEY_COLUMNS} FROM egm_staged GROUP BY {KEY_COLUMNS}
    QUALIFY row_number() OVER (PARTITION BY venue_code, fp, bus_date
        ORDER BY sum(turnover_sum) DESC NULLS LAST, egm_description) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY venue_code, fp ORDER BY bus_date)
        - row_number() OVER (PARTITION BY {MACHINE_KEY_COLUMNS} ORDER BY bus_date) AS run
    FROM days
)
SELECT venue_code, fp, min(bus_date) AS first_date, max(bus_date) AS last_date, egm_description,
    count(*) AS days_reported,
    lag(egm_description) OVER (PARTITION BY venue_code, fp ORDER BY min(bus_date)) AS previous_game
FROM runs GROUP BY {MACHINE_KEY_COLUMNS}, run"""

IDLE_STREAKS = f"""
SELECT {MACHINE_KEY_COLUMNS}, min(bus_date) AS first_date, max(bus_date) AS last_date, count(*)::INT AS idle_days
FROM (
    SELECT {KEY_COLUMNS}, bus_date - (row_number() OVER (PARTITION BY {MACHINE_KEY_COLUMNS} ORDER BY bus_date))::INT AS run
    FROM egm_staged GROUP BY {KEY_COLUMNS} HAVING min(turnover_sum) = 0 AND max(turnover_sum) = 0)
GROUP BY {MACHINE_KEY_COLUMNS}, run HAVING count(*) >= 3"""

MACHINE_DAY_OUTLIERS = f"""
WITH days AS (SELECT {KEY_COLUMNS}, sum(turnover_sum) AS turnover FROM egm_staged GROUP BY ALL HAVING turnover IS NOT NULL),
centred AS (
    FROM days JOIN (SELECT {MACHINE_KEY_COLUMNS}, list_sort(list(turnover))[(count(*) + 1) // 2] AS median_turnover
        FROM days GROUP BY ALL HAVING count(*) >= 28) USING ({MACHINE_KEY_COLUMNS})
)
SELECT * FROM centred JOIN (
    SELECT {MACHINE_KEY_COLUMNS}, list_sort(list(abs(turnover - median_turnover)))[(count(*) + 1) // 2] AS median_deviation
    FROM centred GROUP BY ALL) USING ({MACHINE_KEY_COLUMNS})
WHERE median_deviation > 0 AND abs(turnover - median_turnover) > 10 * median_deviation"""

TOP_GAMES = """
SELECT venue_code, (row_number() OVER (PARTITION BY venue_code
        ORDER BY total_revenue DESC, egm_description, manufacturer NULLS LAST))::INT AS revenue_rank,
    egm_description, manufacturer, total_revenue
FROM (SELECT venue_code, egm_description, manufacturer, sum(gmp_sum) AS total_revenue FROM egm_staged GROUP BY ALL)
WHERE total_revenue IS NOT NULL QUALIFY revenue_rank <= 5"""

MANUFACTURER_CONFLICTS = """
SELECT *,
    row_number() OVER (PARTITION BY venue_code, egm_description ORDER BY row_count DESC, manufacturer) = 1 AS is_main
FROM (SELECT venue_code, egm_description, manufacturer, count(*) AS row_count, min(bus_date) AS first_date,
    max(bus_date) AS last_date FROM egm_staged WHERE manufacturer IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY venue_code, egm_description) > 1"""

# DuckDB measures edit distance in bytes, so it only prefilters candidate pairs; the exact check compares characters.
NAME_GROUPS = rf"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT egm_description, count(*) AS row_count, trim(regexp_replace(
        translate(egm_description, '{ascii_uppercase}', '{ascii_lowercase}'), '[ \t\r\n]+', ' ', 'g'), ' ') AS form
    FROM egm_staged GROUP BY egm_description
), near AS MATERIALIZED (
    SELECT DISTINCT a.form AS one, b.form AS other FROM names a JOIN names b
    ON length(a.form) - length(b.form) BETWEEN -1 AND 1 WHERE levenshtein(a.form, b.form) <= 4
), links AS MATERIALIZED (
    FROM near WHERE list_bool_or(list_transform(range(length(one) + 1), lambda i: left(one, i) = left(other, i)
        AND (substr(one, i + 2) IN (substr(other, i + 1), substr(other, i + 2))
            OR substr(one, i + 1) = substr(other, i + 2))))
), reach(form, other) AS (
    SELECT form, form FROM names UNION SELECT form, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT a.egm_description, a.row_count, first(b.egm_description ORDER BY b.row_count DESC, b.egm_description)
    AS canonical_name, count(*) AS group_size
FROM names a JOIN reach ON a.form = reach.form JOIN names b ON b.form = reach.other GROUP BY ALL"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH venue_days AS MATERIALIZED (
    SELECT venue_code, day, sum(revenue) AS amount FROM {validated_rows_sql("egm_history")}
    WHERE NOT untypable AND revenue IS NOT NULL GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(day) + 364, max(day), INTERVAL 1 DAY))::DATE AS day FROM venue_days
), pairs AS (
    FROM venue_days
    FULL JOIN (SELECT venue_code, day + 364 AS day, amount AS earlier FROM venue_days) USING (venue_code, day)
)
SELECT date_trunc('month', day)::DATE AS month_start, count(amount + earlier) AS matched_days,
    coalesce(sum(amount) FILTER (earlier IS NOT NULL), 0) AS matched_revenue,
    coalesce(sum(earlier) FILTER (amount IS NOT NULL), 0) AS matched_revenue_before,
    coalesce(sum(amount) FILTER (earlier IS NULL), 0) AS gained_revenue,
    coalesce(sum(earlier) FILTER (amount IS NULL), 0) AS lost_revenue,
    CASE WHEN matched_revenue_before > 0 THEN matched_revenue::DOUBLE / matched_revenue_before END AS growth_factor
FROM days LEFT JOIN pairs USING (day) GROUP BY 1"""
