"""DuckDB reference SQL for the CSV file queries."""

from floorledger.functions.csv_text import MISSING_VALUE_TOKENS
from floorledger.plans.shared_sql import (
    COLUMNS,
    KEY_COLUMNS,
    HAS_NULL_KEY,
    TYPED_COLUMNS,
    count,
    validated_rows_sql,
    table_snapshots_sql,
    venue_mart_sql,
)

_COLUMN_NAMES = COLUMNS.split(", ")
_NULL_TOKENS = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"
_PIVOT = ", ".join(
    f"any_value(text) FILTER (name = '{name}' AND text NOT IN ({_NULL_TOKENS})) AS {name}"
    for name in _COLUMN_NAMES
)

# Tokenize each file into fields with their trailing delimiters, then count line endings to assign record numbers.
_PARSED_CSV_CTES = rf"""
WITH tokens AS (
    SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', '') || chr(10),
        '"([^"]|"")*$|("([^"]|"")*"([^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)[,\r\n]') AS parts FROM egm_csv_files)
), lines AS (
    SELECT *, regexp_full_match(token, '"([^"]|"")*') AS unclosed, left(token, -1) AS field,
        {count("right(token, 1) <> ','")} OVER (PARTITION BY file_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), fields AS (
    SELECT file_id, unclosed, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
        row_number() OVER (PARTITION BY file_id, line ORDER BY token_no) AS place,
        CASE WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(field, '^"([^"]|"")*"', '') ELSE field END AS text
    FROM (FROM lines QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1 OR NOT regexp_full_match(field, '[ \t]*'))
), names AS (
    SELECT file_id, place, text AS header_text, regexp_replace(text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS name
    FROM fields WHERE record_no = 0 QUALIFY NOT bool_or(unclosed) OVER (PARTITION BY file_id)
), places AS (
    SELECT file_id, name, min(place) AS place FROM names WHERE name IN {_COLUMN_NAMES} GROUP BY ALL
), files AS (
    SELECT file_id, arrived_at, CASE
        WHEN file_id IN (SELECT file_id FROM fields GROUP BY file_id
            HAVING bool_or(unclosed) OR max(place) > max(place) FILTER (record_no = 0)) THEN 'malformed'
        WHEN file_id NOT IN (SELECT file_id FROM places GROUP BY file_id HAVING count(*) = 8) THEN 'missing_columns'
        END AS problem
    FROM egm_csv_files
), cells AS (
    SELECT file_id, record_no, name, coalesce(text, '') AS text
    FROM (SELECT DISTINCT file_id, record_no FROM fields WHERE record_no > 0)
    JOIN places USING (file_id) LEFT JOIN fields USING (file_id, record_no, place)
    WHERE file_id IN (SELECT file_id FROM files WHERE problem IS NULL)
), records AS (
    SELECT file_id, record_no, {_PIVOT} FROM cells GROUP BY file_id, record_no
), verdicts AS (
    SELECT *, coalesce(problem, CASE
        WHEN file_id IN (SELECT file_id FROM records WHERE {HAS_NULL_KEY}) THEN 'null_key'
        WHEN file_id IN (SELECT file_id FROM records GROUP BY file_id, {KEY_COLUMNS} HAVING count(*) > 1) THEN 'repeated_key'
        ELSE 'loaded' END) AS status
    FROM files
), loaded AS (
    FROM records JOIN verdicts USING (file_id) WHERE status = 'loaded'
), latest AS (
    SELECT {COLUMNS}, arrived_at AS ingested_at, file_id FROM loaded
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY arrived_at DESC, file_id DESC) = 1
)"""

HEADER_VALIDATION_RESULTS = f"""{_PARSED_CSV_CTES}
SELECT file_id, list_has_all(found, {_COLUMN_NAMES}) AS header_ok,
    coalesce(array_to_string(list_filter({_COLUMN_NAMES}, lambda name: name NOT IN found), ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(found, lambda name: name NOT IN {_COLUMN_NAMES}), ','), '') AS extra_columns
FROM (SELECT file_id, coalesce(list(name ORDER BY place) FILTER (name IS NOT NULL), []) AS found
    FROM egm_csv_files LEFT JOIN names USING (file_id) GROUP BY file_id)"""

HEADER_SPELLINGS = f"""{_PARSED_CSV_CTES}
SELECT header_text, name AS column_name, count(DISTINCT file_id) AS file_count FROM names GROUP BY ALL"""

CSV_RECORDS = f"{_PARSED_CSV_CTES} SELECT * FROM records"

MISSING_VALUE_COUNTS = f"""{_PARSED_CSV_CTES}
SELECT name AS column_name, text AS token, count(*) AS field_count, count(DISTINCT file_id) AS file_count
FROM cells WHERE text IN ({_NULL_TOKENS}) GROUP BY ALL"""

RAW_FROM_FILES = f"{_PARSED_CSV_CTES} SELECT * EXCLUDE (file_id) FROM latest"

RAW_FROM_FILES_WITH_FILE_ID = f"{_PARSED_CSV_CTES} SELECT * FROM latest"

FILE_REPORT = f"""{_PARSED_CSV_CTES}, firsts AS (
    SELECT file_id FROM loaded QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY arrived_at, file_id) = 1
)
SELECT file_id, status, csv_rows, inserted, CASE WHEN status = 'loaded' THEN csv_rows - inserted ELSE 0 END AS updated,
    (sum(inserted) OVER (ORDER BY arrived_at, file_id))::BIGINT AS total_in_table
FROM (SELECT *, (SELECT count(*) FROM firsts WHERE firsts.file_id = verdicts.file_id) AS inserted,
    CASE WHEN problem IS NULL
        THEN (SELECT count(*) FROM records WHERE records.file_id = verdicts.file_id) END AS csv_rows
    FROM verdicts)"""

VENUE_MART_FROM_FILES = f"""{_PARSED_CSV_CTES}, checked AS {validated_rows_sql("latest")}, staged AS (
    SELECT {TYPED_COLUMNS} FROM checked WHERE NOT EXISTS (FROM checked WHERE manufacturer IS NULL OR untypable OR negative)
) {venue_mart_sql("staged")}"""

RUNS_PER_ARRIVAL_DATE = f"""{_PARSED_CSV_CTES}, runs AS (
    SELECT arrived_at::DATE AS run_date, {count("status = 'loaded'")} AS files_loaded,
        {count("status <> 'loaded'")} AS files_rejected
    FROM verdicts GROUP BY 1
), builds AS (SELECT run_date AS build FROM runs),
delivered AS MATERIALIZED (SELECT *, arrived_at::DATE AS turn FROM {validated_rows_sql("loaded")}),
{table_snapshots_sql("arrived_at DESC, file_id DESC")}
SELECT *, (SELECT count(*) FROM raw WHERE build = run_date) AS raw_rows,
    (SELECT count(*) FROM staging WHERE build = run_date) AS staged_rows, run_date IN (FROM publishes) AS published,
    (SELECT sum(turnover_sum) FROM summed WHERE build = run_date) AS mart_turnover,
    files_rejected > 0 OR run_date NOT IN (FROM publishes) AS failed
FROM runs"""
