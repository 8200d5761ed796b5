"""DuckDB reference SQL defining the exact results of the corpus queries. Expects views named after the tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
starts AS (SELECT doc_id, w, unnest(range(1, greatest(len(w) - 3, 2))) AS i FROM words WHERE len(w) > 0),
sets AS (SELECT DISTINCT doc_id, concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) AS s FROM starts),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM sets x JOIN sets y ON x.s = y.s AND x.doc_id != y.doc_id
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark WHERE len(w) > 0),
windows AS (
    SELECT item_id, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM items)),
words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
excerpts AS (
    SELECT doc_id, i, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM words JOIN (SELECT DISTINCT n FROM items) ON n <= len(w))),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + n)) AS word
    FROM excerpts JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= len(w) AS contaminated
FROM words JOIN totals USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM texts
"""

TEXTS_WITHOUT_REPEATED_LINES = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS given, string_split({_LOWERCASE_TEXT_SQL}, chr(10)) AS lowered
    FROM documents),
lines AS (
    SELECT doc_id, unnest(range(len(given))) AS place, unnest(given) AS line,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM split),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM lines WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper != doc_id, false) AS dropped FROM lines LEFT JOIN repeated USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
