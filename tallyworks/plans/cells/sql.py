"""DuckDB SQL for the cell table results, run on views of the inputs and written for clarity."""

_CELL_KEY = "row_key, family, qualifier"

_BASE_CTES = f"""
stored AS (SELECT {_CELL_KEY}, version, value, false AS is_put FROM student_cells),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY version DESC) AS INT)
              AS version_rank
    FROM stored),
latest AS (SELECT {_CELL_KEY}, version, value FROM ranked WHERE version_rank = 1)
"""

_CALLS_CTES = f"""
{_BASE_CTES},
complete_puts AS (
    SELECT {_CELL_KEY}, version, value, true AS is_put FROM cell_calls
    WHERE op = 'put' AND row_key IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL),
gets AS (SELECT DISTINCT call_id, row_key, version FROM cell_calls WHERE op = 'get'),
deletes AS (SELECT row_key, version FROM cell_calls WHERE op = 'delete')
"""

_VERSION_DEDUP_FILTER = f"""
row_number() OVER (PARTITION BY {_CELL_KEY}, version ORDER BY is_put DESC, value DESC) = 1
"""

_LATEST_CELL_FILTER = f"""
row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY version DESC, is_put DESC, value DESC) = 1
"""

_HISTORY_CTES = f"""
{_CALLS_CTES},
history AS (
    FROM (FROM stored UNION ALL FROM complete_puts SEMI JOIN cell_families USING (family))
    QUALIFY {_VERSION_DEDUP_FILTER}),
replayed AS (
    FROM (FROM history h ANTI JOIN deletes d ON d.row_key = h.row_key AND d.version >= h.version)
    QUALIFY {_LATEST_CELL_FILTER})
"""

_STUDENTS_CTES = f"""
{_BASE_CTES},
marked AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{{1,9}}') THEN CAST(value AS INT) END AS mark
    FROM latest),
students AS (
    SELECT row_key,
           max(value) FILTER (family = 'info' AND qualifier = 'student_id') AS student_id,
           max(value) FILTER (family = 'info' AND qualifier = 'class') AS class,
           max(mark) FILTER (family = 'score' AND qualifier = 'understanding') AS understanding,
           max(mark) FILTER (family = 'score' AND qualifier = 'programming') AS programming,
           count(*) FILTER (
               NOT (family = 'info' AND qualifier IN ('student_id', 'class'))
               AND NOT (family = 'score' AND qualifier IN ('understanding', 'programming')))
               AS n_other
    FROM marked GROUP BY row_key)
"""

# The Chinese labels translate to row key, column family, column and value.
_LINE_EXPR = "concat_ws(chr(9), '行键: ' || row_key, '列簇: ' || family, '列: ' || qualifier, '值: ' || value)"

CURRENT_CELLS = f"WITH {_BASE_CTES} SELECT * FROM latest ORDER BY {_CELL_KEY}"

FORMATTED_CELLS = f"WITH {_BASE_CTES} SELECT {_LINE_EXPR} AS line FROM latest"

SCAN_REPORT = f"""
WITH {_BASE_CTES}
SELECT {_CELL_KEY}, row_number() OVER (ORDER BY {_CELL_KEY}) AS position, {_LINE_EXPR} AS line FROM latest
"""

ENCODED_CELLS = """
SELECT hex(row_key) AS row_key, hex(family) AS family, hex(qualifier) AS qualifier, version,
       hex(value) AS value
FROM student_cells
"""

UTF8_EXPORT = f"""
SELECT {_CELL_KEY}, version, value, hex(row_key) AS key_hex, hex(value) AS value_hex,
       strlen(row_key || family || qualifier || value) AS n_bytes
FROM student_cells
"""

RETAINED_VERSIONS = f"""
WITH {_BASE_CTES}
SELECT {_CELL_KEY}, version, value, version_rank
FROM ranked JOIN cell_families USING (family) WHERE version_rank <= max_versions
"""

DECLARED_CELLS = f"SELECT * EXCLUDE (version_rank) FROM ({RETAINED_VERSIONS})"

CURRENT_INFO_AND_ALL_SCORES = f"""
WITH {_BASE_CTES}
SELECT {_CELL_KEY}, version, value FROM ranked
WHERE family = 'score' OR (family = 'info' AND version_rank = 1)
"""

CURRENT_SCORES = f"WITH {_BASE_CTES} SELECT * FROM latest WHERE family = 'score'"

DROP_SUMMARY = f"""
SELECT family, count(row_key) AS n_versions, count(DISTINCT row_key) AS n_rows, true AS dropped
FROM cell_families LEFT JOIN ({DECLARED_CELLS}) USING (family) GROUP BY family
"""

FAMILY_CONTENTS = """
SELECT family, compression, count(row_key) AS n_versions, count(DISTINCT row_key) AS n_rows,
       CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS value_bytes
FROM cell_families LEFT JOIN student_cells USING (family) GROUP BY ALL
"""

LIFECYCLE_STAGES = f"""
WITH {_CALLS_CTES},
written AS (
    SELECT {_CELL_KEY}, value, version FROM complete_puts WHERE family IN ('info', 'score')
    QUALIFY {_LATEST_CELL_FILTER})
SELECT 'scan' AS stage, * FROM written
UNION ALL SELECT 'get', * FROM written SEMI JOIN gets USING (row_key)
UNION ALL SELECT 'rescan', * FROM written ANTI JOIN deletes USING (row_key)
"""

EVOLUTION_STAGES = f"""
WITH {_CALLS_CTES},
first_info AS (FROM latest WHERE family = 'info'),
scores AS (SELECT {_CELL_KEY}, version, value FROM stored WHERE family = 'score'),
later_info AS (
    SELECT {_CELL_KEY}, version, value
    FROM (SELECT *, false AS is_put FROM first_info
          UNION ALL FROM complete_puts WHERE family = 'info')
    QUALIFY {_VERSION_DEDUP_FILTER})
SELECT unnest(['created', 'added']) AS stage, *, 'none' AS compression, 1 AS max_versions
FROM first_info
UNION ALL SELECT 'altered', *, 'gzip', 2147483647 FROM later_info
UNION ALL SELECT unnest(['added', 'altered', 'dropped']), *, 'gzip', 2147483647 FROM scores
"""

UPSERTED_CELLS = f"""
WITH {_HISTORY_CTES}
SELECT {_CELL_KEY}, version, value, CASE WHEN is_put THEN 'put' ELSE 'stored' END AS origin
FROM history JOIN cell_families USING (family)
QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY version DESC) <= max_versions
"""

SHEET_OUTCOMES = f"""
WITH {_BASE_CTES},
sheet_cells AS (
    FROM (SELECT row_key, unnest(['info', 'info', 'score', 'score']) AS family,
                 unnest(['student_id', 'class', 'understanding', 'programming']) AS qualifier,
                 version,
                 unnest([student_id, CAST(class AS VARCHAR), CAST(understanding AS VARCHAR),
                         CAST(programming AS VARCHAR)]) AS value,
                 true AS is_put
          FROM student_rows)
    WHERE row_key IS NOT NULL AND value IS NOT NULL)
SELECT {_CELL_KEY}, value, version, CASE WHEN is_put THEN 'sheet' ELSE 'stored' END AS origin
FROM (FROM sheet_cells UNION ALL FROM stored SEMI JOIN sheet_cells USING ({_CELL_KEY}))
QUALIFY {_LATEST_CELL_FILTER}
"""

UNDELETED_CELLS = f"""
WITH {_CALLS_CTES} SELECT {_CELL_KEY}, version, value FROM stored ANTI JOIN deletes USING (row_key)
"""

REPLAYED_CELLS = (
    f"WITH {_HISTORY_CTES} SELECT {_CELL_KEY}, value, version FROM replayed"
)

NET_CHANGES = f"""
WITH {_HISTORY_CTES}
SELECT {_CELL_KEY},
       CASE WHEN l.value IS NULL THEN 'insert' WHEN r.value IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       l.value AS old_value, r.value AS new_value
FROM latest l FULL JOIN replayed r USING ({_CELL_KEY})
WHERE l.value IS DISTINCT FROM r.value
"""

ASSEMBLED_ROWS = f"""
WITH {_BASE_CTES}
SELECT row_key, count(*) AS n_cells, max(version) AS latest_version,
       list(struct_pack(family, qualifier, value) ORDER BY family, qualifier) AS cells
FROM latest GROUP BY row_key
"""

GET_RESULTS = f"""
WITH {_CALLS_CTES} SELECT call_id, {_CELL_KEY}, value, latest.version FROM gets JOIN latest USING (row_key)
"""

GET_RESULTS_AS_OF = f"""
WITH {_HISTORY_CTES}
SELECT call_id, h.row_key, family, qualifier, value, h.version
FROM gets g JOIN history h ON h.row_key = g.row_key AND h.version <= g.version
WHERE NOT EXISTS (
    FROM deletes d WHERE d.row_key = g.row_key AND d.version BETWEEN h.version AND g.version)
QUALIFY row_number() OVER (PARTITION BY call_id, family, qualifier ORDER BY h.version DESC) = 1
"""

VALUE_HISTORY = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY {_CELL_KEY} ORDER BY version)
              - row_number() OVER (PARTITION BY {_CELL_KEY}, value ORDER BY version) AS run
    FROM student_cells)
SELECT {_CELL_KEY}, min(version) AS valid_from,
       lead(min(version)) OVER (PARTITION BY {_CELL_KEY} ORDER BY min(version)) AS valid_to,
       value, count(*) AS n_versions
FROM runs GROUP BY {_CELL_KEY}, value, run
"""

COLUMN_PROFILE = f"""
WITH {_BASE_CTES}
SELECT family, qualifier, family IN (SELECT family FROM cell_families) AS declared,
       count(DISTINCT row_key) AS n_rows,
       n_rows / (SELECT count(DISTINCT row_key) FROM stored) AS fill_share,
       count(*) AS n_versions, count(DISTINCT value) FILTER (version_rank = 1) AS n_values,
       count(*) FILTER (version_rank = 1 AND regexp_full_match(value, '[0-9]+')) AS n_numeric,
       max(strlen(value)) FILTER (version_rank = 1) AS max_bytes
FROM ranked GROUP BY family, qualifier
"""

STUDENT_TABLE = f"WITH {_STUDENTS_CTES} SELECT * FROM students"

CLASS_RANKING = f"""
WITH {_STUDENTS_CTES}
SELECT row_key, class, CAST(understanding AS BIGINT) + programming AS total,
       rank() OVER (PARTITION BY class ORDER BY total DESC) AS class_rank,
       count(*) OVER (PARTITION BY class) AS class_size,
       avg(total) OVER (PARTITION BY class) AS class_avg
FROM students WHERE class <> '' AND total IS NOT NULL
"""

MARK_ESTIMATES = f"""
WITH {_STUDENTS_CTES},
fitted AS (
    SELECT regr_slope(programming, understanding) AS slope,
           regr_intercept(programming, understanding) AS intercept
    FROM students WHERE programming IS NOT NULL HAVING count(DISTINCT understanding) > 1)
SELECT row_key, understanding, programming,
       (SELECT intercept FROM fitted) + (SELECT slope FROM fitted) * understanding AS estimate
FROM students WHERE understanding IS NOT NULL
"""

SERVED_CALLS = f"""
WITH calls AS (
    SELECT DISTINCT call_id, op, {_CELL_KEY}, value,
           coalesce(row_key IS NOT NULL AND (op IN ('get', 'delete') OR op = 'put'
               AND qualifier IS NOT NULL AND value IS NOT NULL
               AND family IN (SELECT family FROM cell_families)), false) AS is_sound
    FROM cell_calls),
sound AS (
    SELECT *, max(call_id) FILTER (op = 'delete') OVER (
        PARTITION BY row_key ORDER BY call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS era
    FROM calls WHERE is_sound),
writes AS (
    SELECT {_CELL_KEY}, value, CAST(call_id AS HUGEINT) AS turn, era FROM sound WHERE op = 'put'
    UNION ALL
    SELECT {_CELL_KEY}, arg_max(value, version), -(1::HUGEINT << 64), NULL
    FROM student_cells SEMI JOIN cell_families USING (family) GROUP BY {_CELL_KEY}),
seen AS (
    SELECT call_id, count(DISTINCT (w.family, w.qualifier)) AS n_cells,
           arg_max(w.value, turn) FILTER (
               op = 'put' AND w.family = c.family AND w.qualifier = c.qualifier) AS old_value
    FROM sound c JOIN writes w
      ON w.row_key = c.row_key AND w.era IS NOT DISTINCT FROM c.era AND turn < call_id
    GROUP BY call_id)
SELECT call_id, op, row_key,
       CASE WHEN NOT is_sound THEN 'refused' WHEN old_value IS NOT NULL THEN 'replaced'
            WHEN op = 'put' THEN 'inserted' WHEN n_cells > 0 THEN 'found' ELSE 'missing'
       END AS outcome,
       old_value, CASE WHEN is_sound THEN coalesce(n_cells, 0) END AS n_cells
FROM calls LEFT JOIN seen USING (call_id)
"""
