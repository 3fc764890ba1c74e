"""DuckDB SQL for the index results, run on views of the inputs and written for clarity."""


def _split_words_sql(text_expr: str) -> str:
    return rf"[w FOR w IN regexp_split_to_array({text_expr}, '[ \n\r]') IF w <> '']"


def _split_on_spaces_sql(text_expr: str) -> str:
    return f"""
    CASE WHEN {text_expr} <> '' AND rtrim({text_expr}, ' ') = '' THEN []
         ELSE string_split(rtrim({text_expr}, ' '), ' ') END
    """


def _visible_files_sql(source: str) -> str:
    return f"""
    SELECT path, content, string_split(path, '/')[-1] AS file_name,
           string_split(file_name, '.')[1] AS doc_id, {_split_words_sql("content")} AS words
    FROM {source} WHERE NOT regexp_matches(path, '(^|/)[_.]')
    """


def _term_frequencies_sql(words_expr: str, source: str) -> str:
    return f"""
    SELECT word, doc_id, count(*) AS tf
    FROM (SELECT doc_id, unnest({words_expr}) AS word FROM {source}) GROUP BY ALL
    """


def _index_line_sql(entry_expr: str) -> str:
    return f"""'"' || word || '":{{' || string_agg({entry_expr}, ', ' ORDER BY doc_id) || '}}'"""


_FILES_CTES = f"files AS ({_visible_files_sql('text_files')}), filled AS (FROM files WHERE content <> '')"

_POSTINGS_CTES = (
    f"{_FILES_CTES}, postings AS ({_term_frequencies_sql('words', 'files')})"
)

_LINES_CTES = rf"""
{_FILES_CTES},
cut AS (SELECT *, regexp_split_to_array(content, '\r\n|\n|\r') AS parts FROM filled),
lines AS (
    SELECT path, doc_id, unnest(CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END) AS line
    FROM cut),
line_postings AS ({_term_frequencies_sql(_split_on_spaces_sql("line"), "lines")}),
flat AS (SELECT doc_id, replace(content, chr(10), ' ') AS line FROM filled),
file_postings AS ({_term_frequencies_sql(_split_on_spaces_sql("line"), "flat")})
"""

_POSITIONS_CTES = f"""
{_FILES_CTES},
places AS (SELECT path, unnest(words) AS word, unnest(range(len(words))) AS position FROM files)
"""

_CHANGES_CTES = f"""
{_POSTINGS_CTES},
last_changes AS (
    SELECT path, content FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY change_id DESC) = 1),
new_tree AS (
    SELECT path, content FROM text_files ANTI JOIN last_changes USING (path)
    UNION ALL FROM last_changes WHERE content IS NOT NULL),
new_files AS ({_visible_files_sql("new_tree")}),
new_postings AS ({_term_frequencies_sql("words", "new_files")})
"""

_SEARCHES_CTE = f"searches AS (SELECT search_id, {_split_words_sql('terms')} AS wanted FROM saved_searches)"

_POSTING_TEXT = "'(' || doc_id || ',' || tf || ')'"

_POSTING_LIST = "list(struct_pack(doc_id, tf) ORDER BY doc_id) AS postings"

TREE_LINES = f"WITH {_LINES_CTES} SELECT path, line FROM lines"

TREE_FILES = f"WITH {_FILES_CTES} SELECT path, content FROM filled"

DOCUMENT_IDS = f"WITH {_FILES_CTES} SELECT path, doc_id FROM files"

SINGLE_LINE_FILES = (
    "SELECT path, replace(content, chr(10), ' ') AS content FROM text_files"
)

WORDS_WITH_DOCUMENTS = f"""
WITH {_FILES_CTES} SELECT path, [struct_pack(word := w, doc_id) FOR w IN words] AS words FROM files
"""

LINE_TOKENS = f"WITH {_LINES_CTES} SELECT doc_id, unnest({_split_on_spaces_sql('line')}) AS word FROM lines"

LINE_POSTINGS = f"WITH {_LINES_CTES} SELECT * FROM line_postings"

NESTED_POSTINGS = f"""
WITH {_LINES_CTES} SELECT word, struct_pack(doc_id, tf) AS posting FROM line_postings
"""

FORMATTED_POSTINGS = (
    f"WITH {_LINES_CTES} SELECT word, {_POSTING_TEXT} AS posting FROM line_postings"
)

LINE_POSTING_LISTS = (
    f"WITH {_LINES_CTES} SELECT word, {_POSTING_LIST} FROM line_postings GROUP BY word"
)

POSTINGS_AS_TEXT = f"""
WITH {_LINES_CTES}
SELECT word, string_agg({_POSTING_TEXT}, ', ' ORDER BY doc_id) AS entries
FROM line_postings GROUP BY word
"""

LINE_AND_FILE_POSTINGS = f"""
WITH {_LINES_CTES}
SELECT 'lines' AS corpus, * FROM line_postings UNION ALL SELECT 'whole_files', * FROM file_postings
"""

WHOLE_FILE_INDEX = f"""
WITH {_LINES_CTES} SELECT word, {_index_line_sql(_POSTING_TEXT)} AS line FROM file_postings GROUP BY word
"""

LINE_INDEX = f"""
WITH {_LINES_CTES} SELECT word, {_index_line_sql(_POSTING_TEXT)} AS line FROM line_postings GROUP BY word
"""

DOCUMENT_INDEX = f"""
WITH {_LINES_CTES}
SELECT word, count(*) AS n_docs, {_index_line_sql("doc_id")} AS line FROM line_postings GROUP BY word
"""

FILE_MANIFEST = f"""
WITH {_FILES_CTES}
SELECT path, file_name, doc_id, strlen(content) AS n_bytes,
       count(*) OVER (PARTITION BY doc_id) AS n_sharing
FROM filled
"""

POSTINGS = f"WITH {_POSTINGS_CTES} SELECT * FROM postings"

POSTING_LISTS = f"""
WITH {_POSTINGS_CTES}
SELECT word, count(*) AS n_docs, CAST(sum(tf) AS BIGINT) AS total_tf, {_POSTING_LIST}
FROM postings GROUP BY word
"""

COMBINED_CORPUS_POSTINGS = f"""
WITH {_POSTINGS_CTES},
texts AS (SELECT CAST(doc_id AS VARCHAR) AS doc_id, text FROM documents)
SELECT 'files' AS corpus, * FROM postings
UNION ALL SELECT 'documents', * FROM ({_term_frequencies_sql(_split_words_sql("text"), "texts")})
"""

FOLDED_TERMS = rf"""
WITH {_FILES_CTES}
SELECT lower(form) AS term, doc_id, count(*) AS tf, count(DISTINCT form) AS n_forms
FROM (SELECT doc_id, unnest(regexp_extract_all(content, '[\pL\pM\pN]+')) AS form FROM files)
GROUP BY ALL
"""

WORD_POSITIONS = f"""
WITH {_POSITIONS_CTES}
SELECT word, path, count(*) AS tf, list(position ORDER BY position) AS positions
FROM places GROUP BY ALL
"""

VOCABULARY = f"""
WITH {_POSTINGS_CTES},
counted AS (
    SELECT word, CAST(sum(tf) AS BIGINT) AS total_tf, count(*) AS n_docs
    FROM postings GROUP BY word)
SELECT *, row_number() OVER ranking AS word_rank,
       sum(total_tf) OVER ranking / sum(total_tf) OVER () AS coverage
FROM counted WINDOW ranking AS (ORDER BY total_tf DESC, word)
"""

UPDATED_POSTINGS = f"WITH {_CHANGES_CTES} SELECT * FROM new_postings"

CHANGED_POSTINGS = f"""
WITH {_CHANGES_CTES}
SELECT word, doc_id, coalesce(p.tf, 0) AS old_tf, coalesce(n.tf, 0) AS new_tf
FROM postings p FULL JOIN new_postings n USING (word, doc_id) WHERE old_tf <> new_tf
"""

READABLE_POSTINGS = rf"""
WITH {_POSTINGS_CTES}
SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc_id) AS slot
FROM postings WHERE NOT regexp_matches(doc_id, '[{{\n\r]|\), \(')
"""

ALL_WORD_MATCHES = f"""
WITH {_POSTINGS_CTES}, {_SEARCHES_CTE},
asked AS (
    SELECT search_id, list_unique(wanted) AS n_wanted, unnest(list_distinct(wanted)) AS word
    FROM searches)
SELECT search_id, doc_id, CAST(sum(tf) AS BIGINT) AS total_tf
FROM asked JOIN postings USING (word)
GROUP BY search_id, doc_id, n_wanted HAVING count(*) = n_wanted
"""

PHRASE_MATCHES = f"""
WITH {_POSITIONS_CTES}, {_SEARCHES_CTE},
asked AS (
    SELECT search_id, len(wanted) AS n_wanted, unnest(wanted) AS word,
           unnest(range(len(wanted))) AS place
    FROM searches),
matches AS (
    SELECT search_id, path, position - place AS start
    FROM asked JOIN places USING (word)
    GROUP BY search_id, path, start, n_wanted HAVING count(*) = n_wanted)
SELECT search_id, path, count(*) AS n_matches, min(start) AS first_position
FROM matches GROUP BY ALL
"""

RANKED_DOCUMENTS = f"""
WITH {_POSTINGS_CTES}, {_SEARCHES_CTE},
lengths AS (
    SELECT doc_id, sum(tf) AS dl, count(*) OVER () AS n, avg(sum(tf)) OVER () AS avgdl
    FROM postings GROUP BY doc_id),
scored AS (
    SELECT search_id, doc_id, CAST(count(*) AS INT) AS n_matched,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (SELECT search_id, unnest(list_distinct(wanted)) AS word FROM searches)
    JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM postings) USING (word)
    JOIN lengths USING (doc_id)
    GROUP BY ALL)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id) AS INT)
           AS place,
       doc_id, n_matched, score
FROM scored QUALIFY place <= 10
"""

COMPLETIONS = f"""
WITH {_POSTINGS_CTES},
starts AS (
    SELECT word, n_docs, unnest(list_distinct([left(word, n) FOR n IN [1, 2, 3, 4]])) AS prefix
    FROM (SELECT word, count(*) AS n_docs FROM postings GROUP BY word))
SELECT prefix,
       CAST(row_number() OVER (PARTITION BY prefix ORDER BY n_docs DESC, word) AS INT) AS place,
       word, n_docs
FROM starts QUALIFY place <= 5
"""

KEYWORDS = f"""
WITH {_POSTINGS_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_docs,
           (SELECT count(DISTINCT doc_id) FROM postings) AS n
    FROM postings),
weighted AS (SELECT *, tf * ln(n / n_docs) AS weight FROM counted WHERE n_docs < n)
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, word) AS INT)
           AS place,
       word, tf, n_docs, weight
FROM weighted QUALIFY place <= 5
"""

FILE_AND_PATTERN_INDEXES = rf"""
WITH {_FILES_CTES},
flat AS (SELECT path, doc_id, replace(content, chr(10), ' ') AS line FROM filled),
single AS (FROM flat WHERE path = (SELECT min(path) FROM flat)),
matched AS (FROM flat WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*\.txt')),
postings AS (
    SELECT 'file' AS input, * FROM ({_term_frequencies_sql(_split_on_spaces_sql("line"), "single")})
    UNION ALL SELECT 'pattern', * FROM ({_term_frequencies_sql(_split_on_spaces_sql("line"), "matched")}))
SELECT input, word, {_index_line_sql(_POSTING_TEXT)} AS line FROM postings GROUP BY input, word
"""

DOCUMENT_COSINES = f"""
WITH {_POSTINGS_CTES},
weights AS (
    SELECT word, doc_id, tf * ln((SELECT count(DISTINCT doc_id) FROM postings)
                                 / count(*) OVER (PARTITION BY word)) AS weight
    FROM postings),
units AS (
    SELECT word, doc_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS weight
    FROM weights WHERE weight > 0)
SELECT a.doc_id, b.doc_id AS other_id, sum(a.weight * b.weight) AS similarity
FROM units a JOIN units b USING (word) WHERE a.doc_id <> b.doc_id GROUP BY ALL
"""
