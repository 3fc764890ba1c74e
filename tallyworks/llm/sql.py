"""Reference implementations of some corpus jobs in DuckDB SQL.

These brute-force queries define the expected results but are only suitable for small tables.
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50
                   THEN md5(array_to_string(list(word) OVER ahead, ' ')) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_later
    FROM windows
), marked AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda entry: isfinite(entry))) = len(embedding)
      AND len(list_filter(embedding, lambda entry: entry <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE CASE WHEN a.vec_id <> b.vec_id AND len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""
