"""Brute-force DuckDB SQL reference implementations of some corpus queries, used by tests to verify their results."""

_COSINES_CTE = """
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
cosines AS (
    SELECT a.vec_id AS id, b.vec_id AS other, list_cosine_similarity(a.v, b.v) AS score
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id
)"""

_COMPONENTS_CTE = """
reached (id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS first FROM reached GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE {_COSINES_CTE},
links AS (SELECT id, other FROM cosines WHERE score >= 0.95),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(first, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

EXACT_NEAREST_EMBEDDINGS = f"""
WITH {_COSINES_CTE}
SELECT id AS query_id, (row_number() OVER (PARTITION BY id ORDER BY score DESC, other))::INT AS rank,
       other AS vec_id, score
FROM cosines
WHERE id % 50 = 0
QUALIFY rank <= 5
"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       coalesce(first, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN components ON id = doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
