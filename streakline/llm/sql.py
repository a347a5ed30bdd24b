"""Reference DuckDB SQL for the near-duplicate queries, using brute-force pairwise comparison."""

# Connected components: label each id in ``links`` with the smallest id reachable from it.
_COMPONENTS_CTE = """reached(id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON a = other
),
components AS (SELECT id, min(other) AS least FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next FROM worded
    )
    WHERE next IS NOT NULL OR n = 1
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sets x JOIN sets y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    coalesce(least, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents d LEFT JOIN components ON id = doc_id"""

NEAR_DUPLICATE_VECTORS_SQL = f"""WITH RECURSIVE
measured AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN v])) AS norm
    FROM embeddings WHERE list_count(embedding) = len(embedding)
),
usable AS (SELECT * FROM measured WHERE norm > 0 AND isfinite(norm)),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND CASE WHEN len(x.v) = len(y.v)
        THEN list_dot_product(x.v, y.v) / (x.norm * y.norm) END >= 0.98
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(least, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id"""
