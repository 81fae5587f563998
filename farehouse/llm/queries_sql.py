"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""


def _components_sql(id_col: str, table: str) -> str:
    """Build CTEs for each id's component (minimum reachable id) and link count from symmetric ``links(one, other)``."""
    return f"""
    reach(id, other) AS (
        SELECT {id_col}, {id_col} FROM {table}
        UNION SELECT id, links.other FROM reach JOIN links ON reach.other = links.one
    ),
    classes AS (
        SELECT id AS {id_col}, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = id) AS n_links
        FROM reach GROUP BY id
    )"""


EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id
            AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
    ),
    {_components_sql("vec_id", "embeddings")}
SELECT vec_id, n_links, component_id, vec_id = component_id AS kept FROM classes
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE
    words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
        FROM words WHERE len(w) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s) WHERE a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
    ),
    {_components_sql("doc_id", "documents")}
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, n_links
FROM classes LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
"""
