"""DuckDB reference implementations of the named queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
    FROM components q JOIN components c USING (place)
    WHERE q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

WARC_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""
