"""DuckDB reference queries for ``newsweir.plans.stored``."""

_ENTITIES = (
    "(FROM stored_entities WHERE entity_text IS NOT NULL AND entity_label IS NOT NULL)"
)
_NAMED = f"(SELECT DISTINCT post_id, entity_text, entity_label FROM {_ENTITIES})"

TOPIC_POST_COUNTS = """
SELECT topic_id, count(*) AS posts, count(*) / (SELECT count(*) FROM stored_topics) AS share,
    count(DISTINCT subreddit) AS subreddits, count(DISTINCT topic_words) AS word_lists,
    first(topic_words ORDER BY topic_words IS NULL, uses DESC, topic_words) AS top_words,
    max(processed_at) AS last_processed_at
FROM (SELECT *, count(*) OVER (PARTITION BY topic_id, topic_words) AS uses FROM stored_topics)
GROUP BY topic_id
"""

SUBREDDIT_TOPIC_COUNTS = """
SELECT subreddit, topic_id, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY count(*) DESC, topic_id NULLS LAST)::INTEGER AS place
FROM stored_topics GROUP BY subreddit, topic_id
"""

STORED_TOPIC_LINEAGES = """
WITH RECURSIVE topics AS MATERIALIZED (
    SELECT topic_words, string_split(topic_words, ',') AS pieces, count(*) AS posts
    FROM stored_topics WHERE len(pieces) = 6 AND list_unique(pieces) = 6 GROUP BY topic_words),
links AS MATERIALIZED (
    SELECT a.topic_words AS here, b.topic_words AS there
    FROM topics AS a JOIN topics AS b ON len(list_intersect(a.pieces, b.pieces)) >= 4),
reached AS (
    SELECT topic_words, topic_words AS other FROM topics
    UNION
    SELECT topic_words, there FROM reached JOIN links ON here = other)
SELECT topic_words, lineage, count(*) OVER (PARTITION BY lineage) AS lineage_topics,
    sum(posts) OVER (PARTITION BY lineage)::BIGINT AS lineage_posts
FROM topics JOIN (SELECT topic_words, min(other) AS lineage FROM reached GROUP BY topic_words)
    USING (topic_words)
"""

TOP_ENTITIES_BY_LABEL = f"""
SELECT entity_label,
    row_number() OVER (
        PARTITION BY entity_label ORDER BY count(*) DESC, entity_text)::INTEGER AS place,
    entity_text, count(*) AS mentions, count(DISTINCT post_id) AS posts
FROM {_ENTITIES} GROUP BY entity_label, entity_text QUALIFY place <= 10
"""

TOP_ENTITIES_BY_SUBREDDIT = f"""
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY count(*) DESC, entity_text, entity_label)::INTEGER AS place,
    entity_text, entity_label, count(*) AS posts, count(*) / any_value(forum_posts) AS share
FROM {_NAMED}
JOIN (SELECT *, count(*) OVER (PARTITION BY subreddit) AS forum_posts FROM stored_topics)
    USING (post_id)
GROUP BY subreddit, entity_text, entity_label QUALIFY place <= 10
"""

TOP_ENTITIES_BY_TOPIC = f"""
SELECT topic_id, topic_words,
    row_number() OVER (
        PARTITION BY topic_id, topic_words ORDER BY count(*) DESC, entity_text, entity_label
    )::INTEGER AS place,
    entity_text, entity_label, count(*) AS posts
FROM {_NAMED} JOIN stored_topics USING (post_id)
WHERE topic_id IS NOT NULL AND topic_words IS NOT NULL
GROUP BY topic_id, topic_words, entity_text, entity_label QUALIFY place <= 5
"""

LATEST_ENTITIES = """
SELECT entity_label,
    row_number() OVER (
        PARTITION BY entity_label ORDER BY e.processed_at DESC, e.id DESC)::INTEGER AS place,
    e.id, post_id, entity_text, e.processed_at, subreddit, topic_id
FROM stored_entities AS e LEFT JOIN stored_topics USING (post_id)
WHERE entity_label IS NOT NULL AND e.processed_at IS NOT NULL QUALIFY place <= 10
"""

POST_ENTITY_PROFILES = """
WITH named AS (
    SELECT post_id, sum(mentions) AS all_rows,
        list(struct_pack(entity_text, entity_label, mentions) ORDER BY entity_label, entity_text)
            FILTER (entity_text IS NOT NULL AND entity_label IS NOT NULL) AS listed
    FROM (
        SELECT post_id, entity_text, entity_label, count(*) AS mentions
        FROM stored_entities GROUP BY ALL)
    GROUP BY post_id)
SELECT post_id, id IS NOT NULL AS has_topic, subreddit, topic_id, topic_words,
    coalesce(all_rows, 0)::BIGINT AS mention_rows, coalesce(listed, []) AS entities
FROM stored_topics FULL JOIN named USING (post_id)
"""

ENTITY_CO_MENTIONS = f"""
WITH named AS (SELECT *, count(*) OVER (PARTITION BY entity_text, entity_label) AS n FROM {_NAMED})
SELECT a.entity_text AS text_a, a.entity_label AS label_a,
    b.entity_text AS text_b, b.entity_label AS label_b,
    count(*) AS posts, count(*) / (any_value(a.n + b.n) - count(*)) AS jaccard
FROM named AS a JOIN named AS b USING (post_id)
WHERE [a.entity_text, a.entity_label] < [b.entity_text, b.entity_label]
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

ENTITY_DAILY_TREND = f"""
WITH days AS (
    SELECT entity_text, entity_label, day, count(*) AS posts
    FROM (
        SELECT entity_text, entity_label, post_id, min(processed_at)::DATE AS day
        FROM {_ENTITIES} WHERE processed_at IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT today.*, coalesce(sum(earlier.posts), 0)::BIGINT AS previous_week,
    7 * today.posts / sum(earlier.posts) AS lift
FROM days AS today LEFT JOIN days AS earlier
    ON earlier.entity_text = today.entity_text AND earlier.entity_label = today.entity_label
    AND earlier.day BETWEEN today.day - 7 AND today.day - 1
GROUP BY 1, 2, 3, 4
"""

ENTITY_DICTIONARY_GAPS = f"""
SELECT entity_text, entity_label, count(*) AS mentions, count(DISTINCT post_id) AS posts,
    coalesce(entity_text IN (SELECT entity_text FROM entity_names), false) AS name_is_listed
FROM {_ENTITIES} ANTI JOIN entity_names USING (entity_text, entity_label)
GROUP BY entity_text, entity_label
"""

STORED_ENTITIES_REPLAY_CLEANUP = """
FROM stored_entities
QUALIFY processed_at IS NULL
    OR processed_at = min(processed_at) OVER (PARTITION BY post_id, entity_text, entity_label)
"""

STORED_TABLES_RECONCILE = """
WITH named AS (
    SELECT post_id, min(processed_at) AS entity_time, count(DISTINCT processed_at) AS writes
    FROM stored_entities GROUP BY post_id)
SELECT coalesce(entity_time, processed_at)::DATE AS day, count(*) AS posts,
    count(*) FILTER (id IS NOT NULL AND writes IS NOT NULL) AS in_both,
    count(*) FILTER (writes IS NULL) AS topic_only, count(*) FILTER (id IS NULL) AS entities_only,
    count(*) FILTER (writes >= 2) AS replayed,
    avg(epoch_us(processed_at) - epoch_us(entity_time)) / 1000000 AS mean_wait_seconds
FROM stored_topics FULL JOIN named USING (post_id) GROUP BY 1
"""

POST_LOOKUP_JOB = """
WITH stored AS (
    SELECT post_id, 'topics' AS source, id, processed_at, subreddit, topic_id, topic_words
    FROM stored_topics
    UNION ALL BY NAME
    SELECT *, 'entities' AS source FROM stored_entities),
request AS (
    SELECT post_id
    FROM (SELECT source, id, post_id FROM stored UNION ALL SELECT 'posts', post_no, id FROM posts)
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY id) <= 10
        OR row_number() OVER (PARTITION BY source ORDER BY id DESC) <= 10)
SELECT * REPLACE (coalesce(source, 'none') AS source)
FROM (SELECT DISTINCT post_id FROM request WHERE post_id NOTNULL) LEFT JOIN stored USING (post_id)
"""
