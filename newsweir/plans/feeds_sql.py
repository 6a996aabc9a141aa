"""DuckDB SQL equivalents of the queries in ``newsweir.plans.feeds``."""

from newsweir.plans import shared_sql as shared

_FEEDS = """(
    SELECT 'post' AS feed, * FROM post_messages UNION ALL SELECT 'story', * FROM story_messages)"""
_SCORE = shared.json_integer("score", "INTEGER")
_TEXT_KEYS = ("id", "subreddit", "title", "selftext", "text", "ingested_at")

POST_MESSAGES_DECODE = f"""
SELECT message_id, id, subreddit, title, selftext, {_SCORE} AS score, text, ingested_at
FROM {shared.decode_json_objects("post_messages", *_TEXT_KEYS)}
WHERE text IS NOT NULL
"""

POST_MESSAGES_QUARANTINE = f"""
SELECT message_id, payload,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN json_extract_string(body, 'text') IS NULL THEN 'no_text'
        WHEN json_extract_string(body, 'id') IS NULL THEN 'no_id'
        WHEN length(json_extract_string(body, 'id')) > 20 THEN 'id_too_long'
        WHEN length(json_extract_string(body, 'subreddit')) > 100 THEN 'subreddit_too_long'
    END AS reason
FROM {shared.with_json_body("post_messages")} WHERE reason IS NOT NULL
"""

STORY_AND_POST_FEEDS_MERGE = f"""
SELECT id, feed, message_id, subreddit, title, text, {_SCORE} AS score,
    count(*) OVER (PARTITION BY id) AS copies
FROM {shared.decode_json_objects(_FEEDS, "id", "subreddit", "title", "text")}
WHERE id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, feed, message_id) = 1
"""

MESSAGE_OFFSET_GAPS = f"""
SELECT feed, log_partition,
    lag(log_offset) OVER (PARTITION BY feed, log_partition ORDER BY log_offset, arrived_at) + 1
        AS first_missing,
    log_offset - 1 AS last_missing, log_offset - first_missing AS missing, arrived_at AS resumed_at
FROM {_FEEDS} QUALIFY missing > 0
"""

MESSAGE_FIELD_DRIFT = f"""
WITH counted AS (
    SELECT feed, body, count(*) OVER (PARTITION BY feed) AS total FROM {shared.decode_json_objects(_FEEDS)}),
members AS (SELECT *, unnest(list_distinct(json_keys(body))) AS field FROM counted),
typed AS (
    SELECT *, json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM members)
SELECT feed, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages, count(*) / any_value(total) AS share,
    field IN ('id', 'subreddit', 'title', 'selftext', 'score', 'text', 'ingested_at') AS expected
FROM typed GROUP BY 1, 2, 3
"""

POST_INTERVAL_COUNTS = f"""
SELECT *, sum(posts) OVER (ORDER BY interval_start)::BIGINT AS posts_so_far
FROM (
    SELECT time_bucket(INTERVAL 30 SECOND, arrived_at) AS interval_start, count(*) AS messages,
        count(json_extract_string(body, 'text')) AS posts
    FROM {shared.with_json_body("post_messages")} GROUP BY 1)
WHERE posts > 0
"""

TOPIC_TRAINING_SETS = """
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT post_no, count(*) OVER (ORDER BY time_bucket(INTERVAL 30 SECOND, arrived_at)) AS so_far
    FROM posts WHERE text IS NOT NULL),
sets AS (
    SELECT 1::BIGINT AS set_no, 0::BIGINT AS earlier
    UNION ALL
    SELECT set_no + 1, (SELECT min(so_far) FROM documents WHERE so_far >= earlier + 50)
    FROM sets WHERE earlier + 50 <= (SELECT count(*) FROM documents))
SELECT post_no, set_no, count(*) OVER (PARTITION BY set_no) AS set_size, set_size >= 50 AS ready
FROM documents ASOF JOIN sets ON so_far > earlier
"""

NEWEST_STORIES = """
SELECT row_number() OVER (ORDER BY time DESC NULLS LAST, story_id DESC)::INTEGER AS place, *
FROM (
    SELECT story_id, story.* FROM story_listings WHERE story IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at, poll_id, list_rank) = 1)
QUALIFY place <= 10
"""

LISTING_MISSED_STORIES = f"""
SELECT story_id, if(bool_or(list_rank BETWEEN 1 AND 10), 'fetch_failed', 'below_cutoff') AS reason,
    count(DISTINCT poll_id) AS polls, min(list_rank) AS best_rank, min(polled_at) AS first_listed_at
FROM story_listings ANTI JOIN {shared.PUBLISHED_ENTRIES} USING (story_id) GROUP BY story_id
"""
