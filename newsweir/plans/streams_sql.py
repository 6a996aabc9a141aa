"""DuckDB SQL batch equivalents of the final results of ``newsweir.plans.streams``."""

from newsweir.plans import shared_sql as shared

_ARTICLES = shared.with_sentiment(shared.decode_json_objects("story_messages", "title"))
_STORIES = f"(FROM {shared.decode_json_objects('story_messages', 'id', 'title', 'url')} WHERE id IS NOT NULL)"
_STREAMED_TERMS = shared.term_occurrences(shared.STREAMED_POSTS, "message_id")

STORY_PUBLISH_JOB = f"""
SELECT story_id AS id, title, url, score, time AS timestamp, title AS text
FROM {shared.PUBLISHED_ENTRIES}
"""

STORY_CSV_ARCHIVE_JOB = f"""
SELECT coalesce(title, '') AS title, coalesce(url, '') AS url, coalesce(time, '') AS time
FROM {shared.decode_json_objects("story_messages", "title", "url", "time")}
"""

STORY_ARCHIVE_LABELLING_JOB = f"""
SELECT nullif(title, '') AS title, nullif(url, '') AS url, nullif(time, '') AS time,
    nullif(clean_title, '') AS clean_title, sentiment,
    if(arrived_at < TIMESTAMPTZ '2025-03-17 00:00:00+00', 1, 2) AS run_no
FROM {shared.with_sentiment(shared.decode_json_objects("story_messages", "title", "url", "time"))}
"""

STORY_LATEST_UPSERT = """
SELECT story_id, story.*, min(polled_at) OVER (PARTITION BY story_id) AS first_seen_at,
    polled_at AS last_seen_at
FROM story_listings WHERE story IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC, list_rank DESC) = 1
"""

STREAM_STORY_DEDUP = f"""
SELECT id, message_id, arrived_at, title, url FROM {_STORIES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1
"""

STREAM_STORY_DEDUP_HORIZON = f"""
WITH RECURSIVE stories AS MATERIALIZED (
    SELECT message_id, id, arrived_at, title, url FROM {_STORIES}),
passed AS (
    (FROM stories QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1)
    UNION ALL
    (SELECT s.* FROM passed AS p JOIN stories AS s
        ON s.id = p.id AND s.arrived_at >= p.arrived_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.arrived_at, s.message_id) = 1))
FROM passed
"""

STREAM_HEADLINE_LABELS = f"FROM {shared.LABELLED_LINES}"

STREAM_SENTIMENT_METRICS = f"FROM {shared.totals(_ARTICLES)}"

STREAM_TOP_KEYWORDS = f"""
SELECT
    row_number() OVER (
        ORDER BY count(*) DESC, min(row(arrived_at, message_id, position)))::INTEGER AS place,
    keyword, count(*) AS occurrences
FROM {shared.keyword_occurrences(_ARTICLES)} GROUP BY keyword QUALIFY place <= 10
"""

STREAM_HOURLY_SENTIMENT = f"""
WITH stated AS (
    SELECT sentiment, arrived_at, list_filter(
        [{shared.json_integer("timestamp", "BIGINT")}, {shared.json_integer("time", "BIGINT")}],
        lambda seconds: seconds BETWEEN 0 AND 9999999999)[1] AS seconds
    FROM {_ARTICLES})
SELECT date_trunc('hour', coalesce(to_timestamp(seconds), arrived_at)) AS hour_start, sentiment,
    count(*) AS articles,
    count(*) FILTER (arrived_at > to_timestamp(seconds) + INTERVAL 1 HOUR) AS late
FROM stated GROUP BY 1, 2
"""

STREAM_SEARCH_ALERTS = f"""
WITH usable AS MATERIALIZED (
    FROM feed_searches WHERE keyword <> '' AND try(regexp_matches('', keyword)) IS NOT NULL)
SELECT search_id, message_id, title, a.sentiment FROM usable AS s JOIN {_ARTICLES} AS a
    ON s.sentiment IN ('All', a.sentiment) AND regexp_matches(title, keyword, 'i')
"""

POST_ENTITIES_STREAM_JOB = f"""
WITH accepted AS (
    FROM {shared.STREAMED_POSTS} WHERE length(id) <= 20 AND coalesce(length(subreddit), 0) <= 100)
SELECT post_id, entity_text, entity_label, false AS added FROM stored_entities
UNION ALL
SELECT id, entity_text, entity_label, true
FROM {shared.mentions("accepted", "message_id")} JOIN accepted USING (message_id)
WHERE NOT contains(entity_text, '::')
"""

POST_STREAM_BATCH_FIGURES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT message_id, 1 + (arrived_at >= TIMESTAMPTZ '2025-03-03 03:00:00+00')::INTEGER
        + (arrived_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00')::INTEGER
        + (arrived_at >= TIMESTAMPTZ '2025-03-30 22:00:00+00')::INTEGER AS batch_no
    FROM post_messages),
admitted AS MATERIALIZED (
    SELECT message_id, batch_no, id, text
    FROM {shared.STREAMED_POSTS} JOIN numbered USING (message_id)
    WHERE length(id) <= 20 AND coalesce(length(subreddit), 0) <= 100),
named AS MATERIALIZED (
    SELECT batch_no FROM {shared.mentions("admitted", "message_id")}
    JOIN admitted USING (message_id) WHERE NOT contains(entity_text, '::')),
new_ids AS MATERIALIZED (
    SELECT min(batch_no) AS batch_no FROM admitted
    WHERE id NOT IN (SELECT post_id FROM stored_topics) GROUP BY id),
sizes AS MATERIALIZED (
    SELECT n::INTEGER AS batch_no,
        (SELECT count(*) FROM numbered WHERE numbered.batch_no = n) AS messages,
        (SELECT count(*) FROM admitted WHERE admitted.batch_no = n) AS accepted,
        (SELECT count(*) FROM named WHERE named.batch_no = n) AS entity_rows,
        (SELECT count(*) FROM new_ids WHERE new_ids.batch_no = n) AS unseen
    FROM range(1, 5) AS numbers(n)),
gathered(batch_no, held, held_unseen) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT s.batch_no, accepted + if(held < 50, held, 0), unseen + if(held < 50, held_unseen, 0)
    FROM gathered AS g JOIN sizes AS s ON s.batch_no = g.batch_no + 1)
SELECT batch_no, messages, accepted, messages - accepted AS rejected, entity_rows,
    if(held < 50, 0, held) AS trained_on, if(held < 50, 0, held_unseen) AS topic_rows,
    if(held < 50, held, 0) AS waiting
FROM sizes JOIN gathered USING (batch_no) WHERE messages > 0
"""

POST_STREAM_RESTART = f"""
SELECT message_id, id, subreddit,
    coalesce(array_to_string({shared.tokenize()}, ' '), '') AS cleaned_text
FROM {shared.STREAMED_POSTS}
"""

STREAM_START_AT_LATEST = f"""
SELECT message_id, log_partition, log_offset, id FROM {shared.STREAMED_POSTS} AS post
WHERE NOT EXISTS (
    FROM post_messages AS early
    WHERE early.log_partition = post.log_partition AND early.log_offset >= post.log_offset
        AND early.arrived_at < TIMESTAMPTZ '2025-03-17 00:00:00+00')
"""

STREAM_ENTITY_WINDOWS = f"""
SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(back) AS window_start,
    entity_text, entity_label, count(*) AS mentions, count(DISTINCT post_no) AS posts
FROM (
    SELECT *, unnest([0, 6, 12, 18]) AS back
    FROM {shared.mentions("posts", "post_no")} JOIN posts USING (post_no))
GROUP BY 1, 2, 3
"""

STREAM_TERM_IDF = f"""
SELECT *, {shared.idf("df", shared.STREAMED_POSTS)} AS idf
FROM (SELECT term, count(DISTINCT message_id) AS df FROM {_STREAMED_TERMS} GROUP BY term)
"""

STREAM_TFIDF_SCORING = f"""
WITH archive AS (
    SELECT bucket, count(DISTINCT post_no) AS df
    FROM {shared.with_bucket(shared.term_occurrences("posts", "post_no"))} GROUP BY bucket),
streamed AS (
    SELECT message_id, bucket, count(*) AS term_count
    FROM {shared.with_bucket(_STREAMED_TERMS)} GROUP BY ALL)
SELECT message_id, bucket, term_count, term_count * {shared.idf("df")} AS weight
FROM streamed LEFT JOIN archive USING (bucket)
"""
