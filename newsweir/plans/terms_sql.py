"""DuckDB SQL equivalents of the results of ``newsweir.plans.terms``."""

from newsweir.plans import shared_sql as shared

_TERMS = shared.term_occurrences("posts", "post_no, subreddit")

POST_CLEAN_TEXT = f"""
SELECT post_no, id, coalesce(array_to_string({shared.tokenize()}, ' '), '') AS cleaned_text FROM posts
"""

POST_TERMS = f"""
SELECT post_no, len({shared.tokenize()})::INTEGER AS word_count, coalesce(listed, []) AS terms
FROM posts
LEFT JOIN (SELECT post_no, list(term ORDER BY position) AS listed FROM {_TERMS} GROUP BY post_no)
    USING (post_no)
WHERE text IS NOT NULL
"""

TERM_IDF = f"""
SELECT *, {shared.idf("df")} AS idf
FROM (
    SELECT term, count(*) AS occurrences, count(DISTINCT post_no) AS df
    FROM {_TERMS} GROUP BY term)
"""

POST_HASHED_TFIDF = f"""
SELECT post_no, bucket, term_count, term_count * {shared.idf("df")} AS weight
FROM (
    SELECT post_no, bucket, count(*) AS term_count, count(*) OVER (PARTITION BY bucket) AS df
    FROM {shared.with_bucket(_TERMS)} GROUP BY post_no, bucket)
"""

POST_TERM_TFIDF = f"""
SELECT post_no, term, count(*) AS term_count, count(*) * idf AS weight
FROM {_TERMS} JOIN ({TERM_IDF}) USING (term) GROUP BY post_no, term, idf
"""

SUBREDDIT_TOP_TERMS = f"""
SELECT subreddit,
    row_number() OVER (
        PARTITION BY subreddit ORDER BY round(weight, 6) DESC, term)::INTEGER AS place,
    term, occurrences, weight
FROM (
    SELECT subreddit, term, count(*) AS occurrences, count(*) * idf AS weight
    FROM {_TERMS} JOIN ({TERM_IDF}) USING (term) GROUP BY subreddit, term, idf)
WHERE weight > 0 QUALIFY place <= 10
"""

HASH_BUCKET_WORDS = f"""
SELECT bucket, count(*) AS distinct_terms, sum(n)::BIGINT AS occurrences,
    list(term ORDER BY n DESC, term)[1:3] AS top_terms, max(n) / sum(n) AS top_share
FROM {shared.with_bucket(f"(SELECT term, count(*) AS n FROM {_TERMS} GROUP BY term)")}
GROUP BY bucket
"""

STORED_TOPIC_WORDS_DECODE = f"""
WITH pieces AS (
    SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT id, string_split(topic_words, ',') AS parts FROM stored_topics)),
readable AS (
    SELECT id,
        string_agg(coalesce(top_terms[1], 'unknown'), ',' ORDER BY position) AS readable_words
    FROM pieces LEFT JOIN ({HASH_BUCKET_WORDS}) ON piece = bucket::VARCHAR GROUP BY id)
SELECT post_id, topic_id, readable_words FROM stored_topics LEFT JOIN readable USING (id)
"""
