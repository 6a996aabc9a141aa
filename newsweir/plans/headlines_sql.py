"""DuckDB reference queries for ``newsweir.plans.headlines``."""

from newsweir.plans import shared_sql as shared

_ARTICLES = shared.with_sentiment("headlines")
_KEYWORDS = shared.keyword_occurrences(_ARTICLES)
_DAY = """CASE WHEN regexp_full_match(time, '[0-9]{1,10}')
    THEN DATE '1970-01-01' + (try_cast(time AS BIGINT) // 86400)::INTEGER END"""
_BLANKED = """coalesce(title, '') AS title, coalesce(url, '') AS url, coalesce(time, '') AS time,
    coalesce(clean_title, '') AS clean_title, sentiment"""
_SEARCH_HITS = f"""(
    WITH usable AS MATERIALIZED (
        FROM feed_searches WHERE try(regexp_matches('', coalesce(keyword, ''))) IS NOT NULL)
    SELECT search_id, a.* FROM usable AS s JOIN {_ARTICLES} AS a
        ON s.sentiment IN ('All', a.sentiment)
        AND (coalesce(keyword, '') = '' OR regexp_matches(title, keyword, 'i')))"""


def _dashboard_sql(articles: str, order: str) -> str:
    return f"""
    WITH leaders AS (
        SELECT keyword, count(*) AS n, min(row({order}, position)) AS seen
        FROM {shared.keyword_occurrences(articles)} GROUP BY keyword ORDER BY n DESC, seen LIMIT 10)
    SELECT *,
        (SELECT coalesce(list(keyword ORDER BY n DESC, seen), []) FROM leaders) AS top_keywords,
        (SELECT coalesce(list(n ORDER BY n DESC, seen), []) FROM leaders) AS top_counts
    FROM {shared.totals(articles)}"""


HEADLINE_SENTIMENT_JOB = f"""
SELECT title, url, time, nullif(clean_title, '') AS clean_title, sentiment
FROM {shared.LABELLED_LINES}
"""

HEADLINE_RECORDS_EXPORT_JOB = f"SELECT {_BLANKED} FROM {_ARTICLES}"

SENTIMENT_SUMMARY_JOB = f"""
SELECT sentiment, count(*) AS articles,
    row_number() OVER (ORDER BY count(*) DESC, sentiment)::INTEGER AS place
FROM {_ARTICLES} GROUP BY sentiment
"""

DASHBOARD_REFRESH_JOB = _dashboard_sql(_ARTICLES, "headline_no")

LISTING_TO_DASHBOARD_JOB = _dashboard_sql(
    shared.with_sentiment(shared.PUBLISHED_ENTRIES), "polled_at, poll_id, list_rank"
)

KEYWORD_COUNTS = f"""
SELECT keyword, count(*) AS occurrences, count(DISTINCT headline_no) AS articles,
    min(headline_no) AS first_headline_no,
    row_number() OVER (ORDER BY count(*) DESC, min([headline_no, position])) AS place
FROM {_KEYWORDS} GROUP BY keyword
"""

TOP_KEYWORDS_BY_SENTIMENT = f"""
SELECT sentiment,
    row_number() OVER (
        PARTITION BY sentiment ORDER BY count(*) DESC, min([headline_no, position])
    )::INTEGER AS place,
    keyword, count(*) AS occurrences
FROM {_KEYWORDS} GROUP BY sentiment, keyword QUALIFY place <= 10
"""

TRENDING_KEYWORDS = f"""
WITH counts AS (SELECT {_DAY} AS day, keyword, count(*) AS n FROM {_KEYWORDS} GROUP BY ALL),
rises AS (
    SELECT today.day, today.keyword, today.n AS occurrences, coalesce(earlier.n, 0) AS previous,
        occurrences - previous AS rise
    FROM counts AS today
    LEFT JOIN counts AS earlier ON earlier.keyword = today.keyword AND earlier.day = today.day - 1)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, keyword)::INTEGER AS place,
    keyword, occurrences, previous, rise
FROM rises WHERE day IS NOT NULL AND rise > 0 QUALIFY place <= 10
"""

FEED_SEARCH = f"""
SELECT headline_no, {_BLANKED}, count(*) OVER () AS shown FROM {_ARTICLES}
WHERE regexp_matches(title, 'Server|kernels?|^ask:', 'i') AND sentiment = 'negative'
"""

FEED_SEARCH_COUNTS = f"""
SELECT search_id,
    CASE WHEN try(regexp_matches('', coalesce(keyword, ''))) IS NOT NULL
        THEN coalesce(hits, 0) END AS shown
FROM feed_searches
LEFT JOIN (SELECT search_id, count(*) AS hits FROM {_SEARCH_HITS} GROUP BY ALL) USING (search_id)
"""

FEED_SEARCH_PREVIEWS = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY headline_no)::INTEGER AS place,
    headline_no, title, sentiment
FROM {_SEARCH_HITS} QUALIFY place <= 10
"""

SENTIMENT_BY_DAY = f"""
SELECT *, {shared.percent("positive")} AS positive_pct, {shared.percent("negative")} AS negative_pct
FROM (
    SELECT {_DAY} AS day, count(*) AS total, {shared.SENTIMENT_COUNTS} FROM {_ARTICLES} GROUP BY 1)
"""

SENTIMENT_BY_SITE = rf"""
SELECT nullif(regexp_extract(lower(url), '^https?://(?:www\.)?([^/?#:]*)', 1), '') AS site,
    count(*) AS total, {shared.SENTIMENT_COUNTS}, count(DISTINCT url) AS distinct_urls
FROM {_ARTICLES} GROUP BY 1
"""

SUBREDDIT_OVERVIEW = f"""
WITH firsts AS (
    FROM posts WHERE id IS NOT NULL AND text IS NOT NULL
    QUALIFY post_no = min(post_no) OVER (PARTITION BY id))
SELECT subreddit, count(*) AS posts, {shared.SENTIMENT_COUNTS}, avg(score) AS mean_score,
    max(arrived_at) AS last_arrived_at
FROM {shared.with_sentiment("firsts")} GROUP BY subreddit
"""

SENTIMENT_TRIGGER_AUDIT = f"""
WITH cues AS (
    SELECT unnest(['good', 'great', 'excellent', 'success', 'win', 'growth']) AS cue,
        'positive' AS polarity
    UNION ALL
    SELECT unnest(['bad', 'fail', 'error', 'crash', 'issue', 'down', 'bug']), 'negative'),
words AS (
    SELECT DISTINCT headline_no, sentiment,
        unnest(regexp_extract_all(clean_title, '[a-z]+')) AS word
    FROM {_ARTICLES})
SELECT cue, word, polarity, word = cue AS whole_word, count(*) AS articles,
    count(*) FILTER (polarity = 'negative' AND sentiment = 'positive') AS overruled
FROM cues JOIN words ON contains(word, cue) GROUP BY ALL
"""

SENTIMENT_RULE_CONFUSION = f"""
WITH judged AS (SELECT sentiment AS said, text FROM labeled_texts),
verdicts AS (SELECT unnest(['positive', 'negative', 'neutral']) AS verdict),
cells AS (
    SELECT verdict, unnest(['positive', 'negative', 'neutral']) AS rule_sentiment FROM verdicts)
SELECT verdict, rule_sentiment, count(said) AS texts,
    count(said) / nullif(sum(count(said)) OVER (PARTITION BY verdict), 0) AS share
FROM cells LEFT JOIN {shared.with_sentiment("judged", "text")}
    ON said = verdict AND sentiment = rule_sentiment
GROUP BY verdict, rule_sentiment
"""
