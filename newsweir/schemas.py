"""Explicit schemas for every table and file that the jobs read or write.

Schema inference is avoided because it costs an extra pass over the data and coerces strings such
as ``NA`` or ``007`` to other values.
"""

STORY_LISTINGS = (
    "poll_id bigint, polled_at timestamp, list_rank int, story_id bigint, "
    "story struct<title: string, url: string, score: int, time: bigint>"
)
MESSAGES = "message_id bigint, log_partition int, log_offset bigint, arrived_at timestamp, payload binary"
HEADLINE_LINES = "line_no bigint, line string"
HEADLINES = "headline_no bigint, title string, url string, time string"
POSTS = (
    "post_no bigint, id string, subreddit string, title string, selftext string, score int, "
    "text string, ingested_at string, arrived_at timestamp"
)
TOPICS = (
    "id bigint, post_id string, subreddit string, topic_id int, topic_words string, "
    "processed_at timestamp"
)
ENTITIES = "id bigint, post_id string, entity_text string, entity_label string, processed_at timestamp"
LABELED_TEXTS = (
    "text_id bigint, text string, sentiment string, "
    "spans array<struct<start_char: int, end_char: int, entity_label: string>>"
)
ENTITY_NAMES = "entity_text string, entity_label string"
STOP_WORDS = "word string"
FEED_SEARCHES = "search_id bigint, keyword string, sentiment string"

# Tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "story_listings": STORY_LISTINGS,
    "story_messages": MESSAGES,
    "post_messages": MESSAGES,
    "headline_lines": HEADLINE_LINES,
    "headlines": HEADLINES,
    "posts": POSTS,
    "stored_topics": TOPICS,
    "stored_entities": ENTITIES,
    "labeled_texts": LABELED_TEXTS,
    "entity_names": ENTITY_NAMES,
    "stop_words": STOP_WORDS,
    "feed_searches": FEED_SEARCHES,
}

# Fields of the raw headline CSV, and of the processed CSV and the exported JSON records.
HEADLINE_FIELDS = ("title", "url", "time")
ARTICLE_FIELDS = (*HEADLINE_FIELDS, "clean_title", "sentiment")

# JSON keys of story and post messages, mapped to the types they are parsed as.
STORY_FIELDS = {
    "id": "bigint",
    "title": "string",
    "url": "string",
    "score": "int",
    "timestamp": "bigint",
    "text": "string",
}
POST_FIELDS = {
    "id": "string",
    "subreddit": "string",
    "title": "string",
    "selftext": "string",
    "score": "int",
    "text": "string",
    "ingested_at": "string",
}

# Column length limits, in characters, for the topics and entities tables.
MAX_POST_ID_CHARS = 20
MAX_SUBREDDIT_CHARS = 100


def string_schema(fields: tuple[str, ...]) -> str:
    """Return a DDL schema that declares each of ``fields`` as a string."""
    return ", ".join(f"{field} string" for field in fields)
