"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

The queries deliberately reimplement each rule naively, without the library's constants, so that
they validate the Spark plans independently. They assume the session time zone is UTC.
"""

SENTIMENT_COUNTS = """
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral"""

ENTITY_LABELS = "['PERSON', 'ORG', 'GPE', 'PRODUCT', 'EVENT']"


def with_sentiment(source: str, title_col: str = "title") -> str:
    """Add ``clean_title`` and ``sentiment`` columns to a relation."""
    return rf"""(
    SELECT *,
        lower(regexp_replace({title_col}, '[^a-zA-Z\s\v]', '', 'g')) AS clean_title,
        CASE
            WHEN regexp_matches(clean_title, 'good|great|excellent|success|win|growth')
                THEN 'positive'
            WHEN regexp_matches(clean_title, 'bad|fail|error|crash|issue|down|bug')
                THEN 'negative'
            ELSE 'neutral'
        END AS sentiment
    FROM {source})"""


def keyword_occurrences(articles: str) -> str:
    """Explode labeled articles into one row per ``keyword`` occurrence, with its ``position``."""
    return f"""(
    FROM (
        SELECT *, unnest(words) AS keyword, generate_subscripts(words, 1) AS position
        FROM (SELECT *, regexp_extract_all(clean_title, '[a-z]+') AS words FROM {articles}))
    WHERE length(keyword) > 4 AND keyword NOT IN ('using', 'video', 'based'))"""


def percent(count_col: str) -> str:
    """Express ``count_col`` as an integer percentage of ``total``."""
    return f"coalesce(round_even(100 * {count_col} / nullif(total, 0), 0), 0)::INTEGER"


def totals(articles: str) -> str:
    """Aggregate labeled articles into a single row of sentiment counts and percentages."""
    return f"""(
    SELECT *,
        {percent("positive")} || '%' AS positive_pct, {percent("negative")} || '%' AS negative_pct
    FROM (SELECT count(*) AS total, {SENTIMENT_COUNTS} FROM {articles}))"""


def with_json_body(messages: str) -> str:
    """Add a ``body`` column: the decoded payload if it is a UTF-8 JSON object, otherwise null."""
    return f"""(
    SELECT *, try(decode(payload)) AS decoded,
        CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS body
    FROM {messages})"""


def decode_json_objects(messages: str, *keys: str) -> str:
    """Filter to messages that are JSON objects and extract ``keys`` as string columns."""
    columns = "".join(
        f", json_extract_string(body, '{key}') AS \"{key}\"" for key in keys
    )
    return f"(SELECT *{columns} FROM {with_json_body(messages)} WHERE body IS NOT NULL)"


def json_integer(key: str, sql_type: str) -> str:
    """Extract ``key`` from ``body``, or null if it is not a JSON integer that fits ``sql_type``."""
    return f"""CASE WHEN json_type(body, '{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(body, '{key}') AS {sql_type}) END"""


def tokenize(text_col: str = "text") -> str:
    """Lowercase the text, strip URLs and split it into alphabetic tokens."""
    url_pattern = r"http[^\s\v\x1c-\x1f\x85\p{Z}]+"
    # Unicode lowercases a dotted capital I to i plus a combining dot; DuckDB omits the dot.
    lowercase_expr = f"lower(replace({text_col}, chr(304), 'i' || chr(775)))"
    return f"regexp_extract_all(regexp_replace({lowercase_expr}, '{url_pattern}', '', 'g'), '[a-z]+')"


def term_occurrences(posts: str, columns: str) -> str:
    """Explode posts into rows of ``columns``, ``term`` and ``position``, excluding stop words."""
    return f"""(
    FROM (
        SELECT {columns}, unnest(words) AS term, generate_subscripts(words, 1) AS position
        FROM (SELECT *, {tokenize()} AS words FROM {posts}))
    WHERE term NOT IN (SELECT word FROM stop_words))"""


def idf(doc_freq: str, posts: str = "posts") -> str:
    """Compute smoothed IDF over posts with non-null text, or 0 if ``doc_freq`` is below 2."""
    return f"if({doc_freq} >= 2, ln(((SELECT count(text) FROM {posts}) + 1) / ({doc_freq} + 1)), 0)"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | ({value} >> {32 - bits}))"


def with_bucket(terms: str) -> str:
    """Add a ``bucket`` column: the signed 32-bit MurmurHash3 of ``term`` (seed 42) modulo 10000."""
    mix_block_expr = _multiply_uint32(
        _rotate_left(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    mix_hash_expr = f"(({_multiply_uint32(_rotate_left('xor(h, k)', 13), 5)} + {0xE6546B64}) % 4294967296)::UBIGINT"
    return f"""(
    WITH blocks AS (
        SELECT *, length(term) // 4 AS whole, list_transform(
            regexp_extract_all(term, '.{{1,4}}'),
            lambda part: ('0x' || hex(reverse(part)))::UBIGINT) AS plain
        FROM {terms}),
    mixed AS (SELECT *, list_transform(plain, lambda block: {mix_block_expr}) AS ks FROM blocks),
    folded AS (
        SELECT *, xor(
            list_reduce(ks[1:whole], lambda h, k: {mix_hash_expr}, 42::UBIGINT),
            xor(coalesce(ks[whole + 1], 0)::UBIGINT, length(term)::UBIGINT)) AS h0
        FROM mixed),
    first_mix AS (SELECT *, {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1 FROM folded),
    second_mix AS (SELECT *, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2 FROM first_mix),
    hashed AS (SELECT *, xor(h2, h2 >> 16)::BIGINT AS h3 FROM second_mix)
    SELECT * EXCLUDE (whole, plain, ks, h0, h1, h2, h3),
        ((if(h3 >= 2147483648, h3 - 4294967296, h3) % 10000 + 10000) % 10000)::INTEGER AS bucket
    FROM hashed)"""


def mentions(source: str, key_col: str, searched: str = "left(text, 1000)") -> str:
    """Select ``key_col``, ``start_char``, ``entity_text`` and label for each entity mention."""
    return rf"""(
    WITH RECURSIVE names AS (
        SELECT DISTINCT entity_text, entity_label, length(entity_text) AS chars FROM entity_names
        WHERE entity_text <> '' AND entity_label IN {ENTITY_LABELS}),
    places AS (
        SELECT *, instr(searched, entity_text)::INTEGER - 1 AS start_char
        FROM (SELECT {key_col}, {searched} AS searched FROM {source})
        JOIN names ON contains(searched, entity_text)
        UNION ALL
        SELECT * EXCLUDE (onward) REPLACE (start_char + onward AS start_char)
        FROM (SELECT *, instr(substr(searched, start_char + 2), entity_text) AS onward FROM places)
        WHERE onward > 0),
    matches AS MATERIALIZED (
        SELECT {key_col}, start_char, entity_text, entity_label, chars FROM places
        WHERE NOT regexp_matches(
            substr(' ' || searched, start_char + 1, 1)
                || substr(searched, start_char + chars + 1, 1),
            '[\p{{L}}\p{{Nd}}]'))
    SELECT * EXCLUDE (chars) FROM matches AS m
    WHERE NOT EXISTS (
        FROM matches AS longer
        WHERE longer.{key_col} = m.{key_col} AND longer.chars > m.chars
            AND longer.start_char <= m.start_char
            AND longer.start_char + longer.chars >= m.start_char + m.chars))"""


_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_RECORD_PATTERN = rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})*$"


def _csv_field(group_index: int) -> str:
    raw_field = f"regexp_extract(line, '{_CSV_RECORD_PATTERN}', {group_index})"
    return f"""nullif(if({raw_field} LIKE '"%', replace({raw_field}[2:-2], '""', '"'), {raw_field}), '')"""


# Raw CSV records with valid quoting, parsed into fields and labeled with sentiment.
LABELLED_LINES = with_sentiment(
    f"""(
    SELECT line_no, {_csv_field(1)} AS title, {_csv_field(2)} AS url, {_csv_field(3)} AS time
    FROM headline_lines WHERE line <> '' AND regexp_matches(line, '{_CSV_RECORD_PATTERN}'))"""
)

# The earliest successfully fetched top-ten listing entry for each story.
PUBLISHED_ENTRIES = """(
    SELECT story_id, polled_at, poll_id, list_rank, story.* FROM story_listings
    WHERE list_rank BETWEEN 1 AND 10 AND story IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at, poll_id, list_rank) = 1)"""

# Decoded post messages with non-null text.
STREAMED_POSTS = f"(FROM {decode_json_objects('post_messages', 'id', 'subreddit', 'text')} WHERE text IS NOT NULL)"
