"""DuckDB SQL equivalents of the queries in ``newsweir.plans.entities``."""

from newsweir.plans import shared_sql as shared

_MENTIONS = shared.mentions("posts", "post_no")

ENTITY_MENTIONS = f"""
SELECT post_no, id AS post_id, start_char, entity_text, entity_label
FROM {_MENTIONS} JOIN posts USING (post_no)
"""

ENTITY_MENTIONS_WHOLE_TEXT = f"""
SELECT post_no, id AS post_id, start_char, entity_text, entity_label
FROM {shared.mentions("posts", "post_no", searched="text")} JOIN posts USING (post_no)
"""

POST_ENTITY_LISTS = f"""
WITH listed AS (
    SELECT post_no,
        list(entity_text || '::' || entity_label ORDER BY start_char, entity_label) AS encoded
    FROM {_MENTIONS} GROUP BY post_no),
decoded AS (
    SELECT post_no, coalesce(encoded, []) AS entities, list_filter(
        list_transform(coalesce(encoded, []), lambda entity: string_split(entity, '::')),
        lambda parts: len(parts) = 2) AS kept
    FROM posts LEFT JOIN listed USING (post_no))
SELECT post_no, entities, list_transform(kept, lambda parts: parts[1]) AS stored_texts,
    list_transform(kept, lambda parts: parts[2]) AS stored_labels
FROM decoded
"""

ENTITY_SENTIMENT = f"""
SELECT entity_text, entity_label, sum(n)::BIGINT AS mentions, count(*) AS posts,
    {shared.SENTIMENT_COUNTS}
FROM (SELECT post_no, entity_text, entity_label, count(*) AS n FROM {_MENTIONS} GROUP BY ALL)
JOIN {shared.with_sentiment("posts")} USING (post_no) GROUP BY entity_text, entity_label
"""

ENTITY_DICTIONARY_ACCURACY = f"""
WITH usable AS (FROM labeled_texts WHERE text IS NOT NULL AND spans IS NOT NULL),
found_spans AS (
    SELECT text_id, start_char, start_char + length(entity_text) AS end_char, entity_label
    FROM {shared.mentions("usable", "text_id")}),
marked_spans AS (SELECT DISTINCT text_id, unnest(spans, recursive := true) FROM usable),
correct_spans AS (FROM found_spans INTERSECT FROM marked_spans),
counts AS (
    SELECT kept AS entity_label,
        (SELECT count(*) FROM found_spans AS s WHERE s.entity_label = kept) AS found,
        (SELECT count(*) FROM marked_spans AS s WHERE s.entity_label = kept) AS marked,
        (SELECT count(*) FROM correct_spans AS s WHERE s.entity_label = kept) AS correct
    FROM (SELECT unnest({shared.ENTITY_LABELS}) AS kept))
SELECT *, correct / nullif(found, 0) AS precision, correct / nullif(marked, 0) AS recall FROM counts
"""
