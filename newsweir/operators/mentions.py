"""Extract entity mentions by joining texts with a dictionary of names.

Matching is exact, and a match must not be adjacent to a letter or digit. It can therefore only
start after a separator, at a token equal to the name's first token. That token is the join key.
The first join yields candidate lengths and a second checks the substrings of those lengths, so
the cost of names sharing a first token depends only on how many distinct lengths they have.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.entities import (
    ENTITY_LABELS,
    decode_entities,
    encode_entity,
    is_supported_label,
    truncate_text,
)
from newsweir.functions.sentiment import SENTIMENTS
from newsweir.operators.lookups import broadcast_limit, join_lookup
from newsweir.operators.rows import with_computed_once
from newsweir.storage import materialize

ENTITY = ("entity_text", "entity_label")

LETTER_OR_DIGIT = r"\p{L}\p{Nd}"

# Texts are searched in overlapping segments of this length to keep the cost linear in text length.
SEGMENT_CHARS = 1000

_BYTES_PER_NAME = 64


class Tagger(Protocol):
    """Interface for entity taggers backed by a dictionary or a trained or pretrained model."""

    def mentions(
        self, texts: DataFrame, key: str, lead_chars: int | None = None
    ) -> DataFrame:
        """Return one row per mention.

        Args:
            texts: Rows with a ``text`` column. Other columns are passed through to each mention.
            key: The column that identifies a text.
            lead_chars: If given, each text is truncated to this many characters.

        Returns:
            The passthrough columns, ``start_char`` (0-based), ``entity_text`` and ``entity_label``.
        """


class EntityDictionary:
    """Dictionary-based tagger for persons, organisations, places, products and events."""

    def __init__(self, entity_names: DataFrame):
        name = F.col("entity_text")
        entries = entity_names.filter(
            (name != "") & is_supported_label(F.col("entity_label"))
        )
        size_bytes, max_length = entries.agg(
            F.sum(F.octet_length(name) + _BYTES_PER_NAME), F.max(F.length(name))
        ).first()
        self._longest = max_length or 0
        self._is_small = (size_bytes or 0) <= broadcast_limit(entity_names.sparkSession)
        by_name = entries.groupBy(name)
        by_word = entries.groupBy(_words(name)[0].alias("_word"))
        self._labels = self._prepared(
            by_name.agg(F.collect_set("entity_label").alias("_labels"))
        )
        self._lengths = self._prepared(
            by_word.agg(F.collect_set(F.length(name)).alias("_lengths"))
        )

    def mentions(
        self, texts: DataFrame, key: str, lead_chars: int | None = None
    ) -> DataFrame:
        """Return one row per match and label, excluding matches nested in longer ones."""
        keep_cols = texts.drop("text").columns
        texts = texts.withColumn("text", truncate_text(F.col("text"), lead_chars))
        return (
            self._matches(self._segments(texts, keep_cols), keep_cols)
            .withColumn("_covered_to", covered_to(key))
            .filter(mention_end() > F.col("_covered_to"))
            .select(
                *keep_cols,
                "start_char",
                "entity_text",
                F.explode("_labels").alias("entity_label"),
            )
        )

    def _prepared(self, table: DataFrame) -> DataFrame:
        """Materialize a table for all batches, on the driver if it is small enough to broadcast."""
        if self._is_small:
            return table.sparkSession.createDataFrame(table.toArrow())
        return materialize(table)

    def _matches(self, segments: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return every occurrence of a dictionary name, with its ``_labels``."""
        words = (
            segments.withColumn("_words", _words(F.col("_segment")))
            .select("*", F.posexplode_outer("_words").alias("_place", "_word"))
            .filter(F.col("_place") > 0)
        )
        if self._is_small:
            starts = self._locate(words.join(F.broadcast(self._lengths), "_word"))
            return _candidate_spans(starts, keep_cols).join(
                F.broadcast(self._labels), "entity_text"
            )
        # Computing every word's offset costs more, but avoids shuffling a segment copy per word.
        starts = join_lookup(self._locate(words), self._lengths, ["_word"])
        candidates = materialize(_candidate_spans(starts, keep_cols))
        return join_lookup(candidates, self._labels, ["entity_text"])

    def _segments(self, texts: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Segment texts, adding one character of lookbehind and lookahead for the longest name."""
        text, blocks = F.col("text"), F.col("_blocks")
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SEGMENT_CHARS}}}"), 0)
        max_chars = SEGMENT_CHARS + self._longest

        def add_overlap(_: Column, index: Column) -> Column:
            prev_char = F.coalesce(
                F.right(F.get(blocks, index - 1), F.lit(1)), F.lit(" ")
            )
            extended = F.array_join(
                F.slice(blocks, index + 1, max_chars // SEGMENT_CHARS + 1), ""
            )
            return F.concat(prev_char, F.left(extended, F.lit(max_chars)))

        return texts.select(
            *keep_cols,
            F.when(F.length(text) <= SEGMENT_CHARS, F.array(text))
            .otherwise(chunks)
            .alias("_blocks"),
        ).select(
            *keep_cols,
            F.posexplode(F.transform(blocks, add_overlap)).alias("_block", "_segment"),
        )

    def _locate(self, words: DataFrame) -> DataFrame:
        """Replace each word's segment with its ``_offset`` and the substring starting there."""
        index, offset = F.col("_place"), F.col("_offset")
        # One separator follows each word. The segment's first character is only lookbehind.
        chars_before = (
            F.length(F.concat_ws("", F.slice("_words", 1, index))) + index - 1
        )
        return (
            with_computed_once(words, "_offset", chars_before)
            .withColumn(
                "_onward", F.substr("_segment", offset + 2, F.lit(self._longest + 1))
            )
            .drop("_segment", "_words", "_place")
        )


def mention_end() -> Column:
    """Return a mention's exclusive end offset."""
    return F.col("start_char") + F.length("entity_text")


def mentions_to_spans(mentions: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert mentions to the annotation span format, with ``start_char`` and ``end_char``."""
    return mentions.select(
        *keep_cols, "start_char", mention_end().alias("end_char"), *ENTITY
    )


def covered_to(key: str, *tiebreakers: Column) -> Column:
    """Return the maximum end offset of the preceding mentions in the same text, or 0 if none.

    Mentions are ordered by start offset, then longest first, then by ``tiebreakers``.
    """
    window = Window.partitionBy(key).orderBy(
        "start_char", mention_end().desc(), *tiebreakers
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max(mention_end()).over(preceding), F.lit(0))


def with_entity_lists(texts: DataFrame, mentions: DataFrame, key: str) -> DataFrame:
    """Collect each text's mentions as ``name::label`` strings and as decoded names and labels."""
    ordered = F.sort_array(
        F.collect_list(F.struct("start_char", "entity_label", "entity_text"))
    )
    encoded = F.transform(
        ordered, lambda x: encode_entity(x.entity_text, x.entity_label)
    )
    return (
        texts.select(key)
        .join(mentions.groupBy(key).agg(encoded.alias("entities")), key, "left")
        .withColumn("entities", F.coalesce("entities", F.array()))
        .withColumn("decoded", decode_entities(F.col("entities")))
        .select(
            key,
            "entities",
            F.col("decoded.entity_text").alias("stored_texts"),
            F.col("decoded.entity_label").alias("stored_labels"),
        )
    )


def mentions_per_text(mentions: DataFrame) -> DataFrame:
    """Aggregate to one row per text and entity, with the count in ``mentions``."""
    return mentions.groupBy(*mentions.drop("start_char").columns).agg(
        F.count("*").alias("mentions")
    )


def sentiment_by_entity(mentions: DataFrame) -> DataFrame:
    """Count mentions and texts per entity, with text counts broken down by ``sentiment``."""
    return (
        mentions_per_text(mentions)
        .groupBy(*ENTITY)
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("posts"),
            *(
                F.count_if(F.col("sentiment") == name).alias(name)
                for name in SENTIMENTS
            ),
        )
    )


def counts_in_windows(mentions: DataFrame, length: str, slide: str) -> DataFrame:
    """Count mentions and texts per entity in sliding windows over ``arrived_at``."""
    return (
        mentions_per_text(mentions)
        .groupBy(
            F.window("arrived_at", length, slide)["start"].alias("window_start"),
            *ENTITY,
        )
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("posts"))
    )


def marked_spans(labeled_texts: DataFrame) -> DataFrame:
    """Return each text's distinct annotated spans that have a supported label."""
    spans = labeled_texts.select("text_id", F.inline(F.array_distinct("spans")))
    return spans.filter(is_supported_label(F.col("entity_label")))


def evaluate_tagging(mentions: DataFrame, labeled_texts: DataFrame) -> DataFrame:
    """Compute precision and recall against the annotated spans for each supported label."""
    keys = ["text_id", "start_char", "end_char", "entity_label"]
    predicted = mentions_to_spans(mentions, "text_id").select(
        *keys, F.lit(True).alias("found")
    )
    annotated = marked_spans(labeled_texts).withColumn("marked", F.lit(True))
    joined = predicted.join(annotated, keys, "full")
    all_labels = mentions.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(ENTITY_LABELS))).alias("entity_label")
    )
    return (
        joined.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("entity_label")
        .agg(
            F.count("found").alias("found"),
            F.count("marked").alias("marked"),
            F.count_if(F.col("found") & F.col("marked")).alias("correct"),
        )
        .withColumn("precision", F.try_divide("correct", "found"))
        .withColumn("recall", F.try_divide("correct", "marked"))
    )


def _candidate_spans(starts: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return substrings that match a name's first word and length and end at a word boundary."""
    offset = F.col("_offset")
    length = F.col("_length")
    # Spans that start in the overlap are handled by the next segment.
    lengths = F.when(offset < SEGMENT_CHARS, F.col("_lengths"))
    ends_mid_word = F.substr("_onward", length + 1, F.lit(1)).rlike(
        f"[{LETTER_OR_DIGIT}]"
    )
    return (
        starts.withColumn("_length", F.explode(lengths))
        .filter((length <= F.length("_onward")) & ~ends_mid_word)
        .select(
            *keep_cols,
            (F.col("_block") * SEGMENT_CHARS + offset).alias("start_char"),
            F.left("_onward", length).alias("entity_text"),
        )
    )


def _words(text: Column) -> Column:
    """Split on every separator, so each valid match start has a (possibly empty) token."""
    return F.split(text, f"[^{LETTER_OR_DIGIT}]")
