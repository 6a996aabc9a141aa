"""A named entity tagger trained on manually annotated texts.

The model has two parts. Annotated names are matched by dictionary lookup and given their most
frequent label. Unseen names are detected among capitalized spans with a decision list (Collins and
Singer, 1999): training measures how reliably a cue (a feature such as "after *told*" or "ends in
*Labs*") predicts a label, and each span gets the label of its most reliable cue.

Both parts are DataFrames, trained by aggregation and applied by join, so they scale beyond a single
machine.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.functions.entities import ENTITY_LABELS, is_supported_label, truncate_text
from newsweir.functions.vectors import largest_position
from newsweir.operators.lookups import join_lookup
from newsweir.operators.mentions import (
    ENTITY,
    LETTER_OR_DIGIT,
    EntityDictionary,
    covered_to,
    mention_end,
)
from newsweir.storage import materialize

# A cue's reliability is its precision, smoothed by adding PRIOR_MISSES false positives. Cues that
# reach MIN_RELIABILITY become rules, so a cue with no errors needs four correct matches.
PRIOR_MISSES = 2
MIN_RELIABILITY = 0.65

# A capitalized word plus any following capitalized words and numbers, as in "Ann B. O'Neil & Co 3".
_REST_OF_WORD = f"[{LETTER_OR_DIGIT}]*+"
_WORD_SEPARATOR_PATTERN = r"(?: & |'|(?<= \p{Lu})\. | )"
_CAPITALIZED_SPAN_PATTERN = (
    rf"\p{{Lu}}(?<![{LETTER_OR_DIGIT}].){_REST_OF_WORD}"
    rf"(?:{_WORD_SEPARATOR_PATTERN}[\p{{Lu}}\p{{Nd}}]{_REST_OF_WORD})*+"
)

_RULES_SCHEMA = "cue string, entity_label string, reliability double"


@dataclass(frozen=True)
class EntityTagger:
    """A tagger that combines a dictionary of annotated names with decision list rules."""

    names: DataFrame
    rules: DataFrame

    @classmethod
    def fit(cls, labeled_texts: DataFrame, max_chars: int | None = None) -> Self:
        """Train on rows with non-null ``text`` and ``spans``. Save the result before using it.

        Texts are truncated to ``max_chars`` characters if it is set.
        """
        texts = labeled_texts.dropna(subset=["text", "spans"]).select(
            F.monotonically_increasing_id().alias("example"),
            truncate_text(F.col("text"), max_chars).alias("text"),
            "spans",
        )
        valid_spans = F.filter(
            F.array_distinct("spans"),
            lambda span: is_supported_label(span.entity_label)
            & span.start_char.between(0, span.end_char - 1)
            & (span.end_char <= F.length("text")),
        )
        annotated = materialize(texts.withColumn("spans", valid_spans))
        return cls(_learn_names(annotated), _learn_rules(annotated))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved tagger."""
        return cls(
            spark.read.schema(schemas.ENTITY_NAMES).parquet(f"{path}/names"),
            spark.read.schema(_RULES_SCHEMA).parquet(f"{path}/rules"),
        )

    def save(self, path: str) -> None:
        """Save the tagger to ``path``, which must not already contain one."""
        self.names.write.parquet(f"{path}/names")
        self.rules.write.parquet(f"{path}/rules")

    def mentions(
        self, texts: DataFrame, key: str, max_chars: int | None = None
    ) -> DataFrame:
        """Return dictionary and predicted mentions, keeping the leftmost-longest on overlap."""
        dictionary_matches = self._dictionary.mentions(texts, key, max_chars)
        cues = _explode_cues(_extract_capitalized_spans(texts, key, max_chars))
        predictions = join_lookup(cues, self.rules, ["cue"]).drop("cue")
        return (
            dictionary_matches.withColumn("reliability", F.lit(1.0))
            .unionByName(predictions)
            .withColumn(
                "covered_to",
                covered_to(key, F.desc("reliability"), F.asc("entity_label")),
            )
            .filter(F.col("start_char") >= F.col("covered_to"))
            .select(*dictionary_matches.columns)
        )

    @cached_property
    def _dictionary(self) -> EntityDictionary:
        return EntityDictionary(self.names)


def _learn_names(annotated: DataFrame) -> DataFrame:
    start = F.col("start_char")
    end = F.col("end_char")
    names = annotated.select("text", F.inline("spans")).select(
        F.substr("text", start + 1, end - start).alias("entity_text"), "entity_label"
    )
    return _most_frequent_label(names, "entity_text").select(*ENTITY)


def _learn_rules(annotated: DataFrame) -> DataFrame:
    annotations = annotated.select("example", F.inline("spans"))
    candidate_spans = (
        _extract_capitalized_spans(annotated.drop("spans"), "example")
        .withColumn("end_char", mention_end())
        .join(annotations, ["example", "start_char", "end_char"], "left")
    )
    reliability = F.col("hits") / (F.col("seen") + PRIOR_MISSES)
    return (
        _most_frequent_label(_explode_cues(candidate_spans), "cue")
        .select("cue", "entity_label", reliability.alias("reliability"))
        .filter(F.col("reliability") >= MIN_RELIABILITY)
    )


def _most_frequent_label(examples: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent label, its count (``hits``) and the total (``seen``)."""
    counts = F.array(
        *(F.count_if(F.col("entity_label") == label) for label in ENTITY_LABELS)
    )
    return examples.groupBy(key).agg(
        F.get(F.lit(list(ENTITY_LABELS)), largest_position(counts)).alias(
            "entity_label"
        ),
        F.array_max(counts).alias("hits"),
        F.count("*").alias("seen"),
    )


def _extract_capitalized_spans(
    texts: DataFrame, key: str, max_chars: int | None = None
) -> DataFrame:
    """Return each span of capitalized words as a mention, with its left and right context.

    Span offsets are computed with a running sum per text, so the cost is linear in text length.
    """
    passthrough_cols = texts.drop("text").columns
    truncated = truncate_text(F.col("text"), max_chars)
    spans_with_context = F.transform(
        "runs",
        lambda span, index: F.struct(
            index.alias("place"),
            span.alias("entity_text"),
            F.get("gaps", index).alias("before"),
            F.get("gaps", index + 1).alias("after"),
        ),
    )
    window = (
        Window.partitionBy(key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("before") + F.length("entity_text")).over(window)
    return (
        texts.select(
            *passthrough_cols,
            F.regexp_extract_all(truncated, F.lit(_CAPITALIZED_SPAN_PATTERN), 0).alias(
                "runs"
            ),
            F.split(truncated, _CAPITALIZED_SPAN_PATTERN).alias("gaps"),
        )
        .select(*passthrough_cols, F.inline(spans_with_context))
        .withColumn("start_char", (end - F.length("entity_text")).cast("int"))
        .drop("place")
    )


def _explode_cues(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per cue.

    Every cue also encodes the span's shape: its word count and whether a lowercase word follows.
    If none follows, the text may be in title case, where a span is rarely just a name.
    """
    features = {
        "after": F.substring_index(F.rtrim("before"), " ", -1),
        "after both": F.substring_index(F.rtrim("before"), " ", -2),
        "before": F.substring_index(F.ltrim("after"), " ", 1),
        "starting": F.substring_index("entity_text", " ", 1),
        "ending": F.substring_index("entity_text", " ", -1),
    }
    shape = F.size(F.split("entity_text", " ")), F.col("after").rlike(r"\A \p{Ll}")
    cues = [
        F.concat_ws("|", *shape, F.lit(name), F.lower(col))
        for name, col in features.items()
    ]
    return spans.withColumn("cue", F.explode(F.array(*cues))).drop("before", "after")
