"""Keyword-based sentiment classification and aggregates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.functions.text import clean_title

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = ("positive", "negative", "neutral")

# Keywords are matched as substrings, and positive keywords take precedence.
POSITIVE_KEYWORDS = ("good", "great", "excellent", "success", "win", "growth")
NEGATIVE_KEYWORDS = ("bad", "fail", "error", "crash", "issue", "down", "bug")


def contains_any_keyword(cleaned_text: Column, keywords: tuple[str, ...]) -> Column:
    """Check whether the cleaned text contains any of ``keywords``."""
    return reduce(
        operator.or_, (cleaned_text.contains(keyword) for keyword in keywords)
    )


def classify_sentiment(cleaned_title: Column) -> Column:
    """Classify a cleaned title. Null titles and titles with no keyword match are neutral."""
    return (
        F.when(contains_any_keyword(cleaned_title, POSITIVE_KEYWORDS), POSITIVE)
        .when(contains_any_keyword(cleaned_title, NEGATIVE_KEYWORDS), NEGATIVE)
        .otherwise(NEUTRAL)
    )


def title_sentiment(title: Column) -> Column:
    """Clean a raw title and classify its sentiment."""
    return classify_sentiment(clean_title(title))


def sentiment_counts() -> list[Column]:
    """Return one count aggregate per ``sentiment`` label, aliased to that label."""
    return [
        F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS
    ]
