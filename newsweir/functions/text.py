"""Cleaning and tokenization of headlines and post text.

The two cleaning rules differ intentionally. Headlines have punctuation stripped, so ``self-made``
becomes the single keyword ``selfmade``. Posts are split on punctuation, into ``self`` and ``made``.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link ends at the next ASCII whitespace, information separator, NEL or Unicode separator.
LINK_PATTERN = r"http[^\s\x1c-\x1f\x85\p{Z}]+"
WORD_PATTERN = "[a-z]+"

# Equivalent to [^a-zA-Z\s]. Java uses a lookup table for explicitly listed characters, which is
# several times faster than its chained checks for ranges and character classes.
_INVALID_TITLE_CHAR_PATTERN = rf"[^{string.ascii_letters} \t\n\x0b\f\r]"

# Keywords must meet the minimum length and must not be filler words.
MIN_KEYWORD_LETTERS = 5
FILLER_WORDS = ("using", "video", "based")


def clean_title(title: Column) -> Column:
    """Keep only ASCII letters and whitespace, then lowercase. Preserves null."""
    return F.lower(F.regexp_replace(title, _INVALID_TITLE_CHAR_PATTERN, ""))


def tokenize_title(cleaned_title: Column) -> Column:
    """Split a cleaned title into words, preserving order."""
    return F.regexp_extract_all(cleaned_title, F.lit(WORD_PATTERN), 0)


def extract_title_keywords(cleaned_title: Column) -> Column:
    """Extract keywords from a cleaned title, preserving order and duplicates."""
    pattern = (
        rf"(?<![a-z])(?!(?:{'|'.join(FILLER_WORDS)})\b)[a-z]{{{MIN_KEYWORD_LETTERS},}}"
    )
    return F.regexp_extract_all(cleaned_title, F.lit(pattern), 0)


def text_words(text: Column) -> Column:
    """Lowercase the text, remove links and extract a-z tokens. Null returns an empty array."""
    return F.regexp_extract_all(_remove_links(text), F.lit(WORD_PATTERN), 0)


def clean_text(text: Column) -> Column:
    """Normalize a post to its words joined by single spaces. Null returns an empty string."""
    return F.trim(F.regexp_replace(_remove_links(text), "[^a-z]+", " "))


def site_of(url: Column) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if there is none."""
    host = F.lower(F.regexp_extract(url, "(?i)^https?://([^/?#:]*)", 1))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def _remove_links(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), LINK_PATTERN, " ")
