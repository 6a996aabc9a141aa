"""Safe matching of user-supplied regular expressions against text of any length.

Java's regex engine recurses on each repetition of a group, so ``(a|b)+`` overflows the stack on a
few thousand characters and crashes the executor. Such patterns are routed to the Python ``regex``
engine, which keeps its backtracking stack on the heap. All other patterns run in the JVM.
"""

import sys
from functools import cache

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Case-insensitive and Unicode-aware, with line feed as the only line terminator, as in Perl.
_JAVA_FLAGS = "(?iUd)"

# Detects a repeated group, line break or grapheme, or a repetition count of three or more digits.
# A false positive, such as an escaped parenthesis, only selects the slower matcher.
_MAY_RECURSE = r"(?:\)|\\[RX])(?:\s|#.*\n)*+[*+{]|\d{3},?\}"

MATCHERS = ("jvm", "heap")


def is_valid_regex(pattern: Column) -> Column:
    """Check whether a pattern compiles as a Java regular expression."""
    pattern_with_flags = F.concat(F.lit(_JAVA_FLAGS), pattern)
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern_with_flags
    ).isNotNull()


def is_unsupported(pattern: str) -> bool:
    """Check whether a pattern is unsafe for Java's matcher but uses Java-only syntax."""
    try:
        if regex.search(_MAY_RECURSE, pattern):
            _compile(pattern)
    except regex.error:
        return True
    return False


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether a valid pattern matches anywhere in the text, ignoring case. Preserves null."""
    if not regex.search(_MAY_RECURSE, pattern):
        return text.rlike(_JAVA_FLAGS + pattern)

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        matches = map(_compile(pattern).search, encoded.dictionary.to_pylist())
        return pa.array(map(bool, matches), pa.bool_()).take(encoded.indices)

    return search(F.make_valid_utf8(text))


def select_matcher(pattern: Column) -> Column:
    """Return the matcher for each pattern: ``jvm``, ``heap``, or null if it is unsupported."""

    def get_matcher(pattern: str) -> str | None:
        if is_unsupported(pattern):
            return None
        return "heap" if regex.search(_MAY_RECURSE, pattern) else "jvm"

    @F.arrow_udf("string")
    def get_matchers(patterns: pa.Array) -> pa.Array:
        return pa.array(
            map(get_matcher, patterns.fill_null("").to_pylist()), pa.string()
        )

    return get_matchers(F.make_valid_utf8(pattern))


def matches_pattern_with(matcher: str, text: Column, pattern: Column) -> Column:
    """Like ``matches_pattern``, for a column of patterns that all use the given matcher.

    See ``select_matcher``. Consecutive rows reuse a compiled pattern, so cluster rows by pattern.
    """
    if matcher == "jvm":
        # Unlike rlike, regexp_instr caches the last compiled pattern.
        return F.regexp_instr(text, F.concat(F.lit(_JAVA_FLAGS), pattern)) > 0

    @F.arrow_udf("boolean")
    def search(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        compile_cached = cache(_compile)

        def is_match(text: str | None, pattern: str | None) -> bool | None:
            return (
                None
                if None in (text, pattern)
                else bool(compile_cached(pattern).search(text))
            )

        return pa.array(
            map(is_match, texts.to_pylist(), patterns.to_pylist()), pa.bool_()
        )

    return search(F.make_valid_utf8(text), F.make_valid_utf8(pattern))


def _compile(pattern: str) -> "regex.Pattern":
    """Compile a Java pattern with ``regex``, translating escapes that differ between engines."""

    def translate_escape(match: "regex.Match") -> str:
        if match["quoted"] is not None:
            return regex.escape(match["quoted"])
        return {r"\k": r"\g", r"\Z": r"(?=\n?\Z)", r"\z": r"\Z"}.get(match[0], match[0])

    translated = regex.sub(
        r"(?s)\\Q(?<quoted>.*?)(?:\\E|\Z)|\\.", translate_escape, pattern
    )
    # Version 1 supports set operations. Disable full (multi-character) case folding to match Java.
    return regex.compile(f"(?V1i-f){translated}")
