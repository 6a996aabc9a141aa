"""The RFC 4180 CSV dialect, with validation and parsing of individual records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsweir.schemas import string_schema

# By default, Spark escapes quotes with a backslash, trims values on write and infers line endings.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on records of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# ``from_csv`` treats U+FFFF as end of input and leaks the remainder into the next row. It also
# drops a U+FEFF at the start of a task's first row. Escape both characters before parsing.
_ESCAPE_SEQUENCES = (("%", "%25"), ("\uffff", "%FF"), ("\ufeff", "%FE"))


def is_well_quoted(line: Column) -> Column:
    """Check that the text is exactly one record, with quotes and line breaks properly quoted."""
    return line.rlike(rf"\A{RECORD_PATTERN}\z")


def classify_line(line: Column) -> dict[str, Column]:
    """Return flags for the roles a physical line could have in a multiline record.

    ``opens`` means the line ends inside a quoted field. The other flags assume it starts inside
    one: ``stays`` means it also ends inside one, and ``closes`` means it validly ends the record.
    """
    unclosed_quote_pattern = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT}'
    has_quote = line.contains('"')
    return {
        "opens": has_quote & line.rlike(rf"\A{unclosed_quote_pattern}\z"),
        "stays": ~has_quote
        | line.rlike(rf'\A{_QUOTED_TEXT}(?:",{unclosed_quote_pattern})?\z'),
        "closes": has_quote
        & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD_PATTERN})*+\r?\z'),
    }


def parse_record(line: Column, fields: tuple[str, ...]) -> Column:
    """Parse a properly quoted record for ``get_record_field``. Extra fields are ignored."""
    # Strip extra fields first: ``from_csv`` fails the whole job on a record with thousands of them.
    leading_fields_pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(fields) - 1}}}"
    )
    line = F.regexp_extract(line, leading_fields_pattern, 0)
    for character, escape_sequence in _ESCAPE_SEQUENCES:
        line = F.replace(line, F.lit(character), F.lit(escape_sequence))
    return F.from_csv(line, string_schema(fields), DIALECT)


def get_record_field(record: Column, field: str) -> Column:
    """Return a field of a parsed record, or null if it is missing or empty."""
    value = record[field]
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES):
        value = F.replace(value, F.lit(escape_sequence), F.lit(character))
    return value
