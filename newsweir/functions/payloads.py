"""Strict parsing and serialization of JSON message payloads.

On its own, ``from_json`` ignores anything after the first value and cannot distinguish ``{}`` from
a malformed payload. Payloads are therefore wrapped in an envelope, which is valid only if the
payload is exactly one JSON object.

A single parse handles nearly all payloads, but it reformats decimals and fails on some unexpected
values in integer fields. Those payloads, and malformed ones, are reparsed to keep values verbatim.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"

# Captures the text before the next number outside a string, and the number itself.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'
_NUMBER_MARKER = "n"
# Pattern and maximum byte length of a number that the parser may have reformatted.
_REFORMATTED_NUMBER_PATTERN = r'\A"?-?(?:\d+\.\d|Infinity|0\z)'
_REFORMATTED_NUMBER_BYTES = 32

# Maps a value's first character to its JSON type. Anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_fields(payload: Column, fields: Mapping[str, str]) -> Column:
    """Parse a payload for use with ``object_of``.

    ``fields`` maps each requested key to its type: ``string``, ``int`` or ``bigint``.
    """
    return _parse(_as_text(payload), _struct_type(fields))


def object_of(parsed: Column) -> Column:
    """Extract the object from a parsed payload, or null if not exactly one UTF-8 JSON object."""
    is_valid = (
        parsed["unread"].isNull() & parsed["closed"] & (F.size(parsed["values"]) == 1)
    )
    return F.when(is_valid, F.get(parsed["values"], 0))


def reparse_if_needed(
    payload: Column, body: Column, fields: Mapping[str, str]
) -> Column:
    """Reparse a payload if its ``object_of`` result is null or may be lossy; otherwise return null.

    The payload is parsed twice with all fields as strings: once as is, once with numbers quoted.
    """
    needs_reparse = body.isNull()
    for value in (
        body[name] for name, data_type in fields.items() if data_type == "string"
    ):
        needs_reparse |= (
            F.octet_length(value) <= _REFORMATTED_NUMBER_BYTES
        ) & value.rlike(_REFORMATTED_NUMBER_PATTERN)
    text = _as_text(payload)
    string_schema = _struct_type(dict.fromkeys(fields, "string"))
    quoted_text = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(
        needs_reparse,
        F.transform(F.array(text, quoted_text), lambda x: _parse(x, string_schema)),
    )


def field_value(
    body: Column, string_body: Column, quoted_body: Column, name: str, data_type: str
) -> Column:
    """Return a field's value from the initial parse and the two fallback parses, if present.

    A missing key returns null. For ``string`` fields, other value types return their JSON text.
    Integer fields accept only in-range JSON integers: ``3.7`` and ``"12"`` return null.
    """
    value = body[name]
    text = string_body[name]
    marked_value = quoted_body[name]
    is_number = marked_value.startswith(_NUMBER_MARKER) & (marked_value != text)
    number_literal = F.when(
        is_number, F.substr(marked_value, F.lit(len(_NUMBER_MARKER) + 1))
    )
    if data_type == "string":
        return F.coalesce(number_literal, text, value)
    parsed = F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    return F.coalesce(parsed, number_literal.try_cast(data_type))


def parse_members(payload: Column) -> Column:
    """Parse a payload with unknown keys for use with ``object_of`` and ``member_types``.

    JSON strings get a marker prefix first, since ``"12"`` and ``12`` would parse to the same text.
    """
    marked_text = F.regexp_replace(
        _as_text(payload), _JSON_STRING, f'"{_STRING_MARKER}$1'
    )
    return _parse(marked_text, "map<string, string>")


def member_types(body: Column) -> Column:
    """Return the ``field`` and ``json_type`` of each key, keeping the last of any duplicates."""
    entries = F.map_entries(body)
    keys = F.map_keys(body)
    last_per_key = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry.key)
        == F.size(keys) - index,
    )
    deduplicated = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), last_per_key
    ).otherwise(entries)
    return F.transform(
        deduplicated,
        lambda entry: F.struct(
            F.substr(entry.key, F.lit(len(_STRING_MARKER) + 1)).alias("field"),
            _json_type(entry.value).alias("json_type"),
        ),
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _as_text(payload: Column) -> Column:
    return F.try_validate_utf8(payload.cast("string"))


def _struct_type(fields: Mapping[str, str]) -> str:
    fields_ddl = ", ".join(
        f"`{name}`: {'string' if data_type == 'string' else 'variant'}"
        for name, data_type in fields.items()
    )
    return f"struct<{fields_ddl}>"


def _parse(text: Column, object_type: str) -> Column:
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    schema = f"values array<{object_type}>, closed boolean, unread string"
    return F.when(
        _is_envelope_safe(text), F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )


def _is_envelope_safe(text: Column) -> Column:
    """Check that a payload neither injects keys into the envelope nor terminates it early.

    Both require a closing bracket. To terminate it undetected, a payload must contain its own hash.
    """
    digest = F.sha1(text)
    keys = F.json_object_keys(
        F.concat(F.lit('{"":['), text, F.lit('],"'), digest, F.lit('":0}'))
    )
    return ~text.contains("]") | (keys == F.array(F.lit(""), digest))


def _json_type(marked_value: Column) -> Column:
    type_expr = F.when(marked_value.isNull(), "null")
    for first_character, json_type in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(marked_value.startswith(first_character), json_type)
    return type_expr.otherwise("number")
