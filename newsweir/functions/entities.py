"""Entity filtering and ``name::label`` serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persons, organisations, places, products and events.
ENTITY_LABELS = ("PERSON", "ORG", "GPE", "PRODUCT", "EVENT")

# Number of leading characters of each post covered by the entities table.
LEAD_CHARS = 1000

SEPARATOR = "::"


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Return the first ``max_chars`` characters, or the full text if ``max_chars`` is None."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


def is_supported_label(label: Column) -> Column:
    """Check whether a label exactly matches one of ``ENTITY_LABELS``."""
    return label.isin(*ENTITY_LABELS)


def is_valid_entity_name(name: Column) -> Column:
    """Check that a name does not contain the separator, which would make decoding ambiguous."""
    return ~name.contains(SEPARATOR)


def encode_entity(name: Column, label: Column) -> Column:
    """Encode an entity as ``name::label``."""
    return F.concat(name, F.lit(SEPARATOR), label)


def decode_entities(encoded: Column) -> Column:
    """Decode ``name::label`` strings into structs, dropping any without exactly two parts."""
    split_entities = F.transform(encoded, lambda entity: F.split(entity, SEPARATOR))
    return F.transform(
        F.filter(split_entities, lambda parts: F.size(parts) == 2),
        lambda parts: F.struct(
            parts[0].alias("entity_text"), parts[1].alias("entity_label")
        ),
    )
