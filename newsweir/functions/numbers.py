"""Percentages and term weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms that appear in fewer documents than this get zero weight.
MIN_DOCUMENT_FREQUENCY = 2


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, or 0 if the total is 0.

    Rounds half to even. Integer arithmetic detects ties exactly, however large the counts are.
    """
    divisor = F.greatest(total, F.lit(1))
    quotient = F.call_function("div", part * 100, divisor)
    doubled_remainder = (part * 100 % divisor) * 2
    round_up = (doubled_remainder > divisor) | (
        (doubled_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")).cast("int")


def format_percent(part: Column, total: Column) -> Column:
    """Format an integer percentage for display, e.g. ``12%``."""
    return F.concat(rounded_percent(part, total).cast("string"), F.lit("%"))


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Return ``ln((num_docs + 1) / (doc_freq + 1))``, or 0 below ``MIN_DOCUMENT_FREQUENCY``."""
    smoothed_idf = F.log((num_docs + 1) / (doc_freq + 1))
    return F.when(doc_freq >= MIN_DOCUMENT_FREQUENCY, smoothed_idf).otherwise(0.0)
