"""Formatting and parsing for the two text export formats.

A posting line is ``term#####doc_id<TAB>value`` and a hit line is ``doc_id<TAB>score``.
Neither format uses quoting or escaping. Lines are split from the right, so any term
round-trips, but some document ids cannot be represented.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "#####"
VALUE_SEPARATOR = "\t"

# Patterns for the trailing numeric field: a weight or score, and an occurrence count.
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?(E-?[0-9]{1,2})?"
COUNT_PATTERN = r"[1-9][0-9]{0,8}"


def format_posting_line(term: Column, doc_id: Column, value: Column) -> Column:
    """Format a count, frequency or weight as a posting line."""
    return F.concat(term, F.lit(KEY_SEPARATOR), format_hit_line(doc_id, value))


def format_hit_line(doc_id: Column, score: Column) -> Column:
    """Format a hit line. Doubles are written with enough digits to round-trip exactly."""
    return F.concat(doc_id.cast("string"), F.lit(VALUE_SEPARATOR), score.cast("string"))


def is_valid_hit_doc_id(doc_id: Column) -> Column:
    """Check that an id contains neither the value separator nor a line break."""
    doc_id_str = doc_id.cast("string")
    return ~(
        doc_id_str.contains(VALUE_SEPARATOR)
        | doc_id_str.contains("\r")
        | doc_id_str.contains("\n")
    )


def is_valid_posting_doc_id(doc_id: Column) -> Column:
    """Check that an id can be written to a posting line.

    It must be a valid hit id and not shift the rightmost key separator, as a leading ``#`` would.
    """
    doc_id_str = doc_id.cast("string")
    return (
        is_valid_hit_doc_id(doc_id_str)
        & ~doc_id_str.startswith("#")
        & ~doc_id_str.contains(KEY_SEPARATOR)
    )


def parse_posting_line(line: Column, number: str = DECIMAL_PATTERN) -> Column:
    """Parse a line into a struct of ``term``, ``doc_id`` and ``value``, or null if invalid."""
    key, value = _split_on_last(line, VALUE_SEPARATOR)
    term, doc_id = _split_on_last(key, KEY_SEPARATOR)
    fields = (
        term.alias("term"),
        doc_id.alias("doc_id"),
        value.try_cast("double").alias("value"),
    )
    return F.when(
        _matches_fully(value, number) & (term != "") & (doc_id != ""), F.struct(*fields)
    )


def parse_hit_line(line: Column, number: str = DECIMAL_PATTERN) -> Column:
    """Parse a line into a struct of ``doc_id`` and ``score``, or null if invalid."""
    doc_id, score = _split_on_last(line, VALUE_SEPARATOR)
    is_valid = (
        _matches_fully(score, number)
        & (doc_id != "")
        & ~doc_id.contains(VALUE_SEPARATOR)
    )
    return F.when(
        is_valid,
        F.struct(doc_id.alias("doc_id"), score.try_cast("double").alias("score")),
    )


def _split_on_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Split the text at the last separator. If there is none, the first part is empty."""
    suffix = F.substring_index(text, separator, -1)
    return F.left(text, F.length(text) - F.length(suffix) - len(separator)), suffix


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
