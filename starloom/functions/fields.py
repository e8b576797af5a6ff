"""Expressions for parsing the fields of a delimited line into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_integer_field(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as an integer, or return null if malformed.

    Stricter than a cast, which accepts surrounding whitespace. Also returns null on overflow.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_text_field(text: Column) -> Column:
    """Trim surrounding spaces. An empty field becomes null; a field of only spaces becomes ''."""
    return F.when(text != "", F.trim(text))
