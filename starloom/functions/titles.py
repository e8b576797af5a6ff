"""Expressions for parsing the catalog's manually entered title and genre strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the release year, as in "Name (1995)", and the genre delimiter.
YEAR_PATTERN = r"\((\d{4})\)"
YEAR_WITH_LEADING_SPACE_PATTERN = r"\s*\(\d{4}\)"
GENRE_SEPARATOR = r"\|"


def year_text(title: Column | str) -> Column:
    """Extract the title's first parenthesized year as a string, or '' if there is none."""
    return F.regexp_extract(title, YEAR_PATTERN, 1)


def year_number(title: Column | str) -> Column:
    """Extract the title's first parenthesized year as an integer, or null if there is none."""
    return year_text(title).try_cast("int")


def strip_year(title: Column | str) -> Column:
    """Remove all parenthesized years and their leading whitespace from the title."""
    return F.regexp_replace(title, YEAR_WITH_LEADING_SPACE_PATTERN, "")


def split_raw_genres(genres: Column | str) -> Column:
    """Split the genre string into an array, keeping empty, duplicate and untrimmed elements."""
    return F.split(genres, GENRE_SEPARATOR)
