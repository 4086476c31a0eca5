"""Text normalization for name search and matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)


def tokens(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters, marks and numbers, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def name_key(text: Column) -> Column:
    """Normalize a name to space-separated lowercase tokens, or an empty string if it has no tokens."""
    return concat_ws(" ", tokens(text))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and remove everything except letters and numbers."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams (three consecutive code points) in the text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than spaces, tabs and line breaks."""
    return text.rlike(r"[^ \t\r\n]")
