"""Text cleaning. Whitespace always means the six ASCII characters that `\\s` matches in Java."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    when,
)

ColumnOrName = Column | str

WHITESPACE = " \t\n\x0b\f\r"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def coalesce_text(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def coalesce_array(items: ColumnOrName) -> Column:
    return coalesce(items, array())


def clean_items(items: ColumnOrName) -> Column:
    """Trim each item and drop blanks, preserving order. A null array becomes empty."""
    return coalesce_array(array_remove(transform(items, trimmed), ""))


def split_items(text: ColumnOrName) -> Column:
    """Split a free-text form field on commas, semicolons or newlines, and clean the items."""
    return clean_items(split(text, r"[,;\n]"))


def uniform_lines(text: ColumnOrName) -> Column:
    """Normalize line endings to LF and trim the text."""
    return trimmed(regexp_replace(text, r"\r\n?", "\n"))


def email_key(email: ColumnOrName) -> Column:
    """Normalize an email address for comparison; null if it contains no `@`."""
    address = lower(trimmed(email))
    return when(address.contains("@"), address)
