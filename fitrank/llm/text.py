"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
