"""Strict JSON parsing.

`from_json` stops after the first value and returns partial results for malformed input. Most inputs
have a single closing bracket, at the end, which rules out trailing content. Any other input is
parsed as the first element of an array whose second element is a sentinel. The sentinel is a hash
of the input, so the input cannot spoof it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    rlike,
    schema_of_variant,
    startswith,
    substring_index,
    when,
    xxhash64,
)

from fitrank.functions.text import ColumnOrName

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SINGLE_QUOTE_JSON_OPTIONS = {**STRICT_JSON_OPTIONS, "allowSingleQuotes": "true"}

# Holds the raw input when it cannot be fully parsed.
CORRUPT_RECORD_FIELD = "_unread"


def is_json_object(text: ColumnOrName) -> Column:
    """Check that the text is one well-formed JSON object with no trailing content. Never null."""
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(',{"$end":'), sentinel, lit("}]"))
    end_values = from_json(
        wrapped, "array<struct<`$end`: bigint>>", STRICT_JSON_OPTIONS
    ).getField("$end")
    starts_with_brace = rlike(text, lit(r"\A\s*\{"))
    return coalesce(
        starts_with_brace & (F.slice(end_values, 2, 2) == array(sentinel)), lit(False)
    )


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct; null if malformed. A type mismatch nulls only that field.

    The struct includes `CORRUPT_RECORD_FIELD` in addition to the schema's fields.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    parsed = from_json(text, f"{schema}, {CORRUPT_RECORD_FIELD} string", options)
    is_flat = _is_flat(text, "{", "}")
    return _null_unless(
        parsed,
        lambda record: is_flat & record[CORRUPT_RECORD_FIELD].isNull()
        | is_json_object(text),
    )


def json_list(text: ColumnOrName) -> Column:
    """Parse a JSON array into strings, allowing single or double quotes; null for non-arrays.

    Elements that are neither strings nor null are returned as JSON text.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(",["), sentinel, lit("]]"))
    parsed_with_sentinel = _null_unless(
        from_json(wrapped, "array<array<string>>", SINGLE_QUOTE_JSON_OPTIONS),
        lambda arrays: F.slice(arrays, 2, 2) == array(array(sentinel)),
    )
    parsed = from_json(text, "array<string>", SINGLE_QUOTE_JSON_OPTIONS)
    return when(_is_flat(text, "[", "]"), parsed).otherwise(
        get(parsed_with_sentinel, 0)
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the Spark type name of a variant, or `VOID` for a missing or null value."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def _is_flat(text: ColumnOrName, open_bracket: str, close_bracket: str) -> Column:
    """Check that the text starts with `open_bracket` and ends with its only `close_bracket`."""
    prefix = substring_index(text, close_bracket, 1)
    return startswith(text, lit(open_bracket)) & (
        octet_length(prefix) == octet_length(text) - 1
    )


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Like `when(condition(value), value)`, but evaluates the value only once."""
    return get(F.filter(array(value), condition), 0)
