"""Parse numbers and dates from manually entered text.

Each parser matches a regex before casting, because Spark's casts also accept forms such as
`1e3`, `NaN` or `2024` that are data entry errors here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    regexp_substr,
    to_date,
    translate,
)

from fitrank.functions.text import ColumnOrName, trimmed


def _read(text: ColumnOrName, pattern: str) -> Column:
    return regexp_substr(trimmed(text), lit(pattern))


def whole_number(text: ColumnOrName, kind: str = "int") -> Column:
    """Parse an optionally signed integer; null for any other input or on overflow."""
    return _read(text, r"\A[+-]?\d+\z").try_cast(kind)


def truncated_number(text: ColumnOrName, kind: str = "int") -> Column:
    """Like `whole_number`, but truncates decimals, since spreadsheets export 12 as `12.0`."""
    return _read(text, r"\A[+-]?\d+(?=(\.\d*)?\z)").try_cast(kind)


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a double from an optional sign and digits with at most one decimal point."""
    return _read(text, r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z").try_cast("double")


def grade(text: ColumnOrName) -> Column:
    """Parse a GPA written with a decimal point or a decimal comma. The range is not validated."""
    return plain_decimal(translate(text, ",", "."))


def month_first_date(text: ColumnOrName) -> Column:
    """Parse a leading month/day/year date with a four-digit year, ignoring trailing text."""
    date_text = _read(text, r"\A\d\d?/\d\d?/(?!0000)\d{4}(?!\d)")
    return regexp_replace(date_text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast("date")


def year_first_date(text: ColumnOrName) -> Column:
    """Parse a leading year-month-day date. Any trailing text must start with a space or `T`."""
    return _read(text, r"\A(?!0000)\d{4}-\d\d?-\d\d?(?=[ T]|\z)").try_cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would apply the session time zone."""
    day_start = to_date(timestamp).cast("timestamp_ntz")
    return day_start + make_dt_interval(lit(0), hour(timestamp))
