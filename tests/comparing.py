"""Order-insensitive comparison of result rows."""

from collections import Counter


def _normalize_value(value):
    if isinstance(value, float):
        return round(value + 1e-13, 9)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine decimal places.

    `actual` may be a DataFrame or an iterable of rows.
    """
    rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_counts = Counter(map(_normalize_value, rows))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} of {expected_counts.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )
