"""Order-independent DataFrame comparison helpers."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.support.datasets import Dataset


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame into a sorted list of plain tuples."""
    return _sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected: Iterable) -> None:
    """Assert that the DataFrame has the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected) :] + expected[len(actual) :])[:3]}"


def assert_matches_sql(df: DataFrame, dataset: Dataset, query: str) -> None:
    expected = dataset.sql(query)
    assert (
        df.columns == expected.columns
    ), f"got {df.columns}, expected {expected.columns}"
    assert_rows_equal(df, expected.fetchall())


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
