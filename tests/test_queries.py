"""Test every query against the brute-force model on edge-case sample tables and empty tables."""

import pytest

from fitrank import queries
from tests import quality
from tests.brute_force import Model, values
from tests.comparing import assert_same_rows
from tests.running import run_queries, get_selected_names

EXACT_QUERIES = [name for name in queries.get_queries() if hasattr(Model, name)]


@pytest.fixture(scope="module")
def result_of_nothing(spark, empty_folder, request):
    return run_queries(
        spark, queries.get_queries(), get_selected_names(request), empty_folder
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force(name, result, model):
    expected = list(getattr(model, name)())
    assert expected
    assert_same_rows(result(name), expected)


@pytest.mark.parametrize("name", quality.CHECKS)
def test_passes_quality_check(name, result, model):
    assert result(name)
    quality.CHECKS[name](model, result(name))
