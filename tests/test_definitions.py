"""Tests that queries match their SQL definitions and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foilwake.catalog import QUERIES
from foilwake.definitions import has_sql_definition
from tests.compare import assert_matches_definition


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(
    spark, recorded, awkward_capture, empty_capture, name
):
    def check_capture(capture):
        assert_matches_definition(QUERIES[name](spark, capture), name, capture)

    # Jobs this small spend most of their time waiting, so check the three captures concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_capture, [recorded, awkward_capture, empty_capture]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_handles_empty_tables(spark, empty_capture, name):
    assert QUERIES[name](spark, empty_capture).collect() == []
