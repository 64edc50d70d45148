"""Shared corpus directory fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls, duplicate rows and IDs, very long texts and edge-case column names."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """Write a corpus with empty tables."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["recorded", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the recorded, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
