"""Shared fixtures for the corpus operator tests."""

import pytest

from tastemesh.llm import packets
from tests.conftest import get_dataset_dir
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd(spark):
    return corpus.documents(spark, corpus.make_edge_case_texts())


@pytest.fixture(scope="session")
def nothing(spark):
    return corpus.documents(spark, [])


@pytest.fixture
def several_hops(monkeypatch):
    """Lower the routing limits so that a small corpus exercises multi-hop routing."""
    monkeypatch.setattr(packets, "MOST_WAYS", 3)
    monkeypatch.setattr(packets, "MOST_TASKS", 7)


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir):
    return corpus.read_stored_rows(small_dir, "documents", "doc_id", "text")
