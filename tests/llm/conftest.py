"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.conftest import DATASETS
from tests.llm.corpora import Corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return Corpus.awkward(tmp_path_factory.mktemp("awkward-corpus"))


@pytest.fixture(scope="session", params=DATASETS)
def corpus(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_corpus")
    if request.param == "empty":
        return Corpus.of(tmp_path_factory.mktemp("empty-corpus"), [])
    return Corpus(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)
