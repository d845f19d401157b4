"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, edge_case_rows, write_corpus
from weekbeat.llm.corpus import read_documents


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case corpus with colliding column names and null, duplicate or conflicting labels."""
    labels = [
        (100, 1, 0),
        (100, 1, 0),
        (101, 1, 0),
        (101, 0, 1),
        (102, None, None),
        (None, 0, 1),
    ]
    labels += [(0, 0, 0), (6, 0, 1), (103, 1, 0), (104, 7, -1), (999, 0, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        edge_case_rows(),
        labels,
        CONFLICTING_COLUMN_NAMES,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents_of(spark, tmp_path_factory) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return lambda rows: read_documents(
        spark, write_corpus(tmp_path_factory.mktemp("own"), rows)
    )
